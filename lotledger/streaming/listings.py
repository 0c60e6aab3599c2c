"""Streaming upserts into listings from raw documents or staged records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotledger.jobs import load, transform, writes
from lotledger.jobs.run import Run
from lotledger.operators.keyed import latest_per_key
from lotledger.operators.layout import union_all
from lotledger.plans import conform
from lotledger.plans.models import with_model_normalized
from lotledger.plans.queues import TRANSFORM_QUEUE
from lotledger.schemas import LISTING_KEY, Table
from lotledger.sites import SITES, Site
from lotledger.sources.scratch import stage
from lotledger.sources.store import Write
from lotledger.streaming.sink import Sink
from lotledger.streaming.versions import latest_version_updates

# Lineage: the record each listing was loaded from. Written for downstream consumers; the stream never reads it.
LOADED_VERSIONS = Table(
    "loaded_versions",
    "source_site string, source_listing_id string, transformed_at timestamp, change_id bigint",
    key=LISTING_KEY,
)


def stream_documents(
    sink: Sink, raw_streams: Mapping[Site, DataFrame], rules: DataFrame
) -> StreamingQuery:
    """Load the unprocessed documents in each site's stream of raw rows.

    The streams run as one query, so listings has a single writer. Each document is saved to the store's
    raw table, marked processed if it was loaded and otherwise left pending for the batch job.
    """
    store = sink.store

    def plan_writes(batch: DataFrame, run: Run) -> list[Write]:
        version_cols = ["created_at", "id"]
        all_versions = conform.conform(
            {site: site.own(batch) for site in raw_streams}, rules, keep=version_cols
        )
        conformed = stage(latest_per_key(all_versions, LISTING_KEY, version_cols))
        latest_documents = batch.join(
            conformed, [*LISTING_KEY, *version_cols], "left_semi"
        ).dropDuplicates(LISTING_KEY)
        loaded = conformed.filter("stage IS NULL")
        return [
            writes.load_listings(store, loaded, run),
            *[
                writes.keep_documents(store, site, latest_documents, run, loaded)
                for site in raw_streams
            ],
            transform.failures(conformed, run, "stream-transform"),
        ]

    pending = [
        site.kept_documents(TRANSFORM_QUEUE.batch(site, df)).drop("processed")
        for site, df in raw_streams.items()
    ]
    return sink.start("transform", union_all(pending), plan_writes)


def stream_changes(
    sink: Sink, changes: DataFrame, rules: DataFrame, sites: Sequence[Site] = SITES
) -> StreamingQuery:
    """Merge a stream of staged records into listings, and mark their documents processed.

    A late-arriving older version never overwrites a newer one: the streaming state holds each listing's latest
    record, and each batch contains only those that changed.
    """
    store = sink.store

    def plan_writes(batch: DataFrame, run: Run) -> list[Write]:
        staged_batch = stage(batch)
        latest_versions = stage(
            with_model_normalized(conform.valid_changes(staged_batch), rules)
        )
        return [
            writes.load_listings(store, latest_versions, run),
            *writes.mark_processed(store, sites, latest_versions),
            Write(LOADED_VERSIONS, latest_versions),
            load.quarantine(staged_batch),
        ]

    # Invalid records are also keyed by change_id, so each is emitted once and never supersedes a valid record.
    dedup_key = "struct(source_site, listing_id, IF(violation IS NULL, NULL, change_id) AS invalid_record) AS subject"
    records = conform.with_violation(changes).selectExpr("*", dedup_key)
    return sink.start(
        "load",
        latest_version_updates(records, ["subject"], conform.VERSION_ORDER).drop(
            "subject"
        ),
        plan_writes,
    )
