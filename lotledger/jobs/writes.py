"""Update and upsert logic for the four stored tables, shared by batch and streaming jobs.

Each function produces its table's resulting rows for the changed keys. The changes are read
more than once, so callers stage them first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.jobs.run import Run
from lotledger.operators.keyed import assign_missing_ids, updated_rows, upserted_rows
from lotledger.operators.ordered import with_row_number
from lotledger.plans.index import listing_url
from lotledger.schemas import (
    BY_INGEST_DAY,
    DISCOVERED_LISTINGS,
    LISTING_FIELDS,
    LISTING_KEY,
    LISTINGS,
    Table,
)
from lotledger.sites import Site
from lotledger.sources.scratch import run_concurrently
from lotledger.sources.store import Store, Write


def merge_candidate_updates(
    store: Store, updates: DataFrame, sites: Sequence[Site], run: Run
) -> DataFrame:
    """Merge each listing's latest update into its candidate, preserving eligibility. New candidates have no id yet."""
    changes = updates.select(
        "*",
        listing_url(sites).alias("url"),
        "last_save.title",
        "last_save.auction_end_date",
        run.time.alias("last_seen_at"),
    )
    existing = store.read(DISCOVERED_LISTINGS, matching=updates)
    return upserted_rows(
        existing, changes, LISTING_KEY, on_insert={"discovered_at": run.time}
    )


def save_candidates(store: Store, merged: DataFrame) -> Write:
    """Build the write for :func:`merge_candidate_updates`. New ids follow ``first_save``, the ingest queue order."""
    new_rows = with_row_number(
        merged.filter("id IS NULL"), [], ["first_save"], "arrival"
    )
    new_rows = new_rows.withColumn(
        "id", store.highest_id(DISCOVERED_LISTINGS) + new_rows["arrival"]
    ).drop("arrival")
    return Write(
        DISCOVERED_LISTINGS, merged.filter("id IS NOT NULL").unionByName(new_rows)
    )


def record_verdicts(store: Store, verdicts: DataFrame, run: Run) -> Write:
    """Update existing candidates from ``eligible`` and ``reason``, setting ingested_at where ``ingested`` is true."""
    changes = verdicts.selectExpr(
        *LISTING_KEY,
        "eligible",
        "IF(eligible, NULL, reason) AS eligibility_reason",
        "ingested",
    )
    rows = updated_rows(
        store.locate(DISCOVERED_LISTINGS, verdicts), changes, LISTING_KEY
    )
    ingested_at = F.when(rows["ingested"], run.time).otherwise(rows["ingested_at"])
    return Write(DISCOVERED_LISTINGS, rows.withColumn("ingested_at", ingested_at))


def keep_documents(
    store: Store,
    site: Site,
    documents: DataFrame,
    run: Run,
    loaded: DataFrame | None = None,
) -> Write:
    """Upsert each ``document`` and its url into the site's raw table by listing key.

    Documents are queued for transform unless their key is in ``loaded``, the listings already loaded from them.
    """
    documents = site.own(documents)
    changes = documents.selectExpr(*LISTING_KEY, "url", "false AS processed")
    if loaded is not None:
        processed_flags = loaded.selectExpr(*LISTING_KEY, "true AS processed")
        changes = (
            changes.drop("processed")
            .join(processed_flags, LISTING_KEY, "left")
            .fillna(False, ["processed"])
        )
    metadata = _build_upsert_rows(store, site.raw_table, changes, run)
    bodies = documents.selectExpr(*LISTING_KEY, f"document AS {site.raw_column}")
    # Ids are resolved without the document bodies, and the left join prevents the bodies from being broadcast.
    rows = bodies.join(metadata.drop(site.raw_column), LISTING_KEY, "left")
    return Write(site.raw_table, rows.withColumn(BY_INGEST_DAY.name, F.lit(run.day)))


def load_listings(store: Store, listings: DataFrame, run: Run) -> Write:
    """Upsert listings, overwriting all fields, even with nulls. Existing rows keep their id and created_at."""
    changes = listings.selectExpr(*LISTING_KEY, *LISTING_FIELDS).withColumn(
        "updated_at", run.time
    )
    return Write(LISTINGS, _build_upsert_rows(store, LISTINGS, changes, run))


def mark_processed(
    store: Store, sites: Iterable[Site], loaded: DataFrame
) -> list[Write]:
    """Remove the documents of loaded listings from the transform queue. Only their keys are read and written."""

    def build_marker_write(site: Site) -> Write:
        pending = store.locate(
            site.raw_table, site.own(loaded).select(*LISTING_KEY)
        ).filter("processed = false")
        return Write(site.raw_table.marks, pending)

    return run_concurrently(store.spark, build_marker_write, sites)


def _build_upsert_rows(
    store: Store, table: Table, changes: DataFrame, run: Run
) -> DataFrame:
    existing = store.locate(table, changes.select(*table.key)).select(*table.columns)
    rows = upserted_rows(
        existing, changes, table.key, on_insert={"created_at": run.time}
    )
    return assign_missing_ids(rows, table.key, store.highest_id(table))
