"""Transform: convert stored raw documents into listings.

A listing and its document's processed flag are committed atomically. A failed document changes
nothing and stays in the queue, so it is reprocessed after the rules are fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.jobs import writes
from lotledger.jobs.run import Run, count_per_site, get_job_name, with_summary
from lotledger.plans.conform import conform
from lotledger.plans.queues import TRANSFORM_QUEUE
from lotledger.schemas import LISTING_KEY, REJECTS, RUN_SUMMARIES
from lotledger.sites import SITES, Site
from lotledger.sources.lookup import lookup_rows
from lotledger.sources.scratch import run_concurrently, stage
from lotledger.sources.store import Store, Write

JOB = "transform-discovered"
COUNTERS = {
    "selected": "true",
    "transformed_and_loaded": "stage IS NULL",
    "transform_failed": "stage = 'transform'",
    "load_failed": "stage = 'load'",
}


def transform_discovered(
    store: Store,
    rules: DataFrame,
    run: Run,
    sites: Sequence[Site] = SITES,
    *,
    batch_size: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Load each site's oldest ``batch_size`` unprocessed documents (default: all), normalizing models with ``rules``.

    Returns a summary per site. A ``dry_run`` records summaries and failures but loads nothing.
    """
    job, run = get_job_name(JOB, dry_run), run.with_options(sites, rules, batch_size)

    def conform_pending_documents() -> DataFrame:
        batches = run_concurrently(
            store.spark,
            lambda site: get_pending_documents(store, site, batch_size),
            sites,
        )
        return conform(dict(zip(sites, batches)), rules)

    def build_writes(conformed: DataFrame) -> list[Write]:
        summary = with_summary(
            count_per_site(conformed, sites, COUNTERS), "Transform-discovered", COUNTERS
        )
        log_writes = [
            run.record(RUN_SUMMARIES, job, summary),
            failures(conformed, run, job),
        ]
        return (
            log_writes
            if dry_run
            else [*log_writes, *build_load_writes(store, conformed, sites, run)]
        )

    run.commit_resumably(store, job, conform_pending_documents, build_writes)
    return run.recorded(store, job)


def get_pending_documents(
    store: Store, site: Site, batch_size: int | None = None, numbered: bool = False
) -> DataFrame:
    """Return a site's next batch of unprocessed documents, including ``queue_pos`` if ``numbered``.

    The batch is selected without reading document bodies, which are then read only from matching partitions and files.
    """
    select_batch = TRANSFORM_QUEUE.numbered_batch if numbered else TRANSFORM_QUEUE.batch
    batch = stage(
        select_batch(site, store.locate(site.raw_table), batch_size).drop(
            site.raw_column
        )
    )
    documents = site.kept_documents(
        lookup_rows(store, site.raw_table, batch).filter(TRANSFORM_QUEUE.waiting)
    )
    return (
        documents.join(batch.select(*LISTING_KEY, "queue_pos"), LISTING_KEY)
        if numbered
        else documents
    )


def build_load_writes(
    store: Store, conformed: DataFrame, sites: Sequence[Site], run: Run
) -> list[Write]:
    """Build the writes that upsert valid listings from staged conformed rows and mark their documents processed."""
    valid_listings = conformed.filter("stage IS NULL")
    return [
        writes.load_listings(store, valid_listings, run),
        *writes.mark_processed(store, sites, valid_listings),
    ]


def failures(conformed: DataFrame, run: Run, job: str) -> Write:
    """Build the write that logs documents that failed at stage 'transform' or 'load'."""
    failed = conformed.filter("stage IS NOT NULL").selectExpr(
        *LISTING_KEY, "stage", "error AS reason"
    )
    return run.record(REJECTS, job, failed)
