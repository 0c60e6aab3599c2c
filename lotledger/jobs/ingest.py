"""Ingest: evaluate candidate eligibility from fetched documents and store the accepted documents.

An eligibility decision and its document are committed atomically. A candidate whose document could
not be fetched stays undecided, so the next run retries it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from lotledger.jobs import writes
from lotledger.jobs.run import Run, count_per_site, get_job_name, with_summary
from lotledger.operators.layout import union_all
from lotledger.plans import attempts
from lotledger.plans.queues import INGEST_QUEUE
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    INGEST_LOG,
    LISTING_KEY,
    REJECTS,
    RUN_SUMMARIES,
)
from lotledger.sites import SITES, Site
from lotledger.sources.folder import TableFolder
from lotledger.sources.scratch import run_concurrently
from lotledger.sources.store import Store, Write

JOB = "ingest-discovered"
CATCH_UP_JOB = "ingest-catch-up"
COUNTERS = {
    "selected": "true",
    "scrape_attempted": "true",
    "scrape_failed": "outcome = 'scrape_failed'",
    "rejected": "outcome = 'rejected'",
    "raw_stored": "outcome = 'accepted'",
    "accepted": "outcome = 'accepted'",
}

CandidateEvaluator = Callable[[Site, DataFrame, DataFrame], DataFrame]


def ingest_discovered(
    store: Store,
    landing: TableFolder,
    run: Run,
    sites: Sequence[Site] = SITES,
    *,
    batch_size: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Evaluate each site's oldest ``batch_size`` undecided candidates (default: all) using their latest documents.

    Returns a summary per site. A ``dry_run`` records summaries and rejects but persists no decisions.
    """
    job, run = get_job_name(JOB, dry_run), run.with_options(
        sites, landing.root, batch_size
    )

    def evaluate_candidates() -> DataFrame:
        return _evaluate_queues(
            store, landing, sites, attempts.judge_by_newest, batch_size
        )

    def build_writes(outcomes: DataFrame) -> list[Write]:
        log_writes = [
            _build_summary_write(outcomes, sites, run, job),
            rejects(outcomes, run, job),
        ]
        return (
            log_writes
            if dry_run
            else [*log_writes, *build_outcome_writes(store, outcomes, sites, run, job)]
        )

    run.commit_resumably(
        store,
        job,
        evaluate_candidates,
        build_writes,
        lambda: [landing.extent(site.log_table) for site in sites],
    )
    return run.recorded(store, job)


def run_catch_up(
    store: Store, landing: TableFolder, run: Run, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Backfill missed daily runs in one pass over the logs, and return this run's ingest log.

    The result matches running daily: each undecided candidate is attempted once a day until a fetch
    succeeds, and that document determines its final eligibility.
    """
    run = run.with_options(sites, landing.root)

    def build_writes() -> list[Write]:
        outcomes = _evaluate_queues(store, landing, sites, attempts.judge_day_by_day)
        log_writes = [
            _build_summary_write(outcomes, sites, run, CATCH_UP_JOB),
            rejects(outcomes, run, CATCH_UP_JOB),
        ]
        return [
            *log_writes,
            *build_outcome_writes(store, outcomes, sites, run, CATCH_UP_JOB),
        ]

    run.commit_once(store, CATCH_UP_JOB, build_writes)
    return run.recorded(store, CATCH_UP_JOB, table=INGEST_LOG)


def build_outcome_writes(
    store: Store, outcomes: DataFrame, sites: Sequence[Site], run: Run, job: str
) -> list[Write]:
    """Build the writes for eligibility decisions, accepted documents and the ingest log from staged outcomes."""
    verdicts = outcomes.filter("outcome != 'scrape_failed'").selectExpr(
        *LISTING_KEY,
        "outcome = 'accepted' AS eligible",
        "reason",
        "outcome = 'accepted' AS ingested",
    )
    documents = outcomes.filter("outcome = 'accepted'")
    write_builders = [partial(writes.record_verdicts, store, verdicts, run)]
    write_builders += [
        partial(writes.keep_documents, store, site, documents, run) for site in sites
    ]
    return [
        *run_concurrently(store.spark, call, write_builders),
        run.record(INGEST_LOG, job, outcomes),
    ]


def rejects(outcomes: DataFrame, run: Run, job: str) -> Write:
    """Build the write that logs candidates that failed at stage 'scrape' or 'eligibility'."""
    rejected = outcomes.filter("outcome != 'accepted'").selectExpr(
        *LISTING_KEY,
        "IF(outcome = 'rejected', 'eligibility', 'scrape') AS stage",
        "reason",
    )
    return run.record(REJECTS, job, rejected)


def _evaluate_queues(
    store: Store,
    landing: TableFolder,
    sites: Sequence[Site],
    evaluator: CandidateEvaluator,
    batch_size: int | None = None,
) -> DataFrame:
    discovered = store.read(DISCOVERED_LISTINGS)

    def evaluate_queue(site: Site) -> DataFrame:
        batch = INGEST_QUEUE.batch(site, discovered, batch_size).select(
            *LISTING_KEY, "url"
        )
        return evaluator(site, batch, landing.read(site.log_table))

    return union_all(run_concurrently(store.spark, evaluate_queue, sites))


def _build_summary_write(
    outcomes: DataFrame, sites: Sequence[Site], run: Run, job: str
) -> Write:
    counts = count_per_site(outcomes, sites, COUNTERS)
    summaries = [
        with_summary(
            site.own(counts),
            "Ingest-discovered",
            COUNTERS,
            {"raw_stored": f"{site.raw_column}_stored"},
        )
        for site in sites
    ]
    return run.record(RUN_SUMMARIES, job, union_all(summaries))
