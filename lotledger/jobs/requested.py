"""Ingest and transform specific listings on demand, regardless of their current state.

Requests are rows of run_id, source_site and source_listing_id. A listing requested multiple
times is processed once, and each request gets its own summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.jobs import ingest, transform
from lotledger.jobs.run import Run, with_summary
from lotledger.operators.layout import union_all
from lotledger.plans import attempts
from lotledger.plans.conform import conform
from lotledger.plans.index import listing_url
from lotledger.schemas import INGEST_LOG, LISTING_KEY, RUN_SUMMARIES
from lotledger.sites import SITES, Site
from lotledger.sources.folder import TableFolder
from lotledger.sources.lookup import lookup_rows
from lotledger.sources.scratch import run_concurrently, stage
from lotledger.sources.store import Store, Write

# Flags for the stages a listing completed, derived from its outcome.
INGEST_FLAGS = {
    "accepted": "outcome NOT IN ('scrape_failed', 'rejected')",
    "raw_stored": "outcome NOT IN ('scrape_failed', 'rejected')",
}
TRANSFORM_FLAGS = {
    "transformed": "outcome IN ('load_failed', 'loaded')",
    "loaded": "outcome = 'loaded'",
}
# A rejection is a valid outcome and does not count as a failure.
FAILED_CONDITION = "outcome IN ('scrape_failed', 'transform_failed', 'load_failed')"
_FLAGS_BY_COMMAND = {
    "ingest": INGEST_FLAGS,
    "transform": TRANSFORM_FLAGS,
    "run": INGEST_FLAGS | TRANSFORM_FLAGS,
}


def ingest_listings(
    store: Store,
    landing: TableFolder,
    requests: DataFrame,
    run: Run,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Re-evaluate the requested listings. Only existing candidates are updated; all accepted documents are stored."""
    run = run.with_options(sites, landing.root, requests.select("run_id", *LISTING_KEY))

    def build_writes() -> list[Write]:
        outcomes = _evaluate_requests(landing, requests, sites)
        return [
            *_build_ingest_writes(store, outcomes, sites, run, "ingest"),
            _build_summary_write(requests, outcomes, run, "ingest"),
        ]

    run.commit_once(store, "ingest", build_writes)
    return run.recorded(store, "ingest")


def transform_listings(
    store: Store,
    rules: DataFrame,
    requests: DataFrame,
    run: Run,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Load the requested listings from their stored documents, processed or not, and report missing documents."""
    run = run.with_options(sites, rules, requests.select("run_id", *LISTING_KEY))

    def build_writes() -> list[Write]:
        requested_keys = stage(requests.select(*LISTING_KEY).distinct())
        conformed = stage(
            _conform_stored_documents(store, rules, requested_keys, sites)
        )
        missing_keys = requested_keys.join(conformed, LISTING_KEY, "left_anti")
        results = union_all(
            [
                conformed,
                *[_build_missing_document_errors(site, missing_keys) for site in sites],
            ]
        )
        return [
            *transform.build_load_writes(store, conformed, sites, run),
            transform.failures(results, run, "transform"),
            _build_summary_write(
                requests, _get_transform_outcomes(results), run, "transform"
            ),
        ]

    run.commit_once(store, "transform", build_writes)
    return run.recorded(store, "transform")


def run_listings(
    store: Store,
    landing: TableFolder,
    rules: DataFrame,
    requests: DataFrame,
    run: Run,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Ingest the requested listings, then load the accepted ones from their newly stored documents."""
    run = run.with_options(
        sites, landing.root, rules, requests.select("run_id", *LISTING_KEY)
    )

    def build_ingest_step_writes() -> list[Write]:
        return _build_ingest_writes(
            store, _evaluate_requests(landing, requests, sites), sites, run, "run"
        )

    def build_transform_step_writes() -> list[Write]:
        ingest_outcomes = run.recorded(store, "run", table=INGEST_LOG).select(
            *LISTING_KEY, "outcome", "reason"
        )
        conformed = stage(
            _conform_stored_documents(
                store, rules, ingest_outcomes.filter("outcome = 'accepted'"), sites
            )
        )
        outcomes = ingest_outcomes.filter("outcome != 'accepted'").unionByName(
            _get_transform_outcomes(conformed)
        )
        return [
            *transform.build_load_writes(store, conformed, sites, run),
            transform.failures(conformed, run, "run"),
            _build_summary_write(requests, outcomes, run, "run"),
        ]

    run.commit_once(store, "run-ingest", build_ingest_step_writes)
    run.commit_once(store, "run-transform", build_transform_step_writes)
    return run.recorded(store, "run")


def _evaluate_requests(
    landing: TableFolder, requests: DataFrame, sites: Sequence[Site]
) -> DataFrame:
    requested_listings = (
        requests.select(*LISTING_KEY).distinct().withColumn("url", listing_url(sites))
    )

    def evaluate_site(site: Site) -> DataFrame:
        return attempts.judge_by_newest(
            site, site.own(requested_listings), landing.read(site.log_table)
        )

    return union_all(run_concurrently(landing.spark, evaluate_site, sites))


def _build_ingest_writes(
    store: Store, outcomes: DataFrame, sites: Sequence[Site], run: Run, job: str
) -> list[Write]:
    return [
        *ingest.build_outcome_writes(store, outcomes, sites, run, job),
        ingest.rejects(outcomes, run, job),
    ]


def _conform_stored_documents(
    store: Store, rules: DataFrame, requested_keys: DataFrame, sites: Sequence[Site]
) -> DataFrame:
    def read_documents(site: Site) -> DataFrame:
        return site.kept_documents(
            lookup_rows(store, site.raw_table, site.own(requested_keys))
        )

    return conform(
        dict(zip(sites, run_concurrently(store.spark, read_documents, sites))), rules
    )


def _build_missing_document_errors(site: Site, missing_keys: DataFrame) -> DataFrame:
    return site.own(missing_keys).selectExpr(
        *LISTING_KEY, "'transform' AS stage", f"{site.missing_document} AS error"
    )


def _get_transform_outcomes(conformed: DataFrame) -> DataFrame:
    return conformed.selectExpr(
        *LISTING_KEY,
        "coalesce(stage || '_failed', 'loaded') AS outcome",
        "error AS reason",
    )


def _build_summary_write(
    requests: DataFrame, outcomes: DataFrame, run: Run, job: str
) -> Write:
    flags = _FLAGS_BY_COMMAND[job]
    request_outcomes = requests.selectExpr("run_id AS request_id", *LISTING_KEY).join(
        outcomes, LISTING_KEY
    )
    request_outcomes = request_outcomes.withColumns(
        {name: F.expr(condition) for name, condition in flags.items()}
    )
    return run.record(
        RUN_SUMMARIES, job, with_summary(request_outcomes, job.capitalize(), flags)
    )
