"""Find crawls that failed on a bad page, and request retries for those not covered by a later crawl."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.jobs.run import Run
from lotledger.operators.keyed import aggregate, join_group_aggregates
from lotledger.operators.layout import union_all
from lotledger.operators.thresholds import find_next_at_most
from lotledger.plans import discovery
from lotledger.plans.requests import accepted
from lotledger.schemas import CRAWL_REVIEWS, INDEX_PAGES, RETRY_REQUESTS, RUN_REQUESTS
from lotledger.sites import SITES, Site
from lotledger.sources.folder import TableFolder
from lotledger.sources.scratch import stage
from lotledger.sources.store import Store, Write

JOB = "retry-discovers"


def retry_failed_discovers(
    store: Store, landing: TableFolder, run: Run, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Review the discover requests in ``landing``, add any required retries to retry_requests, and return the review.

    A failed crawl is covered by the site's first subsequent crawl that reached its cutoff or an empty page, and whose
    cutoff was no later. Each site with uncovered failures gets one request with no limit, using their earliest
    cutoff. The crawler executes the request separately, and it is not reissued until another crawl fails.
    """
    run = run.with_options(sites, landing.root)

    def build_writes() -> list[Write]:
        crawls = stage(_get_crawl_results(landing, sites))
        failed = crawls.filter("failed")
        completed = crawls.filter("stop_reason IN ('cutoff', 'empty')")
        failure_coverage = find_next_at_most(
            failed,
            completed,
            ["source_site"],
            ["requested", "run_id"],
            "unix_date(cutoff)",
        )
        failure_coverage = stage(
            failure_coverage.selectExpr("* EXCEPT (next)", "next.run_id AS made_up_by")
        )
        required_retries = aggregate(
            failure_coverage.filter("made_up_by IS NULL"),
            ["source_site"],
            "min(cutoff) AS scrape_date",
            "max(struct(requested, run_id)).run_id AS last_failure",
        )
        failure_review = join_group_aggregates(
            failure_coverage, required_retries, ["source_site"], "left"
        )
        failure_review = failure_review.withColumn(
            "retry_cutoff", F.expr("IF(made_up_by IS NULL, scrape_date, NULL)")
        )
        review = union_all(
            [failure_review, crawls.filter("NOT failed")]
        ).withColumnRenamed("run_id", "request_id")
        return [
            run.record(CRAWL_REVIEWS, JOB, review),
            _build_new_requests_write(store, landing, required_retries, run, sites),
        ]

    run.commit_once(store, JOB, build_writes)
    return run.recorded(store, JOB, table=CRAWL_REVIEWS)


def _get_crawl_results(landing: TableFolder, sites: Sequence[Site]) -> DataFrame:
    requests = accepted(landing.read(RUN_REQUESTS), "discover", sites)
    reached_items = discovery.filter_reached_items(
        stage(discovery.requested_items(requests, landing.read(INDEX_PAGES), sites))
    )
    return discovery.endings(requests, reached_items).selectExpr(
        *discovery.REQUEST_KEY,
        "unix_micros(requested_at) AS requested",
        "cutoff",
        "stop_reason",
        "bad_page",
        "bad_page IS NOT NULL AS failed",
    )


def _build_new_requests_write(
    store: Store,
    landing: TableFolder,
    required_retries: DataFrame,
    run: Run,
    sites: Sequence[Site],
) -> Write:
    """Build the write for retry requests that do not exist yet, assigning run ids above the current maximum."""
    existing_retries = store.read(RETRY_REQUESTS)
    max_run_id = (
        union_all([landing.read(RUN_REQUESTS), existing_retries])
        .agg(F.max("run_id"))
        .first()[0]
        or 0
    )
    columns = dict.fromkeys(
        ["source_listing_id", "max_candidates", "batch_size"], F.lit(None)
    ) | {
        "run_id": max_run_id
        + F.array_position(F.lit([site.name for site in sites]), F.col("source_site")),
        "command": F.lit("discover"),
        "requested_at": run.time,
    }
    return Write(
        RETRY_REQUESTS,
        required_retries.join(
            existing_retries, RETRY_REQUESTS.key, "left_anti"
        ).withColumns(columns),
    )
