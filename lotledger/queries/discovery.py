"""Discovery queries that extract candidate listings from index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import discover, recovery
from lotledger.jobs.run import build_counter_exprs
from lotledger.plans import discovery, index, requests
from lotledger.queries.workspace import Workspace
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    INDEX_PAGES,
    LISTING_KEY,
    RESPONSE_LOG,
    RUN_REQUESTS,
)
from lotledger.sites import SITE1, SITE2, Site, captures
from lotledger.sources.scratch import stage


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its resolved job and options, or its validation error."""
    routed = requests.route(Workspace(spark, data_dir).read(RUN_REQUESTS))
    return routed.select("run_id", "error", "job", "cutoff", "row_limit", "idle")


def index_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the status and coverage of every landed index page."""
    return index.page_profile(Workspace(spark, data_dir).read(INDEX_PAGES))


def index_capture_site2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed-auctions response and its signature for each browser visit to the site2 index."""
    return captures.index_captures(
        Workspace(spark, data_dir).read(RESPONSE_LOG), SITE2.api_url
    )


def candidates_site1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse site1 index items into candidates, flagging invalid items."""
    return index.candidates(Workspace(spark, data_dir).read(INDEX_PAGES), SITE1)


def candidates_site2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse site2 index items into candidates, flagging invalid items."""
    return index.candidates(Workspace(spark, data_dir).read(INDEX_PAGES), SITE2)


def discovery_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index items scanned by each discover request, with their outcomes."""
    ws = Workspace(spark, data_dir)
    valid_requests = requests.accepted(ws.read(RUN_REQUESTS), "discover")
    items = discovery.filter_reached_items(
        stage(discovery.requested_items(valid_requests, ws.read(INDEX_PAGES)))
    )
    return items.filter("pos IS NOT NULL").select(
        "run_id", "page", "pos", *LISTING_KEY, "auction_end_date", "outcome"
    )


def discovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run discovery and return the summary and stop reason for each request."""
    ws = Workspace(spark, data_dir)
    return discover.discover(ws.store, ws, ws.run, dry_run=True).selectExpr(
        "request_id AS run_id",
        "source_site",
        *build_counter_exprs(discover.COUNTERS),
        "outcome AS stop_reason",
        "summary_line",
    )


def retry_failed_discovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each discover request failed, with the later request that covered it or its retry."""
    ws = Workspace(spark, data_dir)
    report = recovery.retry_failed_discovers(ws.empty_store, ws, ws.run)
    output_cols = [
        "cutoff",
        "stop_reason",
        "failed",
        "bad_page",
        "made_up_by",
        "retry_cutoff",
    ]
    return report.selectExpr("request_id AS run_id", "source_site", *output_cols)


def discover_site1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all site1 discover requests and return the site's candidates."""
    return _discovery_results(Workspace(spark, data_dir), SITE1)


def discover_site2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all site2 discover requests and return the site's candidates."""
    return _discovery_results(Workspace(spark, data_dir), SITE2)


def _discovery_results(ws: Workspace, site: Site) -> DataFrame:
    discover.discover(ws.store, ws, ws.run, [site])
    candidates = site.own(ws.store.read(DISCOVERED_LISTINGS))
    return candidates.selectExpr(
        "source_listing_id", "* EXCEPT (source_site, source_listing_id)"
    )
