"""Ingest queries that evaluate fetched documents for eligibility and store the accepted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import ingest, load
from lotledger.jobs.run import build_counter_exprs
from lotledger.operators.layout import union_all
from lotledger.plans import attempts
from lotledger.plans.queues import INGEST_QUEUE
from lotledger.queries.workspace import Workspace
from lotledger.schemas import (
    APPLIED_DECISIONS,
    DISCOVERED_LISTINGS,
    ELIGIBILITY_DECISIONS,
    FETCH_LOG,
    INGEST_LOG,
    LISTING_KEY,
    RESPONSE_LOG,
)
from lotledger.sites import SITE1, SITE2, SITES, Site, captures


def pending_candidates(
    spark: SparkSession, data_dir: str, batch_size: int | None = 200
) -> DataFrame:
    """Return each site's next ingest batch, made up of its oldest pending candidates."""
    discovered = Workspace(spark, data_dir).read(DISCOVERED_LISTINGS)
    batches = union_all(
        INGEST_QUEUE.numbered_batch(site, discovered, batch_size) for site in SITES
    )
    output_cols = [
        "id",
        "source_listing_id",
        "url",
        "title",
        "auction_end_date",
        "discovered_at",
    ]
    return batches.selectExpr(
        "source_site", "int(queue_pos) AS queue_pos", *output_cols
    )


def listing_capture_site2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload captured by each browser visit to a site2 listing, or the reason it is missing."""
    visits = captures.listing_visits(
        Workspace(spark, data_dir).read(RESPONSE_LOG), SITE2.api_url
    )
    return visits.select(
        *captures.VISIT_KEY, "visited_at", "seq", "status", "state", "payload"
    )


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful fetch for each listing across the fetch and response logs."""
    return attempts.latest_successes(
        attempts.build_attempt_history(Workspace(spark, data_dir).logs())
    )


def eligibility_site1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligibility decision for every fetched site1 page."""
    decisions = attempts.evaluate_attempts(
        SITE1, Workspace(spark, data_dir).read(FETCH_LOG)
    )
    return decisions.withColumnRenamed("attempt_id", "fetch_id")


def eligibility_site2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligibility decision for every captured site2 payload."""
    decisions = attempts.evaluate_attempts(
        SITE2, Workspace(spark, data_dir).read(RESPONSE_LOG)
    )
    return decisions.withColumnRenamed("attempt_id", "visit_id")


def ingest_discovered_site1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending site1 candidates and return their outcomes, eligibility and raw page metadata."""
    document_expr = "bigint(octet_length(raw_html)) AS raw_bytes"
    return _ingest_results(Workspace(spark, data_dir), SITE1, "fetch_id", document_expr)


def ingest_discovered_site2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending site2 candidates and return their outcomes, eligibility and raw payloads."""
    return _ingest_results(Workspace(spark, data_dir), SITE2, "visit_id", "raw_json")


def _ingest_results(
    ws: Workspace, site: Site, attempt_id_alias: str, document_expr: str
) -> DataFrame:
    ingest.ingest_discovered(ws.store, ws, ws.run, [site])
    outcomes = ws.store.read(INGEST_LOG).selectExpr(
        *LISTING_KEY, "outcome", f"attempt_id AS {attempt_id_alias}"
    )
    decisions = ws.store.read(DISCOVERED_LISTINGS, matching=outcomes).select(
        *LISTING_KEY, "eligible", "eligibility_reason", "ingested_at"
    )
    raw_documents = ws.store.read(site.raw_table, matching=outcomes).selectExpr(
        *LISTING_KEY,
        "url AS raw_url",
        "created_at AS raw_created_at",
        "processed",
        document_expr,
    )
    return (
        outcomes.join(decisions, LISTING_KEY)
        .join(raw_documents, LISTING_KEY, "left")
        .drop("source_site")
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingest on all pending candidates and return the summary for each site."""
    ws = Workspace(spark, data_dir)
    summaries = ingest.ingest_discovered(ws.store, ws, ws.run, dry_run=True)
    return summaries.selectExpr(
        "source_site", *build_counter_exprs(ingest.COUNTERS), "summary_line"
    )


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on missed daily runs and return the attempt that determines each pending candidate's eligibility."""
    ws = Workspace(spark, data_dir)
    return ingest.run_catch_up(ws.store, ws, ws.run).selectExpr(
        *LISTING_KEY,
        "failed_days",
        "decided_on",
        "attempt_id",
        "nullif(outcome, 'scrape_failed') = 'accepted' AS eligible",
        "IF(outcome = 'rejected', reason, NULL) AS eligibility_reason",
    )


def apply_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged eligibility decisions and return every candidate with its effective decision."""
    ws = Workspace(spark, data_dir)
    load.apply_decisions(ws.store, ws.read(ELIGIBILITY_DECISIONS), ws.run)
    applied = ws.store.read(APPLIED_DECISIONS).select(*LISTING_KEY, "decision_id")
    candidates = ws.store.read(DISCOVERED_LISTINGS).join(applied, LISTING_KEY, "left")
    return candidates.select(
        "id",
        *LISTING_KEY,
        "decision_id",
        "eligible",
        "eligibility_reason",
        "ingested_at",
    )
