"""Queries that load raw documents and staged records into the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import backfill, drain, load, transform
from lotledger.jobs.run import build_counter_exprs
from lotledger.operators.layout import union_all
from lotledger.plans.queues import TRANSFORM_QUEUE
from lotledger.queries.workspace import Workspace
from lotledger.schemas import (
    CHECKED_CHANGES,
    LISTING_CHANGES,
    LISTING_FIELDS,
    LISTING_KEY,
    LISTINGS,
    QUARANTINED_CHANGES,
)
from lotledger.sites import SITE1, SITE2, Site

LISTING_COLUMNS = [*LISTING_KEY, "id", *LISTING_FIELDS, "created_at", "updated_at"]


def pending_documents(
    spark: SparkSession, data_dir: str, batch_size: int | None = 200
) -> DataFrame:
    """Return each site's next transform batch, made up of its oldest unprocessed documents."""
    size_expr = "bigint(octet_length(document)) AS document_bytes"
    batches = union_all(
        TRANSFORM_QUEUE.numbered_batch(
            site, documents.selectExpr("*", size_expr), batch_size
        )
        for site, documents in Workspace(spark, data_dir).documents().items()
    )
    output_cols = ["id", "source_listing_id", "url", "created_at", "document_bytes"]
    return batches.selectExpr(
        "source_site", "int(queue_pos) AS queue_pos", *output_cols
    )


def transform_discovered_site1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all unprocessed site1 pages and return the site's listings."""
    return _transform_results(Workspace(spark, data_dir), SITE1)


def transform_discovered_site2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all unprocessed site2 payloads and return the site's listings."""
    return _transform_results(Workspace(spark, data_dir), SITE2)


def _transform_results(ws: Workspace, site: Site) -> DataFrame:
    transform.transform_discovered(ws.store, ws.rules, ws.run, [site])
    return (
        site.own(ws.store.read(LISTINGS))
        .selectExpr(*LISTING_COLUMNS)
        .drop("source_site")
    )


def transform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transform on all unprocessed documents and return the summary for each site."""
    ws = Workspace(spark, data_dir)
    summaries = transform.transform_discovered(ws.store, ws.rules, ws.run, dry_run=True)
    return summaries.selectExpr(
        "source_site", *build_counter_exprs(transform.COUNTERS), "summary_line"
    )


def drain_transform_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the transform backlog one third at a time and return the summary for each batch."""
    ws = Workspace(spark, data_dir)
    counter_exprs = build_counter_exprs(
        ["selected", "loaded", "transform_failed", "load_failed", "remaining"]
    )
    summaries = drain.drain_transform_queue(ws.store, ws.rules, ws.run)
    return summaries.selectExpr(
        "source_site", "int(counters['batch_no']) AS round_no", *counter_exprs
    )


def validate_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged listing records and report each as valid, or quarantined with its first violation."""
    ws = Workspace(spark, data_dir)
    load.validate_changes(ws.empty_store, ws.read(LISTING_CHANGES))
    valid = ws.empty_store.read(CHECKED_CHANGES).selectExpr(
        "change_id", "true AS valid"
    )
    quarantined = ws.empty_store.read(QUARANTINED_CHANGES).selectExpr(
        "change_id", "false AS valid", "violation"
    )
    return union_all([valid, quarantined])


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged records and return every listing with its raw document's processed flag."""
    ws = Workspace(spark, data_dir)
    load.load_changes(ws.store, ws.read(LISTING_CHANGES), ws.rules, ws.run)
    raw_flags = ws.raw_states().selectExpr(*LISTING_KEY, "processed AS raw_processed")
    return (
        ws.store.read(LISTINGS)
        .join(raw_flags, LISTING_KEY, "left")
        .selectExpr(*LISTING_COLUMNS, "raw_processed")
    )


def rebuild_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the listings table from all stored raw documents and return it."""
    ws = Workspace(spark, data_dir)
    backfill.rebuild_listings(ws.store, ws.empty_store, ws.rules, ws.run)
    return ws.empty_store.read(LISTINGS).selectExpr(*LISTING_KEY, *LISTING_FIELDS)


def normalize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill canonical models and report the rule applied to each listing and whether its model changed."""
    ws = Workspace(spark, data_dir)
    return backfill.normalize_models(ws.store, ws.rules)
