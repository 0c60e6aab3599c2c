"""Operational reports for monitoring jobs and maintaining their rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import ingest, transform
from lotledger.plans import attempts
from lotledger.queries.workspace import AS_OF, Workspace
from lotledger.reports import changes, crawl, health, mappings
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    EXCLUSION_TERMS,
    INDEX_PAGES,
    LISTING_CHANGES,
    LISTING_KEY,
    LISTINGS,
    REJECTS,
    RESPONSE_LOG,
    STORED_TABLES,
)
from lotledger.sites import SITES


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingest and transform and return the pending listings they would reject."""
    ws = Workspace(spark, data_dir)
    ingest.ingest_discovered(ws.store, ws, ws.run, dry_run=True)
    transform.transform_discovered(ws.store, ws.rules, ws.run, dry_run=True)
    return ws.run.recorded(ws.store, table=REJECTS).select(
        *LISTING_KEY, "stage", "reason"
    )


def reject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules and parsers reject the most listings."""
    return health.reject_breakdown(reject_log(spark, data_dir))


def listing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's state across the four stored tables."""
    ws = Workspace(spark, data_dir)
    return health.listing_states(*[ws.read(table) for table in STORED_TABLES])


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose state is inconsistent across the four stored tables."""
    return health.audit(listing_states(spark, data_dir))


def discovery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly candidate funnel through decision, ingest, load and sale."""
    ws = Workspace(spark, data_dir)
    return health.funnel(ws.read(DISCOVERED_LISTINGS), ws.read(LISTINGS))


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of the ingest and transform queues."""
    ws = Workspace(spark, data_dir)
    raw_tables = [ws.read(site.raw_table) for site in SITES]
    return health.backlog(ws.read(DISCOVERED_LISTINGS), raw_tables, AS_OF.date())


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each site's crawls."""
    return health.coverage_gaps(Workspace(spark, data_dir).read(DISCOVERED_LISTINGS))


def end_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose end date differs between the index and the loaded row."""
    ws = Workspace(spark, data_dir)
    return health.end_date_mismatches(ws.read(DISCOVERED_LISTINGS), ws.read(LISTINGS))


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch failure counts and recovery status per listing."""
    return crawl.retry_report(
        attempts.build_attempt_history(Workspace(spark, data_dir).logs())
    )


def candidate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each listing appeared in crawls and whether it changed between appearances."""
    return crawl.sightings(Workspace(spark, data_dir).read(INDEX_PAGES))


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which URLs account for at least 0.5% of browser responses."""
    return crawl.frequent_urls(Workspace(spark, data_dir).read(RESPONSE_LOG))


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored fields that would change if the raw documents were reprocessed."""
    ws = Workspace(spark, data_dir)
    return changes.detect_field_drift(ws.read(LISTINGS), ws.documents(), ws.rules)


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged changes that alter a listing's price or sale status."""
    ws = Workspace(spark, data_dir)
    return changes.price_corrections(ws.read(LISTING_CHANGES), ws.read(LISTINGS))


def rescreen_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored raw documents that the workspace's exclusion terms would reject."""
    ws = Workspace(spark, data_dir)
    return changes.rescreen(ws.documents(), ws.read(EXCLUSION_TERMS), ws.read(LISTINGS))


def unmapped_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model spellings that match no mapping rule, most frequent first."""
    ws = Workspace(spark, data_dir)
    return mappings.unmapped_models(ws.read(LISTINGS), ws.rules)


def mapping_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which mapping rules are applied, overridden or never matched."""
    ws = Workspace(spark, data_dir)
    return mappings.rule_usage(ws.read(LISTINGS), ws.rules)


def suggest_model_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest mapping rules for unmapped and misspelled model names."""
    ws = Workspace(spark, data_dir)
    return mappings.suggest_rules(ws.read(LISTINGS), ws.rules)
