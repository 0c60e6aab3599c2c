"""Jobs that span stages or tables: per-listing requests, the daily run, setup, maintenance and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import export, load, requested, setup, upkeep
from lotledger.jobs.daily import run_daily
from lotledger.jobs.run import build_counter_exprs
from lotledger.operators.keyed import join_group_aggregates
from lotledger.operators.layout import union_all
from lotledger.plans.queues import INGEST_QUEUE, TRANSFORM_QUEUE
from lotledger.plans.requests import LISTING_COMMANDS, accepted
from lotledger.queries.loading import LISTING_COLUMNS
from lotledger.queries.workspace import Workspace
from lotledger.reports import health
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    ELIGIBILITY_DECISIONS,
    LISTING_KEY,
    LISTINGS,
    RAW_TABLES,
    RUN_REQUESTS,
    STORED_TABLES,
    Table,
)
from lotledger.sites import SITES, Site
from lotledger.sources.lookup import lookup_rows
from lotledger.sources.scratch import new_folder

_REQUEST_COLUMNS = ["request_id AS run_id", *LISTING_KEY]
# Omit the reason for failed fetches because the outcome already describes the failure.
_REASON_SQL = "IF(outcome = 'scrape_failed', NULL, reason) AS reason"


def ingest_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 'ingest' requests and return each outcome with the resulting candidate and raw row."""
    ws = Workspace(spark, data_dir)
    summaries = _run_requests(ws, "ingest")
    return _with_stored_state(
        ws, summaries, DISCOVERED_LISTINGS, "eligible", "ingested_at"
    ).selectExpr(
        *_REQUEST_COLUMNS,
        "outcome",
        _REASON_SQL,
        "eligible",
        "ingested_at",
        "raw_url",
        "raw_created_at",
        "processed",
    )


def transform_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 'transform' requests and return each outcome with the resulting raw and loaded rows."""
    ws = Workspace(spark, data_dir)
    summaries = _run_requests(ws, "transform")
    flag_exprs = build_counter_exprs(requested.TRANSFORM_FLAGS, "boolean")
    return _with_stored_state(
        ws, summaries, LISTINGS, "sale_price", "created_at", "updated_at"
    ).selectExpr(
        *_REQUEST_COLUMNS,
        *flag_exprs,
        "reason AS error",
        "processed",
        "sale_price",
        "created_at",
        "updated_at",
    )


def run_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the 'run' requests and return the stages each completed, with the resulting raw and loaded rows."""
    ws = Workspace(spark, data_dir)
    summaries = _run_requests(ws, "run")
    flag_exprs = build_counter_exprs(
        requested.INGEST_FLAGS | requested.TRANSFORM_FLAGS, "boolean"
    )
    return _with_stored_state(
        ws, summaries, LISTINGS, "sale_price", "updated_at"
    ).selectExpr(
        *_REQUEST_COLUMNS,
        "outcome",
        _REASON_SQL,
        *flag_exprs,
        "processed",
        "sale_price",
        "updated_at",
    )


def request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary line or failure reason for each listing request. Each command uses its own scratch store."""
    summaries = union_all(
        _run_requests(Workspace(spark, data_dir), command)
        for command in LISTING_COMMANDS
    )
    return summaries.selectExpr(
        "request_id AS run_id",
        "source_site",
        "job AS command",
        "source_listing_id",
        f"{requested.FAILED_CONDITION} AS failed",
        _REASON_SQL,
        f"IF({requested.FAILED_CONDITION}, NULL, summary_line) AS summary_line",
    )


def _run_requests(ws: Workspace, command: str) -> DataFrame:
    """Run the landed requests for one command against the scratch store and return their summaries."""
    requests = accepted(ws.read(RUN_REQUESTS), command)
    if command == "ingest":
        return requested.ingest_listings(ws.store, ws, requests, ws.run)
    if command == "transform":
        return requested.transform_listings(ws.store, ws.rules, requests, ws.run)
    return requested.run_listings(ws.store, ws, ws.rules, requests, ws.run)


def _with_stored_state(
    ws: Workspace, summaries: DataFrame, table: Table, *columns: str
) -> DataFrame:
    """Enrich each request summary with its listing's raw document metadata and ``columns`` from ``table``."""
    requested_keys = summaries.select(*LISTING_KEY).distinct()
    stored = ws.store.read(table).select(*LISTING_KEY, *columns)
    states = requested_keys.join(ws.raw_states(), LISTING_KEY, "left").join(
        stored, LISTING_KEY, "left"
    )
    return join_group_aggregates(summaries, states, LISTING_KEY)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline once for both sites and return all listings."""
    ws = Workspace(spark, data_dir)
    run_daily(ws.store, ws, ws.run)
    return ws.store.read(LISTINGS).selectExpr(*LISTING_COLUMNS)


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the four stored tables into a new store and profile the imported data."""
    ws = Workspace(spark, data_dir)
    setup.import_rows(
        ws.empty_store, {table: ws.read(table) for table in STORED_TABLES}, ws.run
    )
    return health.table_profile(
        {table: ws.empty_store.read(table) for table in STORED_TABLES}
    )


def archive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old documents and return every raw row with an ``archived`` flag."""
    ws = Workspace(spark, data_dir)
    upkeep.archive_documents(ws.store, ws.empty_store, ws.run)

    def select_metadata(site: Site, df: DataFrame, is_archived: bool) -> DataFrame:
        return df.selectExpr(
            f"'{site.raw_table.name}' AS table_name",
            f"* EXCEPT ({site.raw_column})",
            f"{is_archived} AS archived",
            f"bigint(octet_length({site.raw_column})) AS document_bytes",
        )

    active = [select_metadata(s, ws.store.read(s.raw_table), False) for s in SITES]
    archived = [
        select_metadata(
            s, ws.empty_store.read(upkeep.ARCHIVE_TABLES[s.raw_table]), True
        )
        for s in SITES
    ]
    return union_all([*active, *archived])


def restore_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old documents, then retrieve each 'transform' request's document from the store or the archive."""
    ws = Workspace(spark, data_dir)
    upkeep.archive_documents(ws.store, ws.empty_store, ws.run)
    requests = accepted(ws.read(RUN_REQUESTS), "transform")
    log = upkeep.restore_documents(ws.store, ws.empty_store, requests, ws.run)
    documents = union_all(
        site.kept_documents(lookup_rows(ws.store, site.raw_table, site.own(log)))
        for site in SITES
    )
    output_cols = [
        "found_in",
        "id",
        "url",
        "created_at",
        "processed",
        "document",
        "error",
    ]
    return log.join(documents, LISTING_KEY, "left").select(*LISTING_KEY, *output_cols)


def retract_rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged decisions and return every listing and document, flagging those retracted after rejection."""
    ws = Workspace(spark, data_dir)
    load.apply_decisions(ws.store, ws.read(ELIGIBILITY_DECISIONS), ws.run)
    upkeep.retract_rejected(ws.store, ws.run)
    size_exprs = {
        site.raw_table: f"bigint(octet_length({site.raw_column})) AS document_bytes"
        for site in SITES
    }
    dfs = []
    for table, quarantine_table in upkeep.RETRACTED_TABLES.items():
        select_exprs = [
            f"'{table.name}' AS table_name",
            "id",
            *LISTING_KEY,
            size_exprs.get(table, "sale_price"),
        ]
        dfs.append(ws.store.read(table).selectExpr(*select_exprs, "false AS retracted"))
        dfs.append(
            ws.store.read(quarantine_table).selectExpr(
                *select_exprs, "true AS retracted", "reason"
            )
        )
    output_cols = [
        "table_name",
        "id",
        *LISTING_KEY,
        "retracted",
        "reason",
        "sale_price",
        "document_bytes",
    ]
    return union_all(dfs).select(*output_cols)


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the store and return the ingest and transform queues for all sites, flagging requeued rows."""
    ws = Workspace(spark, data_dir)
    repaired = upkeep.repair(ws.store, ws.run).selectExpr(
        "table_name", "id", "true AS requeued"
    )
    queues = {
        DISCOVERED_LISTINGS: INGEST_QUEUE,
        **dict.fromkeys(RAW_TABLES, TRANSFORM_QUEUE),
    }
    pending = union_all(
        ws.store.read(table)
        .filter(queue.waiting)
        .selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            *LISTING_KEY,
            f"{queue.since} AS waiting_since",
        )
        for table, queue in queues.items()
    )
    return pending.join(repaired, ["table_name", "id"], "left").fillna(
        False, ["requeued"]
    )


def export_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all listings partitioned by site and month and return the manifest statistics."""
    listings = Workspace(spark, data_dir).read(LISTINGS)
    return export.export_listings(listings, new_folder(spark, "export")).drop("folder")
