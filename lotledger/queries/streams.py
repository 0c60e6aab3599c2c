"""Queries that run each streaming job until it has processed all available input.

``options`` are passed to the file source. For example, maxBytesPerTrigger limits the micro-batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.keyed import aggregate
from lotledger.operators.layout import union_all
from lotledger.queries.workspace import AS_OF, Workspace
from lotledger.schemas import (
    DISCOVERED_LISTINGS,
    FETCH_LOG,
    INDEX_PAGES,
    LISTING_CHANGES,
    LISTING_FIELDS,
    LISTING_KEY,
    LISTINGS,
    RESPONSE_LOG,
)
from lotledger.sites import SITE1, SITE2, SITES, Site
from lotledger.sources.store import Store
from lotledger.streaming import discovery, ingest, listings, monitors
from lotledger.streaming.full_run import run_streams
from lotledger.streaming.sink import Sink


def stream_discovery(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Stream the index pages and return each saved listing with its final state in discovered_listings."""
    ws = Workspace(spark, data_dir)
    pages = ws.stream(INDEX_PAGES, **options)
    query = discovery.stream_discovery(Sink(ws.store, as_of=AS_OF), pages, ws)
    query.awaitTermination()
    saved = ws.store.read(discovery.LISTING_SAVES).join(
        ws.store.read(DISCOVERED_LISTINGS), LISTING_KEY
    )
    candidate_cols = ["url", "title", "auction_end_date", "is_new", "eligible"]
    return saved.selectExpr(
        *LISTING_KEY, "saves", "last_save.run_id AS last_run_id", *candidate_cols
    )


def stream_ingest_site1(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Stream the fetch log into an empty store and return each listing's eligibility and raw page metadata."""
    ws = Workspace(spark, data_dir)
    query = ingest.stream_fetches(
        Sink(ws.empty_store, as_of=AS_OF), ws.stream(FETCH_LOG, **options)
    )
    query.awaitTermination()
    return _read_verdicts(ws.empty_store, SITE1, "fetch_id")


def stream_ingest_site2(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Stream the response log into an empty store and return each listing's eligibility and raw payload metadata."""
    ws = Workspace(spark, data_dir)
    query = ingest.stream_visits(
        Sink(ws.empty_store, as_of=AS_OF), ws.stream(RESPONSE_LOG, **options)
    )
    query.awaitTermination()
    return _read_verdicts(ws.empty_store, SITE2, "visit_id")


def _read_verdicts(store: Store, site: Site, attempt_id_alias: str) -> DataFrame:
    size_expr = f"bigint(octet_length({site.raw_column})) AS raw_bytes"
    document_sizes = store.read(site.raw_table).selectExpr(*LISTING_KEY, size_expr)
    decisions = store.read(ingest.LISTING_VERDICTS).join(
        document_sizes, LISTING_KEY, "left"
    )
    return decisions.selectExpr(
        "source_listing_id",
        "documents",
        f"newest.attempt_id AS {attempt_id_alias}",
        "newest.eligible",
        "newest.reason",
        f"kept.attempt_id AS raw_{attempt_id_alias}",
        "raw_bytes",
    )


def stream_transform(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Stream both raw tables and return the upserted listings."""
    ws = Workspace(spark, data_dir)
    base_version = ws.store.version
    raw_streams = {site: ws.stream(site.raw_table, **options) for site in SITES}
    query = listings.stream_documents(
        Sink(ws.store, as_of=AS_OF), raw_streams, ws.rules
    )
    query.awaitTermination()
    return ws.store.changed_since(LISTINGS, base_version).selectExpr(
        *LISTING_KEY, *LISTING_FIELDS, "created_at"
    )


def stream_load_listings(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Stream the staged records and return each upserted listing with the ID of the applied change."""
    ws = Workspace(spark, data_dir)
    base_version = ws.store.version
    query = listings.stream_changes(
        Sink(ws.store, as_of=AS_OF), ws.stream(LISTING_CHANGES, **options), ws.rules
    )
    query.awaitTermination()
    upserted = ws.store.changed_since(LISTINGS, base_version).join(
        ws.store.read(listings.LOADED_VERSIONS), LISTING_KEY
    )
    return upserted.selectExpr(*LISTING_KEY, "change_id", *LISTING_FIELDS, "created_at")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Stream the fetch log and return the hourly fetch metrics."""
    ws = Workspace(spark, data_dir)
    query = monitors.stream_fetch_health(
        Sink(ws.empty_store, as_of=AS_OF), ws.stream(FETCH_LOG, **options)
    )
    query.awaitTermination()
    return ws.empty_store.read(monitors.FETCH_HEALTH)


def stream_market_totals(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Stream the staged records and return the monthly totals per make."""
    ws = Workspace(spark, data_dir)
    query = monitors.stream_market_totals(
        Sink(ws.empty_store, as_of=AS_OF), ws.stream(LISTING_CHANGES, **options)
    )
    query.awaitTermination()
    return ws.empty_store.read(monitors.MARKET_TOTALS)


def stream_full_run(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
    """Run all streams and a transform, then return each listing's state across the four stored tables."""
    ws = Workspace(spark, data_dir)
    run_streams(ws.store, ws, ws.run, **options)
    table_exprs = {
        DISCOVERED_LISTINGS: ["title", "eligible", "eligibility_reason"],
        SITE1.raw_table: [
            "processed AS html_processed",
            "bigint(octet_length(raw_html)) AS html_bytes",
        ],
        SITE2.raw_table: [
            "processed AS json_processed",
            "bigint(octet_length(raw_json)) AS json_bytes",
        ],
        LISTINGS: ["sale_price", "sold", "updated_at"],
    }
    combined = union_all(
        ws.store.read(table).selectExpr(*LISTING_KEY, *exprs)
        for table, exprs in table_exprs.items()
    )
    return aggregate(
        combined,
        LISTING_KEY,
        *[f"max({name}) AS {name}" for name in combined.drop(*LISTING_KEY).columns],
    )
