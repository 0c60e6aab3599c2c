"""Small metrics tables maintained incrementally from a growing log. Each batch applies its deltas to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.functions.text import fold
from lotledger.jobs.run import Run
from lotledger.operators.keyed import filter_to_batch_range
from lotledger.operators.layout import union_all
from lotledger.plans import conform
from lotledger.schemas import LISTING_KEY, Table
from lotledger.sites import SITE1
from lotledger.sources.scratch import stage
from lotledger.sources.store import Store, Write
from lotledger.streaming.sink import Sink
from lotledger.streaming.versions import latest_version_updates

_HOUR_KEY = ["source_site", "hour_start"]
_MONTH_KEY = ["make_key", "end_month"]

FETCH_HEALTH = Table(
    "fetch_health",
    """source_site string, hour_start timestamp, attempts bigint, succeeded bigint, throttled bigint,
       server_errors bigint, unanswered bigint, listing_count bigint, failure_rate double""",
    key=_HOUR_KEY,
)
FETCHED_LISTINGS = Table(
    "fetched_listings",
    "source_site string, hour_start timestamp, source_listing_id string",
    key=[*_HOUR_KEY, "source_listing_id"],
)
MARKET_TOTALS = Table(
    "market_totals",
    "make_key string, end_month date, listing_count bigint, sold_count bigint, turnover bigint",
    key=_MONTH_KEY,
)
COUNTED_VERSIONS = Table(
    "counted_versions",
    """source_site string, source_listing_id string, transformed_at timestamp, change_id bigint,
       make_key string, end_month date, sold boolean, sale_price int""",
    key=LISTING_KEY,
    bucket_by="source_listing_id",
)

_FETCH_COUNTERS = {
    "attempts": "true",
    "succeeded": SITE1.answered,
    "throttled": "status = 429",
    "server_errors": "status BETWEEN 500 AND 599",
    "unanswered": "status IS NULL",
}


def stream_fetch_health(sink: Sink, fetch_log: DataFrame) -> StreamingQuery:
    """Maintain fetch_health: fetch counts by outcome, per site and UTC hour."""
    store = sink.store
    fetches = fetch_log.selectExpr(
        "fetch_id",
        *LISTING_KEY,
        "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600) AS hour_start",
        *[f"{condition} AS {name}" for name, condition in _FETCH_COUNTERS.items()],
    ).dropDuplicates(["fetch_id"])

    def plan_writes(batch: DataFrame, run: Run) -> list[Write]:
        count_exprs = [
            F.expr(f"count_if({name}) AS {name}") for name in _FETCH_COUNTERS
        ]
        listing_counts = stage(batch.groupBy(*FETCHED_LISTINGS.key).agg(*count_exprs))
        existing_keys = filter_to_batch_range(
            store.read(FETCHED_LISTINGS, matching=listing_counts),
            listing_counts,
            "hour_start",
        )
        new_keys = listing_counts.select(*FETCHED_LISTINGS.key).join(
            existing_keys, FETCHED_LISTINGS.key, "left_anti"
        )
        deltas = union_all(
            [listing_counts, new_keys.withColumn("listing_count", F.lit(1))]
        )
        hourly_totals = _apply_counter_deltas(
            store, FETCH_HEALTH, deltas.drop("source_listing_id")
        )
        return [
            Write(
                FETCH_HEALTH,
                hourly_totals.withColumn(
                    "failure_rate", F.expr("(attempts - succeeded) / attempts")
                ),
            ),
            Write(FETCHED_LISTINGS, new_keys),
        ]

    return sink.start("fetch-health", fetches, plan_writes)


def stream_market_totals(sink: Sink, changes: DataFrame) -> StreamingQuery:
    """Maintain market_totals: aggregates per make and month over the latest valid version of each staged listing.

    A superseded version is retracted from its original make and month, and empty groups are deleted. The streaming
    state identifies which listings a batch updates, so only their previously counted versions are looked up.
    """
    store = sink.store

    def plan_writes(batch: DataFrame, run: Run) -> list[Write]:
        latest_versions = stage(batch)
        superseded = store.locate(COUNTED_VERSIONS, latest_versions.filter("replaces"))
        totals = stage(
            _apply_counter_deltas(
                store,
                MARKET_TOTALS,
                _signed_contributions(latest_versions, 1).unionByName(
                    _signed_contributions(superseded, -1)
                ),
            )
        )
        return [
            Write(
                MARKET_TOTALS,
                totals.filter("listing_count > 0"),
                deleted=totals.filter("listing_count = 0"),
            ),
            Write(COUNTED_VERSIONS, latest_versions),
        ]

    group_cols = {
        "make_key": fold("make"),
        "end_month": F.trunc("auction_end_date", "month"),
    }
    versions = conform.valid_changes(conform.with_violation(changes)).withColumns(
        group_cols
    )
    updates = latest_version_updates(
        versions.select(*COUNTED_VERSIONS.columns), LISTING_KEY, conform.VERSION_ORDER
    )
    return sink.start("market-totals", updates, plan_writes)


def _signed_contributions(versions: DataFrame, sign: int) -> DataFrame:
    return versions.selectExpr(
        *_MONTH_KEY,
        f"{sign} AS listing_count",
        f"IF(sold, {sign}, 0) AS sold_count",
        f"IF(sold, {sign} * sale_price, 0) AS turnover",
    )


def _apply_counter_deltas(store: Store, table: Table, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the counters read from ``table`` and return only the affected rows."""
    counter_cols = [column for column in deltas.columns if column not in table.key]
    stored = store.read(table, matching=deltas.select(*table.key).distinct())
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counter_cols]
    return (
        deltas.unionByName(stored.select(*deltas.columns))
        .groupBy(*table.key)
        .agg(*sum_exprs)
    )
