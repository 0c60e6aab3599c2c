"""Export listings for analysts as Parquet, partitioned by site and month.

Each export writes ``editions/<edition>/site=<site>/month=<YYYY-MM>`` and then atomically updates the
manifest, which points to the current directory of every partition. Re-exporting a month therefore
replaces only that month's partitions, and in-flight reads of the old files can still finish.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.keyed import aggregate
from lotledger.schemas import LISTINGS, Table
from lotledger.sources.scratch import scratch_space, stage
from lotledger.sources.store import Store, Write

MANIFEST = Table(
    "manifest",
    """source_site string NOT NULL, end_month date NOT NULL, row_count bigint, sold_count bigint, price_sum bigint,
       null_mileage bigint, null_vin bigint, model_bytes bigint, folder string NOT NULL""",
)
_END_MONTH = "trunc(auction_end_date, 'month')"
_MANIFEST_AGGREGATES = (
    "count(*) AS row_count",
    "count_if(sold) AS sold_count",
    "sum(sale_price) AS price_sum",
    "count_if(mileage IS NULL) AS null_mileage",
    "count_if(vin IS NULL) AS null_vin",
    "coalesce(sum(octet_length(model_raw)), 0) AS model_bytes",
)


class IncompleteExportError(RuntimeError):
    """Raised when the exported files do not reconcile with the source table. The manifest is left unchanged."""


def export_listings(
    listings_df: DataFrame, destination: str, months: Sequence[date] | None = None
) -> DataFrame:
    """Export all listings, or only those ending in the months of the given dates, and return the manifest.

    Manifest statistics are computed from the written files and reconciled against the source table.
    """
    spark = listings_df.sparkSession
    manifest_store = Store(spark, destination)
    month_filter = (
        F.lit(True)
        if months is None
        else F.col("end_month").isin([day.replace(day=1) for day in months])
    )
    export_df = (
        listings_df.withColumn("end_month", F.expr(_END_MONTH))
        .filter(month_filter)
        .drop("end_month")
    )

    edition_dir = f"editions/{manifest_store.version + 1:05d}-{uuid4().hex[:8]}"
    written_df = _write_partitions(export_df, f"{manifest_store.root}/{edition_dir}")
    with scratch_space(spark):
        actual_df = stage(
            _compute_manifest_stats(
                written_df,
                f"regexp_extract(min(_metadata.file_path), '({edition_dir}/.*)/') AS folder",
            )
        )
        expected_df = _compute_manifest_stats(export_df)
        comparison_df = (
            actual_df.drop("folder")
            .unionByName(expected_df)
            .groupBy(*expected_df.columns)
            .count()
        )
        if mismatch := comparison_df.filter("count = 1").first():
            raise IncompleteExportError(
                f"the files of {mismatch.source_site} {mismatch.end_month} differ from the table"
            )
        manifest_store.commit(
            [
                Write(
                    MANIFEST,
                    manifest_store.read(MANIFEST)
                    .filter(~month_filter)
                    .unionByName(actual_df),
                    replace=True,
                )
            ]
        )
    return manifest_store.read(MANIFEST)


def read_export(spark: SparkSession, destination: str) -> DataFrame:
    """Read the exported listings from the site and month partitions listed in the manifest."""
    manifest_store = Store(spark, destination)
    partition_paths = [
        f"{manifest_store.root}/{unquote(entry.folder)}"
        for entry in manifest_store.read(MANIFEST).collect()
    ]
    return spark.read.schema(LISTINGS.ddl).parquet(*partition_paths)


def _write_partitions(listings_df: DataFrame, path: str) -> DataFrame:
    """Write the listings as partitioned Parquet and read them back.

    The site is also kept as a data column because partition paths cannot distinguish '' from null.
    """
    with_partition_cols_df = listings_df.selectExpr(
        "*", "source_site AS site", "substr(string(auction_end_date), 1, 7) AS month"
    )
    # Rebalance to avoid small files while still splitting skewed months across tasks.
    rebalanced_df = with_partition_cols_df.hint("rebalance", "site", "month")
    rebalanced_df.write.partitionBy("site", "month").parquet(path)
    return (
        listings_df.sparkSession.read.schema(LISTINGS.ddl)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def _compute_manifest_stats(
    listings_df: DataFrame, *extra_aggregates: str
) -> DataFrame:
    return aggregate(
        listings_df,
        ["source_site", F.expr(f"{_END_MONTH} AS end_month")],
        *_MANIFEST_AGGREGATES,
        *extra_aggregates,
    )
