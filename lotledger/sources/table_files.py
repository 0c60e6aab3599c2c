"""Physical Parquet layout of stored tables, designed for data skipping and for joins that do not shuffle stored rows.

A partitioned table is written as ``<table>/commit=<name>/<partition>=<value>/``, and a bucketed table adds
``buckets=<count>`` before the commit. This lets Spark read many commits as one partitioned, bucketed table.
Bucketed files are sorted by the bucket column and have a Bloom filter on it in every row group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.schemas import Table
from lotledger.session import setting
from lotledger.sources.pruning import FILE_COLUMN, batch_predicate, with_source_file

# A key lookup reads the Bloom filter of each candidate row group, then one or two data pages.
ROW_GROUP_ROWS = 8192
PAGE_ROWS = 256

_COMMIT, _BUCKETS = "commit=", "buckets="


def new_folder(table: Table, version: int, buckets: int) -> str:
    """Return a unique folder path relative to the store root."""
    name = f"{version:08d}-{uuid4().hex[:12]}"
    if table.bucket_by:
        return f"{table.name}/{_BUCKETS}{buckets}/{_COMMIT}{name}"
    return (
        f"{table.name}/{_COMMIT}{name}" if table.partitions else f"{table.name}/{name}"
    )


def is_external(folder: str) -> bool:
    """Return whether ``folder`` is an external URI rather than a managed path relative to the store root."""
    return ":" in folder


def folder_version(folder: str) -> int:
    """Return the store version a folder was written for, or 0 for an external folder."""
    return (
        0
        if is_external(folder)
        else int(folder.rpartition("/")[2].removeprefix(_COMMIT).partition("-")[0])
    )


def bucket_count(folder: str) -> int:
    """Return a folder's bucket count, or 0 if it is unbucketed or external."""
    return (
        0
        if is_external(folder)
        else int(folder.partition(f"/{_BUCKETS}")[2].partition("/")[0] or 0)
    )


def write(rows: DataFrame, table: Table, root: str, folder: str) -> None:
    """Write rows of ``table`` to a :func:`new_folder`. Each bucket is written by one task, one file per partition."""
    path = f"{root}/{folder}"
    output_df = _with_partitions(rows.drop(FILE_COLUMN), table)
    if not (buckets := bucket_count(folder)):
        output_df.write.parquet(path, partitionBy=table.partition_names or None)
        return
    options = {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.page.row.count.limit": PAGE_ROWS,
        f"parquet.enable.dictionary#{table.bucket_by}": False,
        f"parquet.bloom.filter.enabled#{table.bucket_by}": True,
        f"parquet.bloom.filter.expected.ndv#{table.bucket_by}": ROW_GROUP_ROWS,
        # Each row group is probed with every lookup key, so the false positive rate must be very low.
        f"parquet.bloom.filter.fpp#{table.bucket_by}": 0.0001,
    }
    writer = output_df.repartition(buckets, table.bucket_by).write.options(
        path=path, **options
    )
    writer = writer.bucketBy(buckets, table.bucket_by).sortBy(
        *table.sort_by, table.bucket_by
    )
    with _temp_catalog_table(rows.sparkSession) as name:
        writer.saveAsTable(name, "parquet", partitionBy=table.partition_names)


def group_compatible_folders(folders: Sequence[str]) -> list[list[str]]:
    """Group consecutive folders that share a layout, so each group can be read by a single :func:`scan`."""

    def get_layout_key(folder: str) -> tuple[str, bool]:
        return (
            folder if is_external(folder) else folder.rpartition("/")[0]
        ), _COMMIT in folder

    return [list(group) for _, group in groupby(folders, get_layout_key)]


def scan(
    spark: SparkSession, table: Table, root: str, folders: Sequence[str]
) -> DataFrame:
    """Read all rows in one group of folders from :func:`group_compatible_folders`.

    The result includes ``_version``, ``_deleted``, ``FILE_COLUMN`` and the table's partition columns.
    """
    schema = _file_schema(table)
    if not folders:
        empty_query = f"SELECT inline(CAST(NULL AS array<{schema.add(FILE_COLUMN, 'string').simpleString()}>)) LIMIT 0"
        return _with_partitions(spark.sql(empty_query), table)
    if _COMMIT in folders[0] and not is_external(folders[0]):
        return _scan_commits(spark, table, root, tuple(folders))
    paths = [
        folder if is_external(folder) else f"{root}/{folder}" for folder in folders
    ]
    rows = with_source_file(spark.read.schema(schema).parquet(*paths))
    return _with_partitions(rows.drop(*table.partition_names), table)


def pruning_predicate(table: Table, batch_df: DataFrame) -> str:
    """Build SQL that prunes a :func:`scan` to the partitions, files, buckets and row groups that can match ``batch_df``.

    Only the batch's key columns are used, unless it has ``FILE_COLUMN`` and was therefore read from the table itself.
    """
    path_columns = [FILE_COLUMN, *table.partition_names]
    key_columns = set(batch_df.columns) & set(table.key)
    pruning_exprs = {
        part.name: part.value for part in table.partitions if part.column in key_columns
    }
    pruning_exprs |= {
        name: name
        for name in path_columns
        if {FILE_COLUMN, name} <= set(batch_df.columns)
    }
    pruning_exprs |= {name: name for name in key_columns if name == table.bucket_by}
    return (
        batch_predicate(batch_df, pruning_exprs, path_columns)
        if pruning_exprs
        else "true"
    )


def key_join_condition(table: Table, prefix: str, columns: Sequence[str]) -> Column:
    """Build a join condition that matches each key column to its counterpart prefixed with ``prefix``.

    Spark uses a bucketed join only if the bucket column is the sole join key. The other columns are therefore
    compared with BETWEEN, which Spark does not treat as an equi-join key.
    """
    is_bucketed_join = table.bucket_by in columns
    predicates = [
        (
            f"{name} BETWEEN {prefix}{name} AND {prefix}{name}"
            if is_bucketed_join and name != table.bucket_by
            else f"{name} = {prefix}{name}"
        )
        for name in columns
    ]
    return F.expr(" AND ".join(predicates))


def align_to_buckets(
    table: Table, folder: str, keys_df: DataFrame, prefix: str
) -> DataFrame:
    """Repartition keys to match a folder's buckets, if any. More partitions would force a shuffle of the stored rows.

    For tables with large rows (those with a mark column), the keys are shuffled even if already co-partitioned.
    Only a shuffle provides runtime size statistics, which let Spark choose a hash join when the keys are small
    enough instead of sorting the large rows.
    """
    if not (buckets := bucket_count(folder)):
        return keys_df
    bucket_column = F.col(prefix + table.bucket_by)
    return (
        keys_df.hint("rebalance", buckets, bucket_column)
        if table.mark
        else keys_df.repartition(buckets, bucket_column)
    )


def _file_schema(table: Table) -> StructType:
    return (
        StructType(list(table.schema))
        .add("_version", "long")
        .add("_deleted", "boolean")
        .toNullable()
    )


def _with_partitions(rows: DataFrame, table: Table) -> DataFrame:
    partition_exprs = {
        part.name: F.expr(
            f"nvl({part.name}, {part.value})"
            if part.name in rows.columns
            else part.value
        )
        for part in table.partitions
    }
    return rows.withColumns(partition_exprs) if partition_exprs else rows


@lru_cache(maxsize=32)
def _scan_commits(
    spark: SparkSession, table: Table, root: str, folders: tuple[str, ...]
) -> DataFrame:
    """Read commit folders as one table. Folders are immutable, so scans are cached to reuse their file listings."""
    schema = _file_schema(table)
    base_path = f"{root}/{folders[0].rpartition('/')[0]}"
    for partition in table.partition_names:
        schema.add(partition, "string")
    if not (buckets := bucket_count(folders[0])):
        reader = spark.read.schema(schema).option("basePath", base_path)
        return with_source_file(
            reader.parquet(*[f"{root}/{folder}" for folder in folders])
        ).drop("commit")

    commit_names = ",".join(folder.rpartition("/")[2] for folder in folders)
    # Stop Spark from looking for a streaming sink's metadata log under the glob and logging a verbose warning.
    with _temp_catalog_table(spark) as name, setting(
        spark, "spark.sql.streaming.fileStreamSink.ignoreMetadata", "true"
    ):
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS (basePath :parent)
                CLUSTERED BY ({table.bucket_by}) INTO {buckets} BUCKETS LOCATION :pattern""",
            {"parent": base_path, "pattern": f"{base_path}/{{{commit_names}}}"},
        )
        return with_source_file(spark.table(name)).drop("commit")


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place.

    Spark gets bucketing metadata only from its catalog, and no longer needs the entry once a plan is resolved.
    """
    name = f"spark_catalog.default.lotledger_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
