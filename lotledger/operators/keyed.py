"""Key-based aggregation, deduplication, update and upsert operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.scratch import stage

# Number of independent, interleaved sequences used to generate new ids.
_ID_SEQUENCE_COUNT = 8192


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], *agg_exprs: str
) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with SQL expression strings, analogous to ``selectExpr``."""
    return df.groupBy(*keys).agg(*[F.expr(agg_expr) for agg_expr in agg_exprs])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key. With partial aggregation, each task shuffles only one row of a hot key."""
    values = F.struct(*[column for column in df.columns if column not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("picked")
    )
    return latest_df.selectExpr(*keys, "picked.*")


def filter_to_batch_range(df: DataFrame, batch_df: DataFrame, column: str) -> DataFrame:
    """Filter to rows whose ``column`` is between its minimum and maximum in ``batch_df``.

    Unlike a join, the predicate is pushed down to the scan, so a table sorted by that column can skip older data.
    """
    min_value, max_value = (
        values[0].as_py()
        for values in batch_df.agg(F.min(column), F.max(column)).toArrow().columns
    )
    return df.filter(F.col(column).between(F.lit(min_value), F.lit(max_value)))


def updated_rows(
    target_df: DataFrame, changes_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the matched target rows with their changes applied. Unmatched changes are ignored."""
    update_columns = [column for column in changes_df.columns if column not in keys]
    return target_df.drop(*update_columns).join(changes_df, keys)


def upserted_rows(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: list[str],
    on_insert: Mapping[str, Column],
) -> DataFrame:
    """Return one complete upserted row per change.

    Columns in ``changes_df`` overwrite the target values, even when null. Other columns keep their
    target value; for a new key they take the default from ``on_insert``, or are null.
    """
    update_columns = [column for column in changes_df.columns if column not in keys]
    merged_df = changes_df.join(target_df.drop(*update_columns), keys, "left")
    return merged_df.withColumns(
        {column: F.coalesce(column, default) for column, default in on_insert.items()}
    )


def assign_missing_ids(df: DataFrame, keys: Sequence[str], max_id: int) -> DataFrame:
    """Fill each null ``id`` with a unique value above ``max_id``. The new ids may have small gaps."""
    bucket = F.expr(f"pmod(xxhash64({', '.join(keys)}), {_ID_SEQUENCE_COUNT})")
    # Rows with an existing id sort last and keep it. Splitting them off would compute ``df`` twice.
    offset = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(F.isnotnull("id"), *keys))
        .cast("bigint")
        - 1
    )
    return df.withColumn(
        "id", F.coalesce("id", max_id + 1 + offset * _ID_SEQUENCE_COUNT + bucket)
    )


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join aggregates, one row per key, back to the rows they summarise.

    The aggregates are staged first so that their actual size determines whether they are broadcast.
    If they are not, adaptive query execution can split a skewed key across tasks, which it cannot
    do for a join directly on top of an aggregation.
    """
    return df.join(stage(aggregates_df), keys, how)
