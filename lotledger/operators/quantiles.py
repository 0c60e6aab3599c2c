"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lotledger.operators.keyed import aggregate
from lotledger.operators.ordered import with_running_aggregates


def describe_groups(
    df: DataFrame, keys: list[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute row_count, value_count, minimum, maximum, mean and the named quantiles of ``column`` per group.

    Nulls contribute only to row_count. For n sorted values, quantile q is linearly interpolated at
    the 0-based position q * (n - 1). Values are aggregated into a histogram before sorting.
    """
    histogram = aggregate(
        df, [*keys, column], "count(*) AS row_count", f"count({column}) AS weight"
    )
    cumulative_df = with_running_aggregates(
        histogram,
        keys,
        [column],
        sums={"smaller": "weight"},
        group_sums={"value_count": "weight"},
    )
    return aggregate(
        cumulative_df,
        [*keys, "value_count"],
        "sum(row_count) AS row_count",
        f"min({column}) AS minimum",
        f"max({column}) AS maximum",
        f"try_divide(sum(double({column}) * weight), value_count) AS mean",
        *[f"{_quantile_sql(column, q)} AS {name}" for name, q in quantiles.items()],
    )


def _quantile_sql(column: str, q: float) -> str:
    position = f"({q}D * (value_count - 1))"
    lower = f"double(max({column}) FILTER (WHERE smaller <= floor({position})))"
    upper = f"double(max({column}) FILTER (WHERE smaller <= ceil({position})))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
