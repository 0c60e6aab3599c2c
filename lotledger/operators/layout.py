"""Helpers for unioning DataFrames and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent the optimizer from inlining the expressions of ``columns`` into downstream operators.

    Predicate pushdown duplicates a computed column's expression, which would parse a document once
    per reference. A single-row generator acts as an optimization barrier.
    """
    other_columns = [f"`{column}`" for column in df.columns if column not in columns]
    return df.selectExpr(
        *other_columns, f"inline_outer(array(struct({', '.join(columns)})))"
    )
