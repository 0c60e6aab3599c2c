"""Pushdown predicates that prune a scan to the data that can match a batch.

A join with the batch only filters rows that have already been read, whereas these predicates are pushed down to
the file listing and the Parquet reader. They may match extra rows, so the join is still required.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

# Maximum batch size, in rows, for which all values are inlined as IN lists.
MAX_VALUES = 2000
# Column that holds each scanned row's source file path.
FILE_COLUMN = "_file"


def with_source_file(scan_df: DataFrame) -> DataFrame:
    """Add ``FILE_COLUMN`` to a DataFrame read directly from files."""
    return scan_df.selectExpr("*", f"_metadata.file_path AS {FILE_COLUMN}")


def in_predicate(column: str, values: Iterable[str | int]) -> str:
    """Build a SQL IN predicate for ``column``, or ``false`` if there are no values."""
    literals = ", ".join(map(_sql_literal, sorted(set(values))))
    return f"{column} IN ({literals})" if literals else "false"


def batch_predicate(
    batch_df: DataFrame,
    columns: Mapping[str, str],
    path_columns: Collection[str] = (FILE_COLUMN,),
) -> str:
    """Build a SQL predicate from ``columns``, which maps names to string or integer expressions over ``batch_df``.

    For a large batch, only ``path_columns`` (files or folders) get IN lists, since the planner already holds the
    file listing. Integer columns, which often correlate with arrival order, get a min/max range filter instead.
    """
    values_df = batch_df.selectExpr(*columns.values()).toDF(*columns).dropna()
    if len(head_rows := values_df.take(MAX_VALUES + 1)) <= MAX_VALUES:
        return " AND ".join(
            in_predicate(column, [row[column] for row in head_rows])
            for column in columns
        )
    agg_exprs = {
        name: f"array(min({name}), max({name}))"
        for name, dtype in values_df.dtypes
        if dtype == "bigint"
    }
    agg_exprs |= {
        name: f"collect_set({name})" for name in columns if name in path_columns
    }
    stats = values_df.selectExpr(*agg_exprs.values()).first() if agg_exprs else ()
    predicates = [
        (
            in_predicate(name, values)
            if name in path_columns
            else f"{name} BETWEEN {_sql_literal(values[0])} AND {_sql_literal(values[1])}"
        )
        for name, values in zip(agg_exprs, stats)
    ]
    return " AND ".join(predicates) or "true"


def _sql_literal(value: str | int) -> str:
    """Format a SQL literal, hex-encoding strings with special characters to avoid escaping and variable substitution."""
    if isinstance(value, int):
        return f"{value}L"
    is_plain = (
        value.isascii() and value.isprintable() and not {"'", "\\", "$"} & set(value)
    )
    return f"'{value}'" if is_plain else f"string(X'{value.encode().hex()}')"
