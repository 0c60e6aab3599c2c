"""Skew-resistant window operations for groups of any size.

A standard window processes all rows of a key in one task. These operators instead split each group
into consecutive blocks of bounded size, run one window within each block and another over the
per-block totals, and combine the two. The result is identical to that of a standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.operators.keyed import aggregate
from lotledger.sources.scratch import stage

BLOCK_ROWS = 16_384
# Largest k for which top-k merges per-task results in a single task. Larger limits use row numbering.
TOP_K_ROWS = 1_000


@dataclass(frozen=True)
class _WindowAggregate:
    """A ``function`` (sum or max) of the SQL expression ``value`` over the preceding rows or the whole group."""

    name: str
    function: str
    value: str
    whole_group: bool = False

    def over(self, value: str, keys: Sequence[str], order_by: Sequence[str]) -> str:
        partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
        frame_end = "UNBOUNDED FOLLOWING" if self.whole_group else "1 PRECEDING"
        frame = f"ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"{self.function}({value}) OVER ({partition} {frame})"

    def combined(self, within_block: str, across_blocks: str) -> str:
        if self.whole_group:
            return f"coalesce({across_blocks}, {within_block}, 0)"
        if self.function == "sum":
            return f"coalesce({across_blocks}, 0) + coalesce({within_block}, 0)"
        return f"greatest({across_blocks}, {within_block})"


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    previous: Sequence[str] | None = None,
    group_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. The input is evaluated eagerly.

    ``order_by`` sorts ascending and must be unique within a group; ``keys`` must not be null.
    ``sums`` and ``maxima`` map output columns to SQL expressions, and yield 0 and null respectively
    for a group's first row. ``previous`` adds a struct of that name with the preceding row's listed
    and ``order_by`` columns, or null for the first row. ``group_sums`` cover the whole group.
    """
    aggs = [
        *[_WindowAggregate(name, "sum", value) for name, value in (sums or {}).items()],
        *[
            _WindowAggregate(name, "max", value)
            for name, value in (maxima or {}).items()
        ],
        *[
            _WindowAggregate(name, "sum", value, whole_group=True)
            for name, value in (group_sums or {}).items()
        ],
    ]
    if previous is not None:
        aggs.append(
            _WindowAggregate(
                "previous", "max", f"struct({', '.join([*order_by, *previous])})"
            )
        )

    block_key = [*keys, "_block"]
    blocks = stage(_assign_blocks(rows, keys, order_by))
    within_block_df = blocks.selectExpr(
        "*",
        *[
            f"{agg.over(agg.value, block_key, order_by)} AS _within_{agg.name}"
            for agg in aggs
        ],
    )
    block_totals = aggregate(
        blocks,
        block_key,
        *[f"{agg.function}({agg.value}) AS {agg.name}" for agg in aggs],
    )
    block_count = _WindowAggregate("_blocks", "sum", "1", whole_group=True).over(
        "1", keys, ["_block"]
    )
    across_blocks_df = block_totals.selectExpr(
        *block_key,
        f"{block_count} AS _blocks",
        *[
            f"{agg.over(agg.name, keys, ['_block'])} AS _across_{agg.name}"
            for agg in aggs
        ],
    )
    return within_block_df.join(
        across_blocks_df.filter("_blocks > 1"), block_key, "left"
    ).selectExpr(
        *rows.columns,
        *[
            f"{agg.combined(f'_within_{agg.name}', f'_across_{agg.name}')} AS {agg.name}"
            for agg in aggs
        ],
    )


def _assign_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``_block`` id that increases with the sort order and covers at most BLOCK_ROWS rows of a group."""
    if len(order_by) == 1 and dict(rows.dtypes)[order_by[0]] == "int":
        # Bucketing distinct 32-bit integers by value yields few enough blocks and avoids the sort.
        return rows.selectExpr(
            "*", f"coalesce(floor({order_by[0]} / {BLOCK_ROWS}), {-(2**32)}) AS _block"
        )
    # Stage the input so that sampling for range partition bounds does not recompute it.
    sorted_df = (
        stage(rows)
        .repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
    )
    return sorted_df.selectExpr(
        "*", f"monotonically_increasing_id() DIV {BLOCK_ROWS} AS _block"
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. With no keys, all rows form one group."""
    counted_df = with_running_aggregates(
        rows, keys, order_by, sums={"rows_before": "1"}
    )
    return counted_df.selectExpr(*rows.columns, f"rows_before + 1 AS {name}")


def take_first(
    rows: DataFrame, order_by: Sequence[str], limit: int | None, name: str
) -> DataFrame:
    """Return the first ``limit`` rows with their row numbers: all rows if None, no rows if zero or less."""
    if limit is not None and limit <= TOP_K_ROWS:
        top_df = rows.orderBy(*order_by).limit(max(limit, 0))
        return top_df.selectExpr(
            "*", f"bigint(row_number() OVER (ORDER BY {', '.join(order_by)})) AS {name}"
        )
    numbered_df = with_row_number(rows, [], order_by, name)
    return numbered_df if limit is None else numbered_df.filter(f"{name} <= {limit}")
