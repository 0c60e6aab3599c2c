"""Find the next row at or below each row's threshold without a pairwise inequality join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.operators.keyed import aggregate
from lotledger.operators.ordered import with_running_aggregates


def find_next_at_most(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_sql: str,
) -> DataFrame:
    """Add ``next`` to each probe row: the sort key of the next candidate in its group with an equal or lower value.

    ``order_by`` names integer columns that are unique within a group; ``value_sql`` must yield a 32-bit integer.
    The smaller of two numbers has a 0 at their most significant differing bit. Candidates are therefore bucketed by
    the prefix above each 0 bit, and probes, incremented by one, by the prefix above each 1 bit. Every candidate in
    a bucket then satisfies every probe in it, and a running maximum finds the nearest. Groups may be of any size.
    """
    reversed_order = [f"~{name} AS {name}" for name in order_by]

    def bucket_by_prefix(df: DataFrame, bit: int) -> DataFrame:
        unsigned_value = f"{value_sql} + {2**31 + bit} AS number"
        exploded_df = df.selectExpr(
            *keys, *reversed_order, unsigned_value, "explode(sequence(0, 32)) AS level"
        )
        return exploded_df.filter(f"getbit(number, level) = {bit}").selectExpr(
            *keys,
            *order_by,
            "level",
            "shiftright(number, level + 1) AS above",
            f"{bit} = 0 AS is_offer",
        )

    max_exprs = {"nearest": f"IF(is_offer, struct({', '.join(order_by)}), NULL)"}
    matches = with_running_aggregates(
        bucket_by_prefix(candidates, 0).union(bucket_by_prefix(probes, 1)),
        [*keys, "level", "above"],
        order_by,
        maxima=max_exprs,
    )
    nearest_df = aggregate(
        matches.filter("NOT is_offer AND nearest IS NOT NULL"),
        [*keys, *order_by],
        "max(nearest) AS nearest",
    )
    restored_order = ", ".join(f"~nearest.{name} AS {name}" for name in order_by)
    return probes.join(
        nearest_df.selectExpr(
            *keys, *reversed_order, f"struct({restored_order}) AS next"
        ),
        [*keys, *order_by],
        "left",
    )
