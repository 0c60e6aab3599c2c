"""Bloom filter pre-filtering for joins, so that joining on a few ids does not shuffle every text.

The ids populate a blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", WEA 2007).
The filter is a table of at most SCREEN_WORDS rows regardless of the id count, and is broadcast to the scan. The
downstream join removes false positives. Above roughly ten million ids the filter saturates and passes ever more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.execution import materialize
from lotledger.operators.keyed import aggregate

SCREEN_WORDS = 2**20

# Each id sets four bits in one word. Shifts use only the low six bits of the shift distance.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(xxhash64(id), {offset})))"
    for offset in (40, 46, 52, 58)
)


def split_by_bloom_filter(
    rows: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``id`` may be in ``ids`` and those whose ``id`` is null or definitely absent.

    Both inputs need a bigint ``id`` column. Each output scans ``rows`` independently, without shuffling it.
    """
    word_index = F.pmod(F.xxhash64("id"), F.lit(SCREEN_WORDS))
    bloom_filter = materialize(
        aggregate(
            ids,
            [word_index.alias("screen_word")],
            f"bit_or({_BLOOM_MASK_SQL}) AS screen_bits",
        )
    )
    probed = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("screen_word"), "left"
    )
    may_match = F.expr(
        f"id IS NOT NULL AND (({_BLOOM_MASK_SQL}) & ~nvl(screen_bits, 0L)) = 0"
    )
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)
