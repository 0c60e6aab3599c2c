"""Range partitioning of a table into shards of roughly equal size, using sampled splitters."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from lotledger.llm.execution import (
    array_literal,
    bisect_right_column,
    pack_row,
    materialize,
    unpack_row,
)
from lotledger.operators.layout import evaluate_once

SAMPLES_PER_RANGE = 12
# Limits the samples and splitters held in driver memory during planning.
MAX_RANGES = 2**17

# A (key, id) pair.
SortKey = tuple[int | str | None, int | None]


def assign_shards(
    records: DataFrame,
    num_shards: int,
    *,
    key: Column,
    size: Column,
    ranges_per_shard: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous zero-based ``slot`` within it, both ordered by ``key``, then id.

    Splitters at the quantiles of a size-weighted sample partition the integer or string keys into many more
    ranges than shards. Range sizes are computed over all records. Oversized ranges, such as those with a hot key,
    are resampled and split by key and id; otherwise records with the same key stay together. Consecutive ranges
    then form shards, each deviating from the mean shard size by at most the largest record plus two mean ranges.

    Null keys and ids sort first, and null or negative sizes count as 0. Rows with the same key and id get adjacent
    slots in one shard. With too few records, the trailing shards are empty. The result is deterministic.
    """
    if not 1 <= num_shards <= MAX_RANGES or ranges_per_shard < 1:
        raise ValueError(
            f"need 1 to {MAX_RANGES} shards and a positive number of ranges for each"
        )
    sort_key = F.struct(key.alias("key"), F.col(id_column).cast("bigint").alias("id"))
    record_sizes = records.select(
        sort_key.alias("place"), F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    )
    if not isinstance(
        record_sizes.schema["place"].dataType["key"].dataType, IntegralType | StringType
    ):
        raise TypeError("the key must be an integer or a string")

    splitters, range_stats = _plan_ranges(
        materialize(record_sizes), min(num_shards * ranges_per_shard, MAX_RANGES), seed
    )
    assignments = array_literal(
        _assign_ranges_to_shards(range_stats, num_shards),
        "struct<shard: int, first_slot: bigint>",
    )

    bucketed = _with_range(
        evaluate_once(records.select(pack_row(), sort_key.alias("place")), "place"),
        splitters,
    )
    position = F.row_number().over(Window.partitionBy("range").orderBy("place")) - 1
    numbered = bucketed.select(
        "row", assignments[F.col("range")].alias("at"), position.alias("position")
    )
    return unpack_row(
        numbered,
        {"shard": F.col("at.shard"), "slot": F.expr("at.first_slot + position")},
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 2**18) -> None:
    """Write the output of :func:`assign_shards` as Parquet, with a new directory per shard.

    Each task sorts a few chunks of ``rows_per_file`` consecutive slots and writes one file per chunk, so large
    shards are written in parallel.
    """
    partitioned = sharded.repartition(
        "shard", F.expr(f"slot DIV {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _with_range(df: DataFrame, splitters: list[SortKey]) -> DataFrame:
    structs = [dict(zip(("key", "id"), splitter)) for splitter in splitters]
    bounds = array_literal(structs, df.schema["place"].dataType.simpleString())
    return df.withColumn(
        "range", bisect_right_column(bounds, F.col("place"), len(splitters))
    )


def _nulls_first_key(place: SortKey) -> tuple:
    return place[0] is not None, place[0], place[1] is not None, place[1]


def _plan_ranges(
    record_sizes: DataFrame, num_ranges: int, seed: int
) -> tuple[list[SortKey], list[tuple[int, int]]]:
    """Return the lower bound of each range after the first, and the (size, row count) of every range."""
    total_size, max_record_size = record_sizes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    target_size = total_size / num_ranges
    splitters, oversized, oversized_total, attempt = [], [True], total_size, 0
    while True:
        rate = num_ranges * SAMPLES_PER_RANGE / max(oversized_total, 1)
        new_splitters = _find_quantile_splitters(
            _sample_ranges(record_sizes, splitters, oversized, rate, seed + attempt),
            target_size,
            1 / rate,
        )
        if attempt == 0:
            new_splitters = [(key, None) for key, _ in new_splitters]
        refined_splitters = sorted({*splitters, *new_splitters}, key=_nulls_first_key)
        range_stats = _compute_range_stats(record_sizes, refined_splitters)
        oversized = [
            size > 2 * target_size + max_record_size for size, _ in range_stats
        ]
        if not any(oversized) or (attempt > 0 and refined_splitters == splitters):
            return refined_splitters, range_stats
        oversized_total = sum(
            size
            for (size, _), is_oversized in zip(range_stats, oversized)
            if is_oversized
        )
        splitters = refined_splitters
        attempt = attempt + 1


def _sample_ranges(
    record_sizes: DataFrame,
    splitters: list[SortKey],
    range_mask: list[bool],
    rate: float,
    seed: int,
) -> list[Row]:
    """Sample records in the flagged ranges with probability ``rate * size``, and return them sorted by key and id."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "place"), 11) / 2**53
    sampled = _with_range(
        record_sizes.filter(uniform_hash < F.col("size") * rate), splitters
    )
    sampled = sampled.filter(array_literal(range_mask, "boolean")[F.col("range")])
    aggregated = sampled.groupBy("place.key", "place.id", "range").agg(
        F.sum("size").alias("size")
    )
    return sorted(aggregated.collect(), key=_nulls_first_key)


def _find_quantile_splitters(
    sample: list[Row], target_size: float, min_weight: float
) -> list[SortKey]:
    """Find splitters that divide each sampled range into parts of about ``target_size``.

    Weights are floored at ``min_weight`` because a small sampled record represents many unsampled ones.
    """
    splitters = []
    for _, records in groupby(sample, key=lambda record: record["range"]):
        running_weight = 0.0
        for key, record_id, _, size in records:
            weight = max(size, min_weight)
            if running_weight and running_weight + weight / 2 > target_size:
                splitters.append((key, record_id))
                running_weight = 0.0
            running_weight += weight
    return splitters


def _compute_range_stats(
    record_sizes: DataFrame, splitters: list[SortKey]
) -> list[tuple[int, int]]:
    range_stats = [(0, 0)] * (len(splitters) + 1)
    for range_index, size, row_count in (
        _with_range(record_sizes, splitters)
        .groupBy("range")
        .agg(F.sum("size"), F.count("*"))
        .collect()
    ):
        range_stats[range_index] = size, row_count
    return range_stats


def _assign_ranges_to_shards(
    range_stats: list[tuple[int, int]], num_shards: int
) -> list[dict]:
    """Assign each range to the shard containing its midpoint, without skipping shards, and compute its first slot."""
    total_size = max(sum(size for size, _ in range_stats), 1)
    assignments = []
    shard = 0
    slot = 0
    cumulative_size = 0
    for size, row_count in range_stats:
        if slot and shard < min(
            (2 * cumulative_size + size) * num_shards // (2 * total_size),
            num_shards - 1,
        ):
            shard, slot = shard + 1, 0
        assignments.append({"shard": shard, "first_slot": slot})
        slot = slot + row_count
        cumulative_size = cumulative_size + size
    return assignments
