"""Blocking for similarity joins: co-locate candidate items without shuffling pairs.

Each item emits postings, and two items are candidates if one probes a key under which the other is indexed.
:func:`find_shared_postings` drops the many keys that belong to a single item. :func:`group_by_pivot` merges
the remaining posting lists, so that near-duplicates, which share most of their keys, are shuffled a few
times rather than once per key. :func:`assign_tiles` splits large groups across many tasks, and
:func:`map_tiles` compares the members of each tile.

A join that does not need link counts first compares members within each block (:func:`assign_blocks`). This
resolves most of a large near-duplicate group, and resolved members are never compared with each other again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    find_run_offsets,
    slice_by_weight,
)
from lotledger.llm.execution import materialize
from lotledger.operators.keyed import aggregate

BUCKET_POSTINGS = 2**20
MIN_BUCKETS = 512
# A key with at least this many postings in one batch is assumed to be shared, skipping the bucket-level check.
HOT_KEY_THRESHOLD = 8
# A tile consists of one or two blocks of a group.
BLOCK_BYTES = 2**22

_POSTING_DTYPE = np.dtype(
    [("key", "<i8"), ("item", "<i8"), ("role", "i1"), ("crowded", "?")]
)

Postings = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_shared_postings(
    rows: DataFrame,
    emit_postings: Callable[[Iterable[pa.RecordBatch]], Iterable[Postings]],
    expected_postings: int,
) -> DataFrame:
    """Return the postings (key, item, role) whose key is shared by several items, at least one with a role above 0.

    ``emit_postings`` maps batches of ``rows`` to arrays of keys, items and roles, about ``expected_postings``
    in total. They are shuffled as one packed row per batch and key bucket. Hot keys are salted: one posting
    per batch goes to the key's own bucket and the rest are spread across all buckets. Salted postings are
    not checked and may be duplicated in the output.
    """
    buckets = max(MIN_BUCKETS, math.ceil(expected_postings / BUCKET_POSTINGS))

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_postings(*postings, buckets) for postings in emit_postings(batches)
        )

    packed = rows.mapInArrow(pack_batches, "bucket bigint, postings binary")
    return materialize(
        packed.groupBy("bucket").applyInArrow(
            _filter_shared_postings, "key bigint, item bigint, role tinyint"
        )
    )


def _pack_postings(
    keys: np.ndarray, items: np.ndarray, roles: np.ndarray, buckets: int
) -> pa.RecordBatch:
    key_order = np.argsort(keys)
    key_offsets = find_run_offsets(keys[key_order])
    is_hot = np.empty(len(keys), bool)
    is_hot[key_order] = np.repeat(
        np.diff(key_offsets) >= HOT_KEY_THRESHOLD, np.diff(key_offsets)
    )
    salt = np.where(is_hot, items, 0)
    salt[key_order[key_offsets[:-1]]] = 0
    bucket = (mix64((keys ^ salt).view(np.uint64)) % buckets).view(np.int64)

    bucket_order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    postings = np.empty(len(keys), _POSTING_DTYPE)
    for name, values in zip(_POSTING_DTYPE.names, (keys, items, roles, is_hot)):
        postings[name] = values[bucket_order]
    offsets = find_run_offsets(bucket[bucket_order])
    return pa.record_batch(
        {
            "bucket": bucket[bucket_order[offsets[:-1]]],
            "postings": to_binary_array(postings, offsets),
        }
    )


def _filter_shared_postings(
    bucket: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield shared postings, flushing after twice the expected bucket size so a hot key is never fully buffered."""
    buffered, num_received = [], 0
    for batch in bucket:
        buffered.append(flatten_bytes(batch["postings"])[0].view(_POSTING_DTYPE))
        if (num_received := num_received + len(buffered[-1])) > 2 * BUCKET_POSTINGS:
            postings = np.unique(np.concatenate(buffered))
            offsets = find_run_offsets(postings["key"])
            postings["crowded"] = _is_shared(postings) | np.repeat(
                np.diff(offsets) >= HOT_KEY_THRESHOLD, np.diff(offsets)
            )
            # Retain one posting per shared key so that later postings for it are also recognized as shared.
            flush_mask = postings["crowded"].copy()
            flush_mask[offsets[:-1]] = False
            buffered = [postings[~flush_mask]]
            num_received = 0
            yield from _deduplicate_postings(postings[flush_mask])
    postings = np.concatenate(buffered)
    yield from _deduplicate_postings(postings[_is_shared(postings)])


def _is_shared(postings: np.ndarray) -> np.ndarray:
    key_order = np.argsort(postings["key"])
    key_offsets = find_run_offsets(postings["key"][key_order])
    items = postings["item"][key_order]
    starts = key_offsets[:-1]
    key_is_shared = np.minimum.reduceat(items, starts) != np.maximum.reduceat(
        items, starts
    )
    key_is_shared &= np.maximum.reduceat(postings["role"][key_order], starts) > 0
    key_is_shared |= np.logical_or.reduceat(postings["crowded"][key_order], starts)
    is_shared = np.empty(len(postings), bool)
    is_shared[key_order] = np.repeat(key_is_shared, np.diff(key_offsets))
    return is_shared


def _deduplicate_postings(postings: np.ndarray) -> list[pa.RecordBatch]:
    """Return the distinct postings, sorted by key for better compression."""
    columns = ["key", "item", "role"]
    sorted_postings = postings[np.argsort(postings["key"])]
    table = pa.table({name: sorted_postings[name].copy() for name in columns})
    return table.group_by(columns, use_threads=False).aggregate([]).to_batches()


def group_by_pivot(postings: DataFrame) -> DataFrame:
    """Group postings (key, item, indexed) into rows of (pivot, item, keys, indexed_keys).

    A key's pivot is the smallest item indexed under it, so each key belongs to a single pivot group.
    """
    key_stats = aggregate(
        postings,
        ["key"],
        "min(item) FILTER (WHERE indexed) AS pivot",
        "min(item) < max(item) AS shared",
    )
    pivots = materialize(
        key_stats.filter("shared AND pivot IS NOT NULL").drop("shared")
    )
    return aggregate(
        postings.join(pivots, "key"),
        ["pivot", "item"],
        "collect_set(key) AS keys",
        "collect_set(key) FILTER (WHERE indexed) AS indexed_keys",
    )


def assign_blocks(
    members: DataFrame, group_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Hash-partition each group into blocks, one tile per block. ``split`` flags groups with multiple blocks.

    ``members`` must have an ``item`` and a ``weight`` (payload size in bytes). A block holds about
    ``block_rows`` members or BLOCK_BYTES.
    """
    members = materialize(members)
    block_counts = materialize(
        aggregate(
            members, group_cols, f"{_block_count_sql('true', block_rows)} AS blocks"
        ).filter("blocks > 1")
    )
    block = F.expr("int(pmod(xxhash64(item), coalesce(blocks, 1)))")
    block_cols = {
        "block": block,
        "low_block": block,
        "high_block": block,
        "split": F.col("blocks").isNotNull(),
    }
    return (
        members.join(block_counts, list(group_cols), "left")
        .withColumns(block_cols)
        .drop("blocks")
    )


def assign_tiles(
    members: DataFrame,
    group_cols: Sequence[str],
    block_rows: int,
    resolved: str = "false",
) -> DataFrame:
    """Assign blocks as in :func:`assign_blocks`, then replicate each member once per block it is compared against.

    Two members of a group are compared in only one tile: that of their common block, or that of their block
    pair if they differ in ``block``. Members matching the SQL predicate ``resolved`` go into separate blocks,
    which are paired only with blocks of unresolved members.
    """
    members = materialize(members)
    aggs = [
        f"{_block_count_sql(f'NOT ({resolved})', block_rows)} AS open",
        f"{_block_count_sql(resolved, block_rows)} AS closed",
    ]
    block_counts = materialize(
        aggregate(members, group_cols, *aggs).filter("open > 1 OR closed > 0")
    )
    with_counts = (
        members.join(block_counts, list(group_cols), "left")
        .fillna({"open": 1, "closed": 0})
        .filter("open > 0")
    )
    replicated = with_counts.withColumns(
        {
            "block": F.expr(
                f"int(IF({resolved}, open + pmod(xxhash64(item), closed), pmod(xxhash64(item), open)))"
            ),
            "others": F.expr(f"sequence(0, IF({resolved}, open, open + closed) - 1)"),
        }
    ).withColumn("other", F.explode("others"))
    tile_cols = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return replicated.withColumns(tile_cols).drop("open", "closed", "others", "other")


def _block_count_sql(condition: str, block_rows: int) -> str:
    """Build the SQL aggregate for the number of blocks needed by the members matching ``condition``."""
    row_count = f"count_if({condition})"
    total_weight = f"sum(IF({condition}, weight, 0))"
    return f"int(ceil(greatest({row_count} / {block_rows}, {total_weight} / {BLOCK_BYTES})))"


def get_tile_sides(members: pa.RecordBatch) -> np.ndarray:
    """Return a side id per row. Two members of a tile should be compared if their side ids differ."""
    block, low_block, high_block = (
        members[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    return np.where(low_block == high_block, np.arange(len(block)), block)


def map_tiles(
    members: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    compare: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    result_ddl: str,
) -> DataFrame:
    """Call ``compare`` with the rows and offsets of a few complete tiles at a time, each sorted by ``sort_cols``."""
    tile_cols = [*group_cols, "low_block", "high_block"]

    def compare_tiles(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        weights = np.add.reduceat(
            rows["weight"].to_numpy()[: offsets[-1]], offsets[:-1]
        )
        for chunk in slice_by_weight(weights, BLOCK_BYTES):
            start = offsets[chunk.start]
            end = offsets[chunk.stop]
            yield from compare(
                rows[start:end], offsets[chunk.start : chunk.stop + 1] - start
            )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            offsets = find_run_offsets(*[rows[name].to_numpy() for name in tile_cols])
            yield from compare_tiles(rows, offsets[:-1])
            pending = [rows[offsets[-2] :]]
        for rows in pending:
            yield from compare_tiles(rows, np.array([0, len(rows)]))

    return (
        members.repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, *sort_cols)
        .mapInArrow(process_partition, result_ddl)
    )
