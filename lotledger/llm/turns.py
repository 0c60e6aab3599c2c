"""Order the turns of arbitrarily long conversations without shuffling their full text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.ordered import with_running_aggregates

COLUMNS = ("conv_id", "turn", "role", "text")
# Ties on turn number and role are broken by this many leading code points of the text, then by the digest.
_SORT_PREFIX_LENGTH = 48
_OUTPUT_BATCH_ROWS = 4096


def read_turns(conversations: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Select ``columns``, rename them to COLUMNS and add a 128-bit ``digest`` of the role and full text.

    A null role or text becomes an empty string. Rows with a null conversation id are dropped.
    """
    renamed = (
        conversations.select(*columns).toDF(*COLUMNS).filter("conv_id IS NOT NULL")
    )
    normalized = renamed.selectExpr(
        "bigint(conv_id)", "bigint(turn)", "nvl(role, '')", "nvl(text, '')"
    ).toDF(*COLUMNS)
    return normalized.selectExpr(
        "*", "unhex(left(sha2(length(role) || ':' || role || text, 256), 32)) AS digest"
    )


def order_turns(turns: DataFrame, *extra_exprs: str) -> DataFrame:
    """Add ordering columns to the output of :func:`read_turns`, replacing the text with the SQL ``extra_exprs``.

    Adds the 1-based ``position``, the conversation's ``n_turns``, and the ``previous`` row's turn and role.
    Rows are ordered by turn (nulls first), then by role and text. Duplicate rows count as separate turns.
    """
    prefix_expr = f"left(text, {_SORT_PREFIX_LENGTH}) AS opening"
    projected = turns.selectExpr(
        "conv_id", "turn", "role", prefix_expr, "digest", *extra_exprs
    )
    sort_keys = ["turn", "role", "opening", "digest"]
    numbered = with_running_aggregates(
        projected,
        ["conv_id"],
        sort_keys,
        sums={"position": "1"},
        group_sums={"n_turns": "1"},
        previous=[],
    )
    return numbered.withColumn("position", F.col("position") + 1).drop("opening")


def with_content(df: DataFrame, turns: DataFrame) -> DataFrame:
    """Left-join ``role`` and ``text`` from ``turns`` on conv_id and digest. Both are null for unmatched rows."""
    return df.join(
        turns.drop("turn").dropDuplicates(["conv_id", "digest"]),
        ["conv_id", "digest"],
        "left",
    )


def group_sorted_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Stream the rows of sorted batches as tuples grouped by the first column, without buffering a whole group."""
    rows = (
        row
        for batch in batches
        for row in zip(*[column.to_pylist() for column in batch.columns])
    )
    return groupby(rows, itemgetter(0))


def to_record_batches(
    rows: Iterable[tuple], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(dict(zip(names, map(list, zip(*chunk)))))
        for chunk in batched(rows, _OUTPUT_BATCH_ROWS)
    )


def ordered_concat_sha256(df: DataFrame, key: str, separator: str) -> DataFrame:
    """Compute, per ``key``, the hex ``sha256`` of its ``piece`` values concatenated in ``place`` order.

    Partial SHA-256 digests cannot be merged, so each key's rows stream through a single task in constant memory.
    """

    def hash_group(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(rows)[1])
        for _, piece in rows:
            hasher.update(separator.encode() + piece)
        return hasher.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            ((value, hash_group(rows)) for value, rows in group_sorted_rows(batches)),
            [key, "sha256"],
        )

    sorted_df = (
        df.repartition(key)
        .sortWithinPartitions(key, "place")
        .select(key, F.col("piece").cast("binary"))
    )
    return sorted_df.mapInArrow(
        hash_partition, f"{key} {dict(df.dtypes)[key]}, sha256 string"
    )
