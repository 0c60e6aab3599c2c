"""Spark execution helpers shared by the operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import slice_by_weight
from lotledger.sources.scratch import stage

# Bytes of text a task processes at a time, since intermediate arrays are many times larger than the text.
SLICE_BYTES = 2**19

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory, clean up its shuffle files, and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the :func:`pack_row` struct into top-level columns, adding or replacing ``new_columns``."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    # Build the struct before the generator. Inside it, a replaced field makes Spark prune the wrong columns.
    return df.select(row.alias("row")).select(F.inline(F.array("row")))


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``column``."""
    for batch in batches:
        for chunk in slice_texts(batch[column], target_bytes):
            yield batch[chunk]


def map_text_batches(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to about ``target_bytes`` of text at a time."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in slice_texts(values, target_bytes)]
        )

    return F.arrow_udf(apply, result_type)(texts)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced, even in loops."""
    return F.transform(F.array(value), body)[0]


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal. Passing it as JSON takes one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def bisect_right_column(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= ``value`` by binary search in a sorted array of at most ``max_length`` elements."""
    strides = array_literal(
        [2**power for power in reversed(range(max_length.bit_length()))], "int"
    )

    def search(target: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_array, position + stride - 1) <= target, position + stride
            ).otherwise(position)

        return F.aggregate(strides, F.lit(0), advance)

    return let(value, search)
