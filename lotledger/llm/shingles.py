"""Word shingle sets and a global shingle ordering by ascending frequency."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotledger.llm import arrays
from lotledger.llm.execution import split_batches

# Number of ranges the counters are split into, so that separate tasks can sum them.
_COUNTER_PARTITIONS = 256


def hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle of ``words`` words, and each text's offsets into the hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words yields one shingle;
    a null or blank text yields none.
    """
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    starts, lengths, word_counts = arrays.find_word_spans(
        (data != 32) & ((data < 9) | (data > 13)), offsets
    )
    # Zero-pad each text so that no shingle spans two texts.
    padded_offsets = arrays.lengths_to_offsets(word_counts + words)
    padded = np.zeros(padded_offsets[-1] + words, np.uint64)
    text_indices, word_positions = arrays.explode_indices(word_counts)
    padded_indices = padded_offsets[text_indices] + word_positions
    padded[padded_indices] = arrays.hash_spans(data, starts, lengths)

    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(words):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(word_counts - words + 1, np.minimum(word_counts, 1))
    return arrays.mix64(
        hashes[padded_indices[word_positions < counts[text_indices]]]
    ), arrays.lengths_to_offsets(counts)


def compute_frequency_ranks(
    texts: DataFrame, words: int, counter_bits: int
) -> np.ndarray:
    """Count the shingles of the ``text`` column in hashed counters and rank the counters in ascending order.

    The result has 2 ** ``counter_bits`` entries regardless of corpus size.
    """
    num_counters = 2**counter_bits

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.int64)
        for batch in split_batches(batches, "text"):
            np.add.at(
                counters,
                _counter_index(hash_shingles(batch["text"], words)[0], num_counters),
                1,
            )
        yield _pack_counters(counters)

    def merge_counters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_counters(_sum_counters(batches, num_counters))

    schema = "part bigint, counters binary"
    totals = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .repartition("part")
        .mapInArrow(merge_counters, schema)
    )
    ranks = np.empty(num_counters, np.uint32)
    ranks[
        np.argsort(
            _sum_counters(totals.toArrow().to_batches(), num_counters), kind="stable"
        )
    ] = np.arange(num_counters)
    return ranks


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_counters - 1)


def _pack_counters(counters: np.ndarray) -> pa.RecordBatch:
    """Encode each nonzero counter's value and index as a single integer."""
    nonzero_indices = np.flatnonzero(counters > 0)
    partition_ids = nonzero_indices * _COUNTER_PARTITIONS // len(counters)
    offsets = arrays.find_run_offsets(partition_ids)
    entries = arrays.to_binary_array(
        counters[nonzero_indices] * len(counters) + nonzero_indices, offsets
    )
    return pa.record_batch({"part": partition_ids[offsets[:-1]], "counters": entries})


def _sum_counters(batches: Iterable[pa.RecordBatch], num_counters: int) -> np.ndarray:
    counters = np.zeros(num_counters, np.int64)
    for batch in split_batches(batches, "counters"):
        values, indices = np.divmod(
            arrays.flatten_bytes(batch["counters"])[0].view(np.int64), num_counters
        )
        np.add.at(counters, indices, values)
    return counters


def ordered_sets(texts: pa.Array, words: int, ranks: np.ndarray) -> list[np.ndarray]:
    """Return each text's distinct shingles as tokens in ascending order.

    A token is the shingle's hash with the counter index replaced by that counter's rank, stored in the high bits.
    Tokens therefore distinguish shingles exactly as hashes do, and sort from rare to frequent.
    """
    hashes, offsets = hash_shingles(texts, words)
    bits = len(ranks).bit_length() - 1
    tokens = (
        ranks[_counter_index(hashes, len(ranks))].astype(np.uint64) << (64 - bits)
        | hashes >> bits
    )
    return [
        arrays.sorted_distinct(tokens[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
