"""Locality-sensitive text digests based on quartiles of bucket counts.

The scheme follows Oliver et al., "TLSH - A Locality Sensitive Hash" (2013), but uses custom hash functions,
so the digests are not compatible with those of other tools. A digest is 72 hex digits: one byte each for a
checksum, the length and two quartile ratios, followed by two bits for each of 128 buckets.
"""

from __future__ import annotations

import zlib
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.llm import arrays
from lotledger.llm.execution import let, map_text_batches

# Distances are capped at this value, at which digests are considered unrelated.
MAX_DIFFERENCE = 500

_BUCKET_BITS = 7
_BUCKETS = 2**_BUCKET_BITS
_WINDOW = 5
_HEADER_BYTES = 4
_WINDOW_BATCH_SIZE = 2**15
# A triplet is the last byte of a window plus two of the others. Each combination has its own odd multiplier.
_TRIPLETS = list(combinations(range(_WINDOW - 1), 2))
_MULTIPLIERS = (
    arrays.mix64(
        np.arange(1, len(_TRIPLETS) + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    ).astype(np.uint32)
    | 1
)


def fingerprint(text: Column) -> Column:
    """Compute the digest of a full text of any length. Equal texts have equal digests; null is treated as empty."""
    return map_text_batches(text, digests, "string", 4 * _WINDOW_BATCH_SIZE)


def digests(texts: pa.Array) -> pa.Array:
    data, bounds = arrays.flatten_bytes(texts)
    counts = _count_triplet_buckets(data, bounds)
    quartiles = np.sort(counts, axis=1)[:, _BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    fields = [
        [zlib.crc32(data[start:end]) % 256 for start, end in pairwise(bounds.tolist())],
        np.log1p(np.diff(bounds)) // np.log(1.5),
        16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
        codes.reshape(len(codes), -1, 4) @ [64, 16, 4, 1],
    ]
    return pa.array(
        [row.tobytes().hex() for row in np.column_stack(fields).astype(np.uint8)],
        pa.string(),
    )


def _count_triplet_buckets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count triplets per bucket over all windows overlapping each text. Zero padding ensures short texts have triplets."""
    padded = np.insert(data, bounds.repeat(_WINDOW - 1), 0)
    window_bounds = bounds + np.arange(len(bounds)) * (_WINDOW - 1)
    row_offsets = np.arange(len(bounds) - 1) * _BUCKETS
    counts = np.zeros(len(row_offsets) * _BUCKETS, np.int64)
    for start in range(0, window_bounds[-1], _WINDOW_BATCH_SIZE):
        end = min(start + _WINDOW_BATCH_SIZE, window_bounds[-1])
        bucket_offsets = row_offsets.repeat(np.diff(window_bounds.clip(start, end)))
        chunk = padded[start : end + _WINDOW - 1].astype(np.uint32)
        *leading, last = (
            chunk[offset : offset + len(bucket_offsets)] for offset in range(_WINDOW)
        )
        for (first, second), multiplier in zip(_TRIPLETS, _MULTIPLIERS):
            hashes = (leading[first] << 16 | leading[second] << 8 | last) * multiplier
            hashes ^= hashes >> 15
            hashes *= multiplier
            counts += np.bincount(
                bucket_offsets + (hashes >> (32 - _BUCKET_BITS)), minlength=len(counts)
            )
    return counts.reshape(-1, _BUCKETS)


def digest_distance(left_digest: Column, right_digest: Column) -> Column:
    """Return the distance between two digests, from 0 (equal) to MAX_DIFFERENCE, or null if either is null.

    Each bucket adds the difference between its quartile codes, doubled if they are at opposite extremes.
    The length and ratio fields add 1 for the first step and 12 for each further step. A checksum mismatch adds 1.
    """

    def compute_distance(pair: Column) -> Column:
        def parse_hex(start: Column, n_digits: int) -> list[Column]:
            return [
                F.conv(F.substring(pair[side], start, n_digits), 16, 10).cast("bigint")
                for side in (0, 1)
            ]

        def add_field_distance(total: Column, start: Column) -> Column:
            left, right = parse_hex(start, 2)
            return total + F.greatest(F.lit(0), 12 * F.abs(left - right) - 11)

        def add_bucket_distances(total: Column, start: Column) -> Column:
            return total + let(
                F.array(*parse_hex(start, 8)),
                lambda codes: _quartile_distance(codes[0], codes[1]),
            )

        total = (F.substring(pair[0], 1, 2) != F.substring(pair[1], 1, 2)).cast(
            "bigint"
        )
        body_start = 2 * _HEADER_BYTES + 1
        total = F.aggregate(
            F.lit(list(range(3, body_start, 2))), total, add_field_distance
        )
        total = F.aggregate(
            F.lit(list(range(body_start, body_start + _BUCKETS // 2, 8))),
            total,
            add_bucket_distances,
        )
        return F.when(
            pair[0].isNotNull() & pair[1].isNotNull(),
            F.least(total, F.lit(MAX_DIFFERENCE)),
        )

    return let(F.array(left_digest, right_digest), compute_distance)


def _quartile_distance(left: Column, right: Column) -> Column:
    """Compute the total distance of 16 packed buckets from the low and high bits of their codes."""
    changed = left.bitwiseXOR(right)
    low = changed.bitwiseAND(0x55555555)
    high = F.shiftright(changed, 1).bitwiseAND(0x55555555)
    both = low.bitwiseAND(high)
    opposite_extremes = both.bitwiseAND(
        F.bitwise_not(left.bitwiseXOR(F.shiftright(left, 1)))
    )
    return (
        F.bit_count(low)
        + 2 * F.bit_count(high.bitwiseXOR(both))
        + 5 * F.bit_count(opposite_extremes)
    )


def digest_similarity(left_digest: Column, right_digest: Column) -> Column:
    """Convert :func:`digest_distance` to a similarity score from 0 (unrelated) to 1 (equal)."""
    return 1 - digest_distance(left_digest, right_digest) / MAX_DIFFERENCE
