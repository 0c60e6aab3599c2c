"""NumPy helpers used within a task. Variable-length lists are stored as one flat array plus ``offsets``."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list lengths."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - lengths_to_offsets(lengths)[list_idx]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all given columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split all rows into consecutive slices, each weighing less than ``limit`` excluding its last row."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
        )
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the elements of each list into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and per-text counts of ``in_word`` byte runs in texts delimited by ``offsets``."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_idx = np.flatnonzero(in_word & ~continues_word[1:])
    return starts, last_idx + 1 - starts, np.diff(np.searchsorted(starts, offsets))


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full span, in eight-byte chunks."""
    hashes = mix64(read_leading_bytes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, chunk_idx = explode_indices((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    chunk_hashes = mix64(
        read_leading_bytes(
            data, starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
    )
    np.add.at(hashes, span_idx, mix64(chunk_hashes + chunk_offsets.astype(np.uint64)))
    return mix64(hashes)
