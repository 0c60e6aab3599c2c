"""Vectorized candidate generation and verification for strings within a small edit distance.

The filter follows Li et al., "Pass-Join" (VLDB 2011); the distance follows Hyyrö, "A Bit-Vector
Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003). Edits are counted in code points.
"""

from __future__ import annotations

from collections.abc import Container, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotledger.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

# The diagonal band must fit in a machine word.
MAX_EDITS = 31
_WINDOW = 32
_MARGIN = 2 * _WINDOW


class PackedStrings:
    """Strings packed into one array of code points, padded at both ends to keep sliding windows in bounds."""

    def __init__(self, strings: Sequence[str]):
        padding = "\0" * _MARGIN
        self.codes = np.frombuffer(
            "".join([padding, *strings, padding]).encode("utf-32-le"), "<u4"
        )
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = lengths_to_offsets(self.lengths)[:-1] + _MARGIN


def compute_segment_keys(
    strings: PackedStrings, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of join keys per string, and a mask of the columns that hold its index keys.

    If a string is split into ``max_edits`` + 1 segments, at least one is unchanged after ``max_edits`` edits.
    Each string is therefore indexed under its own segments, and probes the segments for every length from
    its own down to ``max_edits`` shorter. Segment i can match at most i positions from its original start,
    and at most ``max_edits`` - i positions from that start shifted by the length difference.
    """
    return _compute_segments(strings, max_edits)[:2]


def compute_remainder_keys(
    texts: Sequence[str],
    keys_to_expand: Sequence[Container[int]],
    depth: int,
    max_edits: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each text's keys after successively removing ``depth`` segments whose keys are in ``keys_to_expand``.

    Removing the unchanged segment from two similar strings preserves their edit distance. All strings under one
    key can therefore be joined again on their remainders, using keys that incorporate the parent key. Returns the
    keys, the text index of each key, and whether that text is indexed under it.
    """
    text_idx, parent_keys, is_indexed = (
        np.arange(len(texts)),
        None,
        np.ones(len(texts), bool),
    )
    while True:
        keys, is_index_key, start, end = _compute_segments(
            PackedStrings(texts), max_edits
        )
        if parent_keys is not None:
            keys = mix64((keys + parent_keys[:, None]).view(np.uint64)).view(np.int64)
        if not depth:
            return (
                keys.ravel(),
                text_idx.repeat(len(is_index_key)),
                (is_indexed[:, None] & is_index_key).ravel(),
            )
        expand_mask = [
            [key in keys_to_expand[i] for key in row]
            for i, row in zip(text_idx, keys.tolist())
        ]
        row, column = np.nonzero(np.reshape(expand_mask, keys.shape))
        texts = [
            texts[i][:lo] + texts[i][hi:]
            for i, lo, hi in zip(row, start[row, column], end[row, column])
        ]
        text_idx, parent_keys, is_indexed, depth = (
            text_idx[row],
            keys[row, column],
            is_indexed[row] & is_index_key[column],
            depth - 1,
        )


def _compute_segments(
    strings: PackedStrings, max_edits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the result of :func:`compute_segment_keys`, plus each segment's start and end within its string."""
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    length_diff, segment, shift = np.array(probes).T
    length = strings.lengths[:, None] - length_diff
    origin = strings.starts[:, None] + shift
    start = origin + length * segment // (max_edits + 1)
    end = origin + length * (segment + 1) // (max_edits + 1)

    prefix_sums = np.cumsum(
        _powers(int(GOLDEN_RATIO_64), len(strings.codes)) * strings.codes
    )
    hashes = (prefix_sums[end - 1] - prefix_sums[start - 1]) * _powers(
        pow(int(GOLDEN_RATIO_64), -1, 2**64), len(prefix_sums)
    )[start]
    keys = mix64(mix64(hashes) + (length * (max_edits + 1) + segment).astype(np.uint64))
    is_index_key = (length_diff == 0) & (shift == 0)
    return (
        keys.view(np.int64),
        is_index_key,
        start - strings.starts[:, None],
        end - strings.starts[:, None],
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def is_within_edit_distance(
    strings: PackedStrings, left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return whether each pair of strings has a Levenshtein distance of at most ``max_edits``."""
    codes = strings.codes
    swapped = strings.lengths[left] > strings.lengths[right]
    short_idx = np.where(swapped, right, left)
    long_idx = np.where(swapped, left, right)
    short_start = strings.starts[short_idx]
    long_start = strings.starts[long_idx]
    short_len = strings.lengths[short_idx]
    length_diff = strings.lengths[long_idx] - short_len

    prefix = _common_prefix_length(codes, short_start, long_start, short_len)
    rev_offset = len(codes) - short_len
    suffix = _common_prefix_length(
        codes[::-1],
        rev_offset - short_start,
        rev_offset - length_diff - long_start,
        short_len - prefix,
    )
    return _banded_edit_distance(
        codes,
        short_start + prefix,
        long_start + prefix,
        short_len + length_diff - prefix - suffix,
        length_diff,
        max_edits,
    )


def _common_prefix_length(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, max_len: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of the code points at offsets ``left`` and ``right``, capped at ``max_len``."""
    windows = sliding_window_view(codes, _WINDOW)
    prefix_len = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        mismatches = (
            windows[left[active] + prefix_len[active]]
            != windows[right[active] + prefix_len[active]]
        )
        has_mismatch = mismatches.any(axis=1)
        prefix_len[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _WINDOW)
        active = active[~has_mismatch & (prefix_len[active] < max_len[active])]
    return np.minimum(prefix_len, max_len)


def _banded_edit_distance(
    codes: np.ndarray,
    short_start: np.ndarray,
    long_start: np.ndarray,
    num_columns: np.ndarray,
    length_diff: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return whether each pair is within ``max_edits``, using a banded bit-vector algorithm.

    The band advances through the distance matrices one column (code point of the longer string) at a time.
    Names follow the paper, with one bit per diagonal: ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative
    vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas. The distance is tracked along the
    diagonal ending in the final cell. It never decreases there, so a pair is pruned once it exceeds ``max_edits``.
    """
    bands = sliding_window_view(codes, 2 * max_edits + 1)
    bit_values = 1 << np.arange(2 * max_edits + 1)
    within_limit = np.zeros(len(num_columns), bool)
    pair_idx = np.arange(len(num_columns))
    distance = length_diff
    vp = np.full(len(pair_idx), -1 << max_edits)
    vn = np.full(len(pair_idx), (1 << max_edits) - 1)
    column = 0
    while len(pair_idx):
        within_limit[pair_idx] = distance <= max_edits
        active = (distance <= max_edits) & (column < num_columns[pair_idx])
        pair_idx = pair_idx[active]
        distance = distance[active]
        vp = vp[active]
        vn = vn[active]

        is_equal = (
            bands[short_start[pair_idx] + column - max_edits]
            == codes[long_start[pair_idx] + column, None]
        )
        match_mask = is_equal @ bit_values & -1 << max(max_edits - column, 0)
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & (
            2 ** len(bit_values) - 1
        )
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp, vn = hn | ~(d0 >> 1 | hp), d0 >> 1 & hp
        distance = distance + 1 - (d0 >> (max_edits - length_diff[pair_idx]) & 1)
        column += 1
    return within_limit
