"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

The bytes of many pre-tokens are stored in one linked list. Adjacent pairs are queued in buckets by merge
rank, and a hierarchical bitmap finds the lowest non-empty bucket. Cost scales with the total number of
bytes, regardless of pre-token length.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import arrays
from lotledger.llm.execution import map_text_batches, slice_texts

# The pre-tokenization pattern that the rank files were built for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens are deduplicated within batches of this size, so each is merged once per batch.
_ENCODE_BYTES = 2**22
# Splitting and rank lookup need many times their input size in memory, so they use smaller batches.
_SPLIT_BYTES = 2**16
_PAIR_BATCH_SIZE = 2**17
_ID_DTYPE = np.dtype("<u4")
_POSITION_DTYPE = np.dtype(np.int32)


class RankQueue:
    """Bucket queue of positions by rank. A hierarchical bitmap tracks non-empty buckets and non-zero bitmap words."""

    def __init__(self, num_ranks: int):
        self._ranks = num_ranks
        # Positions are copied as packed bytes so that a bucket never holds a reference to a larger array.
        self._buckets: dict[int, bytearray] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping out-of-vocabulary ranks."""
        valid_idx = np.flatnonzero(ranks < self._ranks)
        valid_idx = valid_idx[np.argsort(ranks[valid_idx])]
        ranks = ranks[valid_idx]
        packed = positions[valid_idx].astype(_POSITION_DTYPE).tobytes()
        offsets = arrays.find_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(),
            pairwise((offsets * _POSITION_DTYPE.itemsize).tolist()),
        ):
            if rank not in self._buckets:
                self._buckets[rank], word = bytearray(), rank
                for level in self._levels:
                    word, bit = divmod(word, 64)
                    level[word] |= 1 << bit
            self._buckets[rank] += packed[start:end]

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, following each level's first set bit from the top."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * 64 + (level[rank] & -level[rank]).bit_length() - 1
        word = rank
        for level in self._levels:
            word, bit = divmod(word, 64)
            level[word] ^= 1 << bit
            if level[word]:
                break
        return rank, np.frombuffer(self._buckets.pop(rank), _POSITION_DTYPE)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE vocabulary: ``tokens`` indexed by rank (also their id), and sorted id ``pairs`` with their ``merged`` ids.

    ``size`` is also the sentinel for "no token" and "no merge".
    """

    size: int
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split_pos]] * (size + 1) + ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        pairs, merged = zip(*merges, ((size + 1) ** 2, size))
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(size)], pa.binary()
        )
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(size, tokens, byte_ids, np.array(pairs), np.array(merged, np.int32))

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, packed as little-endian unsigned 32-bit integers."""
        data, offsets = arrays.flatten_bytes(texts)
        # A space before a visible ASCII character always starts a pre-token, and the preceding text splits
        # as if the input ended there. The regex therefore only needs to run on the distinct segments.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (
            (data[:-1] == 32) & (data[1:] > 32) & (data[1:] < 127)
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = arrays.to_binary_array(data, segment_offsets).dictionary_encode()

        pieces, piece_offsets = _pre_tokenize(segments.dictionary)
        # Arrow would otherwise retain freed memory, including from earlier tasks, while NumPy allocates more to merge.
        pa.default_memory_pool().release_unused()
        encoded_segments = _concat_binary(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), piece_offsets
        )
        return _concat_binary(
            encoded_segments.take(segments.indices),
            np.searchsorted(segment_offsets, offsets),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each list of packed token ids to bytes."""
        decoded = []
        for chunk in slice_texts(packed_ids):
            data, offsets = arrays.flatten_bytes(packed_ids[chunk])
            if (offsets % _ID_DTYPE.itemsize).any():
                raise ValueError("packed ids take four bytes each")
            ids = data.view(_ID_DTYPE)
            if (ids >= self.size).any() or (tokens := self.tokens.take(ids)).null_count:
                raise ValueError("an id is not in the vocabulary")
            decoded.append(_concat_binary(tokens, offsets // _ID_DTYPE.itemsize))
        return pa.concat_arrays(decoded)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pre-tokens to packed ids. An exact vocabulary match takes precedence over the merge result."""
        data, offsets = arrays.flatten_bytes(pieces)
        tokens = self._merge(np.insert(self.byte_ids[data], offsets, self.size))
        sep_idx = np.flatnonzero(tokens == self.size)
        merged = arrays.to_binary_array(
            np.delete(tokens, sep_idx).astype(_ID_DTYPE),
            sep_idx - np.arange(len(sep_idx)),
        )
        exact_ids = pc.index_in(pieces, self.tokens)
        exact_packed = arrays.to_binary_array(
            exact_ids.fill_null(0).to_numpy().astype(_ID_DTYPE),
            np.arange(len(pieces) + 1),
        )
        return pc.if_else(exact_ids.is_valid(), exact_packed, merged)

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.int64(self.size + 1) * left + right
        idx = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[idx] == pair_keys, self.merged[idx], self.size)

    def _merge(self, tokens: np.ndarray) -> np.ndarray:
        """Merge adjacent tokens, lowest rank first, then leftmost. Sentinels separate pre-tokens and end the list."""
        next_pos, prev_pos = (
            np.arange(step, len(tokens) + step, dtype=_POSITION_DTYPE)
            for step in (1, -1)
        )
        pair_rank = np.full_like(tokens, self.size)
        is_active = np.ones(len(tokens), bool)
        queue = RankQueue(self.size)
        for start in range(0, len(tokens) - 1, _PAIR_BATCH_SIZE):
            positions = np.arange(start, min(start + _PAIR_BATCH_SIZE, len(tokens) - 1))
            pair_rank[positions] = self._rank_of(
                tokens[positions], tokens[positions + 1]
            )
            queue.push(pair_rank[positions], positions)
        while queue:
            rank, queued = queue.pop()
            # An entry is stale if either of its tokens has been merged since it was queued.
            candidates = np.sort(queued[pair_rank[queued] == rank])
            if not len(candidates):
                continue
            left = _drop_overlapping_pairs(candidates, next_pos[candidates])
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            before_token = tokens[before]
            adjacent = np.flatnonzero(before[1:] == right[:-1])
            before[adjacent + 1], before_token[adjacent + 1] = left[adjacent], rank
            before_rank = self._rank_of(before_token, rank)
            after_rank = self._rank_of(rank, tokens[after])

            # If a merge creates a lower-rank pair, that pair takes priority and the rest of this bucket is requeued.
            if len(
                preempting := np.flatnonzero(np.minimum(before_rank, after_rank) < rank)
            ):
                applied = slice(preempting[0] + 1)
                left = left[applied]
                right = right[applied]
                before = before[applied]
                after = after[applied]
                before_rank = before_rank[applied]
                after_rank = after_rank[applied]
                deferred = candidates[candidates > right[-1]]
                queue.push(pair_rank[deferred], deferred)

            tokens[left], is_active[right] = rank, False
            next_pos[left], prev_pos[after] = after, left
            pair_rank[left], pair_rank[right] = after_rank, self.size
            pair_rank[before] = before_rank
            queue.push(
                np.concatenate([before_rank, after_rank]),
                np.concatenate([before, left]),
            )
        return tokens[is_active]


def _pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded matches of SPLIT_PATTERN and the offsets of each text's matches."""
    split = regex.compile(SPLIT_PATTERN).findall
    pieces = []
    counts = []
    for chunk in slice_texts(texts, _SPLIT_BYTES):
        matches = [
            split(text.decode(errors="replace"))
            for text in texts[chunk].to_numpy(zero_copy_only=False)
        ]
        pieces.append(pa.array(chain.from_iterable(matches), pa.binary()))
        counts += map(len, matches)
    dict_encoded = (
        pa.chunked_array(pieces, pa.binary()).combine_chunks().dictionary_encode()
    )
    return dict_encoded, arrays.lengths_to_offsets(np.array(counts, np.int64))


def _drop_overlapping_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), starting with the leftmost."""
    overlaps = left[1:] == right[:-1]
    if not overlaps.any():
        return left
    idx = np.arange(len(left))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, idx))
    return left[(idx - run_start) % 2 == 0]


def _concat_binary(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive offsets."""
    data, value_offsets = arrays.flatten_bytes(values)
    return arrays.to_binary_array(data, value_offsets[offsets])


class Tokenizer:
    """BPE column functions backed by a broadcast vocabulary, whose size is independent of the data.

    Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that
    training data loaders memory-map. Nulls are treated as empty and produce an empty result. Texts are
    never truncated, no special tokens are used, and invalid UTF-8 is replaced with U+FFFD. Rows are
    processed independently, so duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        # Broadcast only the fields: deserializing the object would require its class to be installed on the executors.
        self._fields = spark.sparkContext.broadcast(vars(vocabulary))

    @property
    def _vocabulary(self) -> Vocabulary:
        return Vocabulary(**self._fields.value)

    def encode(self, text: Column) -> Column:
        return map_text_batches(
            text, lambda texts: self._vocabulary.encode(texts), "binary", _ENCODE_BYTES
        )

    def decode(self, ids: Column) -> Column:
        """Decode packed token ids to bytes. An out-of-vocabulary id fails the job."""
        return map_text_batches(
            ids, lambda packed: self._vocabulary.decode(packed), "binary"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one pass, returning a struct of the ``ids`` and the ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._vocabulary.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return map_text_batches(
            text,
            encode_and_decode,
            "struct<ids: binary, decoded: binary>",
            _ENCODE_BYTES,
        )


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / _ID_DTYPE.itemsize).cast("bigint")
