"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Two sets with enough overlap share a prefix token under every ordering of the tokens
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", TKDE 2013). The first
ordering, by ascending frequency, determines which documents are co-located in a task. Each task intersects
the prefix filters of all orderings and verifies the remaining candidate pairs on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm import arrays
from lotledger.llm.blocking import (
    BLOCK_BYTES,
    Postings,
    assign_tiles,
    map_tiles,
    group_by_pivot,
    find_shared_postings,
    get_tile_sides,
)
from lotledger.llm.execution import split_batches, pack_row, materialize, unpack_row
from lotledger.llm.links import (
    SUMMARY_DDL,
    find_group_components,
    summarize_links,
    with_component_and_link_count,
    with_component_id,
)
from lotledger.llm.screening import split_by_bloom_filter
from lotledger.llm.shingles import ordered_sets, compute_frequency_ranks
from lotledger.operators.keyed import aggregate

BLOCK_ROWS = 256
_MATRIX_COLUMNS = 4096
# Together these two columns are a 128-bit digest of a set.
_SET_KEY = ["item", "item_check"]
# The text hash distinguishes rows that share an id.
_DOCUMENT_KEY = ["id", "text_hash"]
# Posting roles, determined by the shortest prefix that contains the token.
_COUNTED, _PROBING, _INDEXED = 1, 2, 3


@dataclass(frozen=True)
class PrefixFilter:
    """Computes overlap bounds, size bounds and prefix lengths for a Jaccard similarity threshold."""

    threshold: Fraction

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def probing(self, sizes: np.ndarray) -> np.ndarray:
        """Return the length of the prefix that must contain the first token shared with any matching set."""
        return sizes - self.least_overlap(sizes) + 1

    def indexed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length for matching sets of equal or greater size, which require more overlap."""
        return PrefixFilter(2 * self.threshold / (1 + self.threshold)).probing(sizes)

    def required(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of posted tokens that a set shares with any matching set."""
        return np.minimum(self.probing(sizes), self.least_overlap(sizes))

    def posted(self, sizes: np.ndarray) -> np.ndarray:
        """Return the probing prefix length, extended to cover the required tokens of the largest possible match."""
        return np.minimum(
            sizes, self.probing(sizes) - 1 + self.required(self.largest_partner(sizes))
        )

    def size_class(self, sizes: np.ndarray) -> np.ndarray:
        """Bucket set sizes so that matching sets fall in the same or adjacent size classes."""
        return np.searchsorted(self._class_starts, sizes, "right")

    @cached_property
    def _class_starts(self) -> np.ndarray:
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(
                max(self.largest_partner(starts[-1]), starts[-1] * 101 // 100) + 1
            )
        return np.array(starts)


def find_jaccard_components(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    counter_bits: int = 20,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least ``threshold``.

    Documents are compared as sets of ``words``-word shingles, each represented by a 64-bit hash.
    Returns one row per input row: its id, ``n_shingles``, ``component_id`` (the minimum id in its
    component) and ``n_links`` (number of directly linked rows). No link is missed; ``orders`` and
    ``counter_bits`` only affect performance. Counting links costs one comparison per link. With
    ``count_links=False``, ``n_links`` is omitted and the same components are found using only
    a few tiles per block of a large near-duplicate group.

    A text with fewer than ``words`` words is a single shingle. Null or blank texts have no links, nor do rows
    with a null id, whose component is null. Repeated rows count as duplicates. Different texts that share an id
    have separate link counts; if it is the minimum id of both components, they merge. Texts are never truncated,
    and other columns are ignored.
    """
    texts = _select_with_document_key(
        documents, id_column, text_column, F.col(text_column).alias("text")
    )
    components = _assign_components(
        texts, words, threshold, orders, counter_bits, count_links
    )
    return components.drop("text_hash").withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    counter_bits: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the lowest-id document, with all its columns, in each component from :func:`find_jaccard_components`.

    Rows with the same id and text are deduplicated. Different texts that share an id are evaluated independently.
    Rows with a null id are all kept, as are null and blank texts, which are not duplicates of each other.
    """
    texts = _select_with_document_key(
        documents, id_column, text_column, F.col(text_column).alias("text")
    )
    components = _assign_components(
        texts, words, threshold, orders, counter_bits, count_links=False
    ).filter("id IS NOT NULL")
    keep_flags = aggregate(
        components,
        _DOCUMENT_KEY,
        "every(id = component_id) AS kept",
        "count(*) AS copies",
    )
    duplicates = materialize(keep_flags.filter("copies > 1 OR NOT kept"))

    candidates, unaffected = split_by_bloom_filter(
        _select_with_document_key(documents, id_column, text_column, pack_row()),
        duplicates,
    )
    deduped = aggregate(candidates, _DOCUMENT_KEY, "any_value(row) AS row")
    return unpack_row(
        unaffected.unionByName(
            deduped.join(duplicates.filter("NOT kept"), _DOCUMENT_KEY, "left_anti")
        ),
        {},
    )


def _select_with_document_key(
    documents: DataFrame, id_column: str, text_column: str, content: Column
) -> DataFrame:
    key_columns = [
        F.col(id_column).cast("bigint").alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    ]
    return documents.select(*key_columns, content)


def _assign_components(
    texts: DataFrame,
    words: int,
    threshold: float,
    orders: int,
    counter_bits: int,
    count_links: bool,
) -> DataFrame:
    """Map each (id, text_hash, text) row to (id, text_hash, n_shingles, component_id), plus n_links if requested."""
    if not (
        0.001 <= threshold <= 1
        and words >= 1
        and orders >= 1
        and 8 <= counter_bits <= 24
    ):
        raise ValueError(
            "need a threshold from 0.001 to 1, words and orders from 1, and 8 to 24 counter bits"
        )
    prefixes = PrefixFilter(Fraction(threshold).limit_denominator(10**6))
    ranks = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_ranks(texts, words, counter_bits)
    )

    sets = materialize(_compute_set_signatures(texts, words, ranks, prefixes))
    comparable = sets.filter("item IS NOT NULL")
    agg_exprs = ["min(id) AS id", "count(*) AS copies", "max(weight) AS weight"]
    distinct = materialize(
        aggregate(comparable, [*_SET_KEY, "size_class", "required"], *agg_exprs)
    )

    candidates = group_by_pivot(
        _find_candidate_postings(comparable, distinct, prefixes)
    ).drop("indexed_keys")
    members = materialize(
        candidates.join(distinct.select("item", "id", "copies", "weight"), "item")
    )
    # Large groups are searched in several passes, so prefilter the texts to avoid shuffling the full corpus in each.
    candidate_texts, _ = split_by_bloom_filter(texts.select("id", "text"), members)
    member_texts = materialize(candidate_texts.join(members, "id", "left_semi"))

    def compare_batch(
        rows: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        chunks = split_batches([rows], "text")
        member_sets = [
            tokens
            for chunk in chunks
            for tokens in ordered_sets(chunk["text"], words, ranks.value)
        ]
        yield _compare_tiles(rows, bounds, member_sets, prefixes, orders)

    def find_links(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles.join(member_texts, "id"),
            ["pivot"],
            ["id"],
            compare_batch,
            SUMMARY_DDL,
        )

    items = distinct.select(*_SET_KEY, "id", "copies")
    columns = [
        *_DOCUMENT_KEY,
        "n_shingles",
        "coalesce(component_id, id) AS component_id",
    ]
    if count_links:
        components = with_component_and_link_count(
            items, find_links(assign_tiles(members, ["pivot"], BLOCK_ROWS))
        )
        columns.append("coalesce(n_links, 0) AS n_links")
    else:
        components = materialize(
            with_component_id(
                items, find_group_components(members, ["pivot"], BLOCK_ROWS, find_links)
            )
        )
    return sets.join(components.drop("id"), _SET_KEY, "left").selectExpr(*columns)


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )


def _compute_set_signatures(
    texts: DataFrame, words: int, ranks: Broadcast, prefixes: PrefixFilter
) -> DataFrame:
    """Compute each row's set size, digest and posted prefix. The digest is null for rows that cannot be linked."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = ordered_sets(batch["text"], words, ranks.value)
            sizes = np.array([len(tokens) for tokens in sets])
            prefix_lengths, digests = prefixes.posted(sizes), _hash_sets(sets)
            prefix_tokens = np.concatenate(
                [tokens[:length] for tokens, length in zip(sets, prefix_lengths)]
            )
            is_excluded = (sizes == 0) | batch["id"].is_null().to_numpy(
                zero_copy_only=False
            )
            columns = {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "item": pa.array(digests[:, 0], mask=is_excluded),
                "item_check": digests[:, 1],
                "size_class": prefixes.size_class(sizes),
                "required": prefixes.required(sizes),
                "weight": np.diff(arrays.flatten_bytes(batch["text"])[1]),
                "prefix": arrays.to_binary_array(
                    prefix_tokens, arrays.lengths_to_offsets(prefix_lengths)
                ),
            }
            yield pa.record_batch(columns)

    ddl = """id bigint, text_hash bigint, n_shingles bigint, item bigint, item_check bigint, size_class bigint,
             required bigint, weight bigint, prefix binary"""
    return texts.mapInArrow(compute_signatures, ddl)


def _find_candidate_postings(
    sets: DataFrame, distinct: DataFrame, prefixes: PrefixFilter
) -> DataFrame:
    """Return the probing-prefix postings of sets that share enough posted tokens with others to have a match.

    A key combines a token and a size class. A set is indexed in its own class and also probes the class below.
    """

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Postings]:
        for batch in split_batches(batches, "prefix", BLOCK_BYTES):
            batch = batch.take(
                np.unique(batch["item"].to_numpy(), return_index=True)[1]
            )
            sizes = batch["n_shingles"].to_numpy()
            row_idx, position = arrays.explode_indices(prefixes.posted(sizes))
            roles = np.full(len(row_idx), _COUNTED, np.int8)
            roles[position < prefixes.probing(sizes)[row_idx]] = _PROBING
            roles[position < prefixes.indexed(sizes)[row_idx]] = _INDEXED
            yield arrays.flatten_bytes(batch["prefix"])[0].view(np.int64), batch[
                "item"
            ].to_numpy()[row_idx], roles

    expected_postings = 2 * (sets.agg(F.sum("required")).first()[0] or 0)
    shared_postings = find_shared_postings(
        sets.select("item", "n_shingles", "prefix"), emit_postings, expected_postings
    )
    shared_counts = distinct.join(shared_postings.groupBy("item").count(), "item")
    candidates = materialize(
        shared_counts.filter("count >= required").select("item", "size_class")
    )
    keys_expr = f"stack(2, key ^ size_class, role = {_INDEXED}, key ^ (size_class - 1), false) AS (key, indexed)"
    return (
        shared_postings.filter(f"role >= {_PROBING}")
        .join(candidates, "item")
        .selectExpr("item", keys_expr)
    )


def _compare_tiles(
    rows: pa.RecordBatch,
    bounds: np.ndarray,
    sets: list[np.ndarray],
    prefixes: PrefixFilter,
    orders: int,
) -> pa.RecordBatch:
    items = rows["item"].to_numpy()
    sides = get_tile_sides(rows)
    # Texts were joined on id, so a non-unique id fans out to duplicate and unrelated texts.
    digest_matches = _hash_sets(sets)[:, 0] == items
    pairs = []
    for start, end in pairwise(bounds.tolist()):
        members = np.array(
            list(
                {
                    items[row]: row for row in range(start, end) if digest_matches[row]
                }.values()
            )
        )
        tile_keys = np.sort(rows["keys"][start:end].flatten().to_numpy())
        pairs.append(
            members[
                _find_similar_pairs(
                    [sets[row] for row in members],
                    sides[members],
                    tile_keys,
                    prefixes,
                    orders,
                )
            ]
        )
    return summarize_links(rows, *np.concatenate(pairs).T)


def _find_similar_pairs(
    sets: list[np.ndarray],
    sides: np.ndarray,
    tile_keys: np.ndarray,
    prefixes: PrefixFilter,
    orders: int,
) -> np.ndarray:
    """Return a tile's similar pairs whose first common token is in ``tile_keys``; other tiles count the rest."""
    sizes = np.array([len(tokens) for tokens in sets])
    prefix_lengths = prefixes.probing(sizes)
    prefix_matrix = _IncidenceMatrix(
        [tokens[:length] for tokens, length in zip(sets, prefix_lengths)]
    )
    size_compatible = sizes[:, None] <= prefixes.largest_partner(sizes)
    pairs = np.argwhere(
        (sides[:, None] < sides)
        & size_compatible
        & size_compatible.T
        & (prefix_matrix.overlaps() > 0)
    )

    keys = prefix_matrix.first_common(*pairs.T).view(np.int64) ^ prefixes.size_class(
        sizes[pairs].min(axis=1)
    )
    pairs = pairs[tile_keys.take(np.searchsorted(tile_keys, keys), mode="clip") == keys]
    for order in range(1, orders):
        if len(pairs):
            reordered = [
                np.sort(arrays.mix64(tokens + order))[:length]
                for tokens, length in zip(sets, prefix_lengths)
            ]
            pairs = pairs[_IncidenceMatrix(reordered).overlaps()[*pairs.T] > 0]
    if not len(pairs):
        return pairs

    candidate_idx = arrays.sorted_distinct(pairs.ravel())
    overlaps = _IncidenceMatrix([sets[idx] for idx in candidate_idx]).overlaps()[
        *np.searchsorted(candidate_idx, pairs.T)
    ]
    return pairs[
        overlaps >= prefixes.least_overlap(sizes[pairs].sum(axis=1) - overlaps)
    ]


class _IncidenceMatrix:
    """Set-by-token incidence matrix of the tokens that occur more than once, processed in chunks of bounded width."""

    def __init__(self, sets: list[np.ndarray]):
        tokens = np.concatenate(sets)
        sort_order = np.argsort(tokens)
        run_offsets = arrays.find_run_offsets(tokens[sort_order])
        token_counts = run_offsets[1:] - run_offsets[:-1]
        is_shared = token_counts > 1
        self._sets = len(sets)
        self._tokens = tokens[sort_order[run_offsets[:-1][is_shared]]]
        self._columns = np.arange(len(self._tokens)).repeat(token_counts[is_shared])
        self._rows = np.arange(len(sets)).repeat(
            [len(token_set) for token_set in sets]
        )[sort_order[is_shared.repeat(token_counts)]]

    def overlaps(self) -> np.ndarray:
        """Return the intersection size for each pair of different sets."""
        counts = np.zeros((self._sets, self._sets), np.int64)
        for _, matrix in self._matrices(_MATRIX_COLUMNS, np.float32):
            counts += (matrix @ matrix.T).astype(np.int64)
        return counts

    def first_common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the smallest common token of each pair. Every pair must overlap."""
        first_tokens = np.zeros(len(left), np.uint64)
        pending = np.arange(len(left))
        for start, matrix in self._matrices(64, bool):
            if not len(pending):
                break
            in_both = matrix[left[pending]] & matrix[right[pending]]
            first_tokens[pending] = self._tokens[start + in_both.argmax(axis=1)]
            pending = pending[~in_both.any(axis=1)]
        return first_tokens

    def _matrices(self, width: int, dtype: type) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(self._tokens), width):
            entries = slice(*self._columns.searchsorted([start, start + width]))
            matrix = np.zeros(
                (self._sets, min(width, len(self._tokens) - start)), dtype
            )
            matrix[self._rows[entries], self._columns[entries] - start] = 1
            yield start, matrix
