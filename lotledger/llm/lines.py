"""Corpus-wide line deduplication by exact match or bounded edit distance."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm import arrays
from lotledger.llm.blocking import (
    BLOCK_BYTES,
    Postings,
    assign_blocks,
    assign_tiles,
    map_tiles,
    group_by_pivot,
    find_shared_postings,
    get_tile_sides,
)
from lotledger.llm.edit_distance import (
    MAX_EDITS,
    PackedStrings,
    compute_remainder_keys,
    compute_segment_keys,
    is_within_edit_distance,
)
from lotledger.llm.execution import (
    array_literal,
    split_batches,
    let,
    pack_row,
    materialize,
    unpack_row,
)
from lotledger.llm.screening import split_by_bloom_filter
from lotledger.operators.keyed import aggregate

BLOCK_ROWS = 256
# A group is repartitioned if its remaining lines fill more than this many blocks times its average keys per line.
LARGE_GROUP_BLOCKS = 2
_PAIR_BATCH_SIZE = 2**16
_HASH_BATCH_SIZE = 2**17
# The text hash distinguishes rows that share an id.
_DOCUMENT_KEY = ["id", "text_hash"]
_LINE_POSITION_KEY = [*_DOCUMENT_KEY, "line_no"]
# Together these two columns are a 128-bit digest of a line.
_LINE_HASH_KEY = ["item", "item_check"]


def dedup_lines(
    documents: DataFrame,
    *,
    max_edits: int = 3,
    min_chars: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each line that equals an earlier line or is within ``max_edits`` edits of one.

    Lines are split on line feeds and ordered by id, then position. An earlier line counts as a match even if it
    is itself removed, so no two remaining lines match. Lines shorter than ``min_chars`` code
    points require an exact match, and blank lines are always kept.

    Returns all input rows and columns with the deduplicated text, plus ``removed_lines`` (zero-based positions),
    ``n_removed`` and ``n_near_removed`` (removed lines with no earlier exact match). Null or empty texts are
    unchanged. Rows with a null id are unchanged and excluded from matching. Duplicate rows are treated as one
    document and get the same result. Lines and texts are compared in full, regardless of length.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_chars <= 2 * max_edits:
        raise ValueError(
            f"need 0 to {MAX_EDITS} edits, and min_chars above twice as many"
        )
    text = F.col(text_column)
    key_columns = [
        F.col(id_column).cast("bigint").alias("id"),
        F.xxhash64(text).alias("text_hash"),
    ]
    texts = documents.select(
        *key_columns, F.make_valid_utf8(text).alias("text")
    ).filter("id IS NOT NULL")

    ddl = "id bigint, text_hash bigint, line_no int, item bigint, item_check bigint, weight int"
    lines = materialize(texts.mapInArrow(_hash_line_batches, ddl))
    position_expr = f"struct({', '.join(_LINE_POSITION_KEY)})"
    first_seen = materialize(
        aggregate(
            lines,
            [*_LINE_HASH_KEY, "weight"],
            f"min({position_expr}) AS first",
            "count(*) AS copies",
        )
    )
    exact_dups = lines.join(first_seen.filter("copies > 1"), _LINE_HASH_KEY).filter(
        f"{position_expr} != first"
    )

    candidates = _find_candidate_lines(texts, max_edits, min_chars, lines.count())
    members = materialize(
        candidates.join(first_seen.select("item", "weight", "first.*"), "item")
    )
    near_dups = _find_near_duplicate_lines(
        _with_line_text(members, texts).withColumn(
            "trail", array_literal([], "bigint")
        ),
        max_edits,
    )

    duplicates = exact_dups.selectExpr(*_LINE_POSITION_KEY, "false AS near").union(
        near_dups.selectExpr(*_LINE_POSITION_KEY, "true")
    )
    near_count_expr = "size(collect_set(line_no) FILTER (WHERE near)) AS n_near"
    removals = materialize(
        aggregate(
            duplicates,
            _DOCUMENT_KEY,
            "sort_array(collect_set(line_no)) AS removed",
            near_count_expr,
        )
    )

    new_columns = {
        text_column: _remove_lines(F.col("row")[text_column], F.col("removed")),
        "removed_lines": F.expr("coalesce(removed, array())"),
        "n_removed": F.expr("bigint(coalesce(array_size(removed), 0))"),
        "n_near_removed": F.expr("bigint(coalesce(n_near, 0))"),
    }
    candidate_docs, unaffected = split_by_bloom_filter(
        documents.select(*key_columns, pack_row()), removals
    )
    return unpack_row(
        candidate_docs.join(removals, _DOCUMENT_KEY, "left").unionByName(
            unaffected, allowMissingColumns=True
        ),
        new_columns,
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(removed.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


def _hash_lines(lines: Iterable[str]) -> np.ndarray:
    return np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(line.encode()) for line in lines]), np.int64
    ).reshape(-1, 2)


def _hash_line_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        non_blank_lines = [
            (row, line_no, line)
            for row, text in enumerate(batch["text"].fill_null("").to_pylist())
            for line_no, line in enumerate(text.split("\n"))
            if line and not line.isspace()
        ]
        if non_blank_lines:
            rows, line_nos, lines = zip(*non_blank_lines)
            digests = _hash_lines(lines)
            document_keys = batch.select(_DOCUMENT_KEY).take(np.array(rows))
            lengths = pa.array(map(len, lines), pa.int32())
            columns = [
                *document_keys.columns,
                pa.array(line_nos, pa.int32()),
                digests[:, 0],
                digests[:, 1],
                lengths,
            ]
            yield pa.record_batch(
                columns, names=[*_LINE_POSITION_KEY, *_LINE_HASH_KEY, "weight"]
            )


def _find_candidate_lines(
    texts: DataFrame, max_edits: int, min_chars: int, line_count: int
) -> DataFrame:
    """Find the lines on either side of a match between a probe key and another line's indexed segment."""

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Postings]:
        for batch in split_batches(batches, "text", BLOCK_BYTES):
            distinct = dict.fromkeys(
                "\n".join(batch["text"].drop_null().to_pylist()).split("\n")
            )
            lines = [
                line
                for line in distinct
                if len(line) >= min_chars and not line.isspace()
            ]
            chunks = arrays.slice_by_weight(
                np.fromiter(map(len, lines), np.int64), _HASH_BATCH_SIZE
            )
            if chunks:
                keys, (indexed, *_) = zip(
                    *[
                        compute_segment_keys(PackedStrings(lines[chunk]), max_edits)
                        for chunk in chunks
                    ]
                )
                items = _hash_lines(lines)[:, 0]
                yield np.concatenate(keys).ravel(), items.repeat(len(indexed)), np.tile(
                    indexed, len(lines)
                )

    return _group_candidates_by_pivot(
        texts.select("text"), emit_postings, line_count, max_edits
    )


def _by_remainders(members: DataFrame, max_edits: int, depth: int) -> DataFrame:
    """Regroup lines by the remainders left after removing the segments that match their keys.

    A line's ``trail`` holds the keys of all its previous groups and is used to recompute its remainders.
    """
    trail_expr = (
        "array_distinct(flatten(collect_list(keys)) || any_value(trail)) AS trail"
    )
    lines = materialize(
        aggregate(members, ["item", "weight", *_LINE_POSITION_KEY, "line"], trail_expr)
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Postings]:
        for batch in batches:
            weights = (
                batch["weight"].to_numpy().astype(np.int64)
                * batch["trail"].value_lengths().to_numpy()
            )
            for chunk in arrays.slice_by_weight(weights, _HASH_BATCH_SIZE):
                ancestor_keys = [
                    set(keys) for keys in batch["trail"][chunk].to_pylist()
                ]
                keys, row_idx, indexed = compute_remainder_keys(
                    batch["line"][chunk].to_pylist(), ancestor_keys, depth, max_edits
                )
                yield keys, batch["item"][chunk].to_numpy()[row_idx], indexed

    remainder_count = lines.selectExpr("sum(size(trail))").first()[0]
    return _group_candidates_by_pivot(
        lines, emit_postings, remainder_count, max_edits
    ).join(lines, "item")


def _group_candidates_by_pivot(
    rows: DataFrame,
    emit_postings: Callable[[Iterable[pa.RecordBatch]], Iterator[Postings]],
    string_count: int,
    max_edits: int,
) -> DataFrame:
    shared_postings = find_shared_postings(
        rows,
        emit_postings,
        string_count * compute_segment_keys(PackedStrings([]), max_edits)[0].shape[1],
    )
    return group_by_pivot(
        shared_postings.selectExpr("key", "item", "role > 0 AS indexed")
    )


def _with_line_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each member's ``line`` column, extracting only the requested lines from the texts."""
    requests = aggregate(members, _DOCUMENT_KEY, "collect_set(line_no) AS wanted")
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted",
            lambda line_no: F.struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        ),
    )
    candidate_texts, _ = split_by_bloom_filter(texts, members)
    return members.join(
        candidate_texts.join(requests, _DOCUMENT_KEY).select(
            *_DOCUMENT_KEY, F.inline(selected_lines)
        ),
        _LINE_POSITION_KEY,
    )


def _find_near_duplicate_lines(
    members: DataFrame, max_edits: int, depth: int = 0
) -> DataFrame:
    """Return the positions of members within ``max_edits`` of an earlier member. Positions may repeat.

    One match is enough to remove a line, so each block is searched independently and the remaining lines are
    reassigned to blocks as long as each pass halves their count. Only the lines left after that are compared
    with their whole group, including removed lines. If too many remain, for example because they share a
    template, the group is repartitioned instead.
    """
    blocks = assign_blocks(members, ["pivot"], BLOCK_ROWS)
    duplicates = materialize(_search_tiles(blocks, max_edits))
    split_members = remaining = blocks.filter("split")
    if not (prev_count := split_members.count()):
        return duplicates
    while True:
        remaining = assign_blocks(
            remaining.join(duplicates, _LINE_POSITION_KEY, "left_anti"),
            ["pivot"],
            BLOCK_ROWS,
        ).filter("split")
        if not 0 < (remaining_count := remaining.count()) <= prev_count // 2:
            break
        duplicates = duplicates.union(materialize(_search_tiles(remaining, max_edits)))
        prev_count = remaining_count
    flagged = split_members.join(
        duplicates.distinct().withColumn("removed", F.lit(True)),
        _LINE_POSITION_KEY,
        "left",
    )
    is_large_expr = f"count_if(removed IS NULL) > {LARGE_GROUP_BLOCKS * BLOCK_ROWS} * avg(size(keys)) AS crowded"
    large_groups = materialize(
        aggregate(flagged, ["pivot"], is_large_expr).filter("crowded")
    )
    if not large_groups.isEmpty():
        subgroups = _by_remainders(
            flagged.join(large_groups, "pivot", "left_semi"), max_edits, depth + 1
        )
        duplicates = duplicates.union(
            _find_near_duplicate_lines(subgroups, max_edits, depth + 1)
        )
        flagged = flagged.join(large_groups, "pivot", "left_anti")
    return duplicates.union(
        _search_tiles(
            assign_tiles(flagged, ["pivot"], BLOCK_ROWS, "removed IS NOT NULL"),
            max_edits,
        )
    )


def _search_tiles(tiles: DataFrame, max_edits: int) -> DataFrame:
    def compare_batch(
        rows: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        strings = PackedStrings(rows["line"].to_pylist())
        is_duplicate = np.zeros(len(rows), bool)
        for earlier, later in _iter_candidate_pairs(rows, bounds):
            earlier = earlier[~is_duplicate[later]]
            later = later[~is_duplicate[later]]
            is_duplicate[
                later[is_within_edit_distance(strings, earlier, later, max_edits)]
            ] = True
        yield rows.select(_LINE_POSITION_KEY).filter(is_duplicate)

    return map_tiles(
        tiles,
        ["pivot"],
        _LINE_POSITION_KEY,
        compare_batch,
        "id bigint, text_hash bigint, line_no int",
    )


def _iter_candidate_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index and probe each tile's segments, yielding batches of (earlier, later) row index pairs."""
    tile_salt = arrays.mix64(arrays.explode_indices(np.diff(bounds))[0].view(np.uint64))
    sides = get_tile_sides(rows)

    def explode_salted_keys(column: str) -> tuple[np.ndarray, np.ndarray]:
        row_idx = arrays.explode_indices(rows[column].value_lengths().to_numpy())[0]
        return (
            rows[column].flatten().to_numpy().view(np.uint64) ^ tile_salt[row_idx],
            row_idx,
        )

    (segments, segment_rows), (probes, probe_rows) = explode_salted_keys(
        "indexed_keys"
    ), explode_salted_keys("keys")
    sort_order = np.argsort(segments)
    starts, ends = (
        np.searchsorted(segments[sort_order], probes, side)
        for side in ("left", "right")
    )
    for chunk in arrays.slice_by_weight(ends - starts, _PAIR_BATCH_SIZE):
        probe_idx, match_offset = arrays.explode_indices(ends[chunk] - starts[chunk])
        left = probe_rows[chunk][probe_idx]
        right = segment_rows[sort_order[starts[chunk][probe_idx] + match_offset]]
        pairs = np.minimum(left, right) * len(rows) + np.maximum(left, right)
        yield np.divmod(
            arrays.sorted_distinct(pairs[sides[left] != sides[right]]), len(rows)
        )
