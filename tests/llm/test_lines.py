"""Tests for line deduplication, checked against a reference Levenshtein implementation."""

import random

import numpy as np
import pytest

from lotledger.llm import lines
from lotledger.llm.edit_distance import (
    PackedStrings,
    compute_remainder_keys,
    compute_segment_keys,
    is_within_edit_distance,
)
from lotledger.llm.lines import dedup_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    levenshtein,
    add_typos,
    collect_sorted,
    texts,
)
from tests.scans import filter_operators, get_executed_operators


@pytest.mark.parametrize("edits", [0, 1, 3, 6])
def test_segment_filter_and_banded_distance_match_full_levenshtein(edits):
    rng, strings = random.Random(edits), []
    for _ in range(1500):
        alphabet = rng.choice(["ab", "a\0é😀", "abcdefgh"])
        base = "".join(rng.choices(alphabet, k=rng.choice([0, 3, 15, 20, 70])))
        strings += [
            add_typos(rng, base, rng.randrange(edits + 3), alphabet) for _ in range(2)
        ]
    left = np.arange(0, len(strings), 2)
    is_match = [levenshtein(strings[i], strings[i + 1]) <= edits for i in left]
    assert (
        is_within_edit_distance(PackedStrings(strings), left, left + 1, edits).tolist()
        == is_match
    )

    for i in left[is_match]:
        pair = sorted(strings[i : i + 2], key=len)
        if len(pair[0]) > 2 * edits:
            keys, indexed = compute_segment_keys(PackedStrings(pair), edits)
            assert set(keys[0, indexed]) & set(keys[1])


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_strings_share_a_remainder_key_at_every_depth(edits):
    rng = random.Random(edits)
    for _ in range(60):
        base = "".join(rng.choices("abcdefgh", k=rng.choice([3 * edits + 1, 20, 70])))
        pair = sorted([base, add_typos(rng, base, edits, "abcdefgh")], key=len)
        prior_keys = set()
        for depth in range(5):
            keys, string_idx, indexed = compute_remainder_keys(
                pair, [prior_keys, prior_keys], depth, edits
            )
            shared_keys = set(keys[indexed & (string_idx == 0)].tolist()) & set(
                keys[string_idx == 1].tolist()
            )
            assert shared_keys
            prior_keys |= shared_keys


def generate_from_template(rng, count, template, fill_length):
    return [
        template.format(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=fill_length))
        )
        for _ in range(count)
    ]


def test_tile_rows_scale_linearly_for_unrelated_templated_lines(spark, tile_rows):
    totals = []
    for count in (2000, 8000):
        reviews = generate_from_template(
            random.Random(0), count, "Posted by a verified buyer: {}", 52
        )
        assert (
            dedup_lines(texts(spark, list(enumerate(reviews))))
            .filter("n_removed > 0")
            .isEmpty()
        )
        totals.append(sum(tile_rows) - sum(totals))
    assert totals[1] <= 5 * totals[0] <= 10 * 2000


def test_finds_all_near_duplicates_among_templated_lines(
    spark, tiny_tiles, monkeypatch
):
    depths, by_remainders = [], lines._by_remainders
    monkeypatch.setattr(
        lines,
        "_by_remainders",
        lambda *args: depths.append(args[2]) or by_remainders(*args),
    )
    rng = random.Random(1)
    reviews = generate_from_template(
        rng, 400, "Posted by a verified buyer of this item: {} (report)", 24
    )
    reviews += [
        add_typos(rng, rng.choice(reviews), rng.randrange(1, 6), "xyz")
        for _ in range(150)
    ]
    rng.shuffle(reviews)
    earlier, later = np.triu_indices(len(reviews), 1)
    expected_ids = set(
        later[
            is_within_edit_distance(PackedStrings(reviews), earlier, later, 3)
        ].tolist()
    )
    changed_df = dedup_lines(texts(spark, list(enumerate(reviews)))).filter(
        "n_removed > 0"
    )
    assert (
        {row.doc_id for row in changed_df.collect()} == expected_ids
        and len(expected_ids) > 100
        and max(depths) >= 2
    )


def test_removes_line_iff_an_earlier_line_is_similar(spark, tiny_tiles):
    rng = random.Random(0)
    bases = ["".join(rng.choices("abcé ", k=rng.randrange(8, 30))) for _ in range(40)]

    def generate_line():
        return add_typos(
            rng, rng.choice([bases[0], rng.choice(bases)]), rng.randrange(6), "xyz😀"
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(4))) for doc_id in range(90)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        retained, removed, n_near_removed = [], [], 0
        for line_no, line in enumerate(text.split("\n")):
            candidates = [
                prev
                for prev in seen
                if min(len(prev), len(line)) >= 12 and abs(len(prev) - len(line)) <= 2
            ]
            if line in seen or any(levenshtein(prev, line) <= 2 for prev in candidates):
                removed.append(line_no)
                n_near_removed += line not in seen
            else:
                retained.append(line)
            seen.add(line)
        expected.append(
            (doc_id, "\n".join(retained), removed, len(removed), n_near_removed)
        )

    result_df = dedup_lines(texts(spark, rows[::-1]), max_edits=2, min_chars=12).drop(
        *CONFLICTING_COLUMNS
    )
    assert sum(row[4] for row in expected) > 50
    assert collect_sorted(result_df) == sorted(expected, key=repr)


def test_handles_edge_case_rows(spark):
    long_line = "".join(random.Random(0).choices("abcdefgh ", k=500_000))
    many_lines = "\n".join(map(str, range(20_000)))
    cases = [
        (None, "kept\nkept", "kept\nkept"),
        (1, None, None),
        (2, "", ""),
        (3, "kept\n\n \nkept\n\n \nkepd", "kept\n\n \n\n \nkepd"),
        (4, "twice\nkept", "twice"),
        (4, "twice\nkept", "twice"),
        (4, "kept\nanother text of that id", "another text of that id"),
        (5, long_line, long_line),
        (6, f"{long_line[:400_000]}!?{long_line[400_001:]}\nend", "end"),
        (7, f"{many_lines}\n{many_lines}", many_lines),
    ]
    documents_df = texts(spark, [case[:2] for case in cases]).selectExpr(
        "*", "'x' AS removed_lines", "'x' AS n_removed"
    )
    result_df = dedup_lines(documents_df)
    assert (
        result_df.columns == [*documents_df.columns, "n_near_removed"]
        and dict(result_df.dtypes)["n_removed"] == "bigint"
    )
    assert collect_sorted(result_df, "doc_id", "text", "row") == sorted(
        ((i, text, "extra") for i, _, text in cases), key=repr
    )


def test_large_near_duplicate_cluster_has_bounded_tile_replication(
    spark, tiny_tiles, tile_rows
):
    notices = [
        (doc_id, f"{chr(0x4E00 + doc_id)} readers found this page helpful today")
        for doc_id in range(600)
    ]
    # The first borderline line matches exactly one line, which is itself removed; the second matches none.
    borderline = [(600, notices[7][1] + "!!!"), (601, notices[8][1] + "????")]
    result_df = dedup_lines(texts(spark, notices + borderline))
    assert collect_sorted(result_df.filter("n_removed = 0"), "doc_id") == [(0,), (601,)]
    assert sum(tile_rows) < 8 * len(notices)


def test_shuffles_only_documents_with_removed_lines(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    deduped_df = dedup_lines(
        texts(spark, [(doc_id, f"line {doc_id % 290}") for doc_id in range(300)])
    )
    (exchange,) = filter_operators(
        get_executed_operators(deduped_df), "Exchange", "row"
    )
    assert exchange.longMetric("shuffleRecordsWritten").value() == 10
    assert collect_sorted(deduped_df.filter("n_removed > 0"), "doc_id", "text") == [
        (doc_id, "") for doc_id in range(290, 300)
    ]
