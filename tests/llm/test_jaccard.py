"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from lotledger.llm.jaccard import drop_near_duplicates, find_jaccard_components
from tests.llm.corpus import brute_force_components, collect_sorted, texts, words
from tests.scans import filter_operators, get_executed_operators


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def expected(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]

    def is_similar(left, right):
        overlap = len(left[1] & right[1])
        return overlap > 0 and Fraction(
            overlap, len(left[1]) + len(right[1]) - overlap
        ) >= Fraction(str(threshold))

    components = brute_force_components(shingle_sets, is_similar)
    return sorted(
        (
            (doc_id, len(tokens), *links)
            for (doc_id, tokens), links in zip(shingle_sets, components)
        ),
        key=repr,
    )


def generate_near_duplicates(seed):
    """Generate clusters of chained edits, including one large cluster and boilerplate shared by many texts."""
    rng, documents = random.Random(seed), []
    boilerplate = words(rng, 30)
    for length, n_variants in [
        (120, 60),
        *[(rng.randrange(1, 200), 4) for _ in range(40)],
    ]:
        cluster = [
            words(rng, length, rng.choice([6, 5000])) + boilerplate * rng.randrange(2)
        ]
        for _ in range(n_variants):
            parent = rng.choice(cluster)
            pos = rng.randrange(len(parent) + 1)
            cluster.append(
                parent[:pos]
                + words(rng, rng.randrange(3))
                + parent[pos + rng.choice([0, 1, 9]) :]
            )
        documents += [" ".join(member) for member in cluster]
    rng.shuffle(documents)
    return list(enumerate(documents, -20))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.4)])
def test_every_link_is_found_and_counted_once(spark, tiny_tiles, width, threshold):
    rows = generate_near_duplicates(width)
    result_df = find_jaccard_components(
        texts(spark, rows), words=width, threshold=threshold, counter_bits=10
    )
    assert collect_sorted(result_df) == expected(rows, width, threshold)


def test_handles_edge_cases_and_threshold_boundary(spark):
    long_text = " ".join(words(random.Random(1), 200_000))
    tokens = [f"t{i}" for i in range(12)]
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \t\n",
                "One",
                "one ",
                "one two",
                "ONE\x0btwo",
                "É",
                "é",
                "a\xa0b",
                "a b",
            ]
        ),
        *[
            (20, long_text),
            (21, long_text + " more"),
            (22, "x" * 100_000),
            (23, "x" * 99_999 + "y"),
        ],
        *[
            (30, " ".join(tokens)),
            (31, " ".join(tokens[:11])),
            (32, " ".join(tokens[:10])),
        ],
        *[
            (30, " ".join(tokens)),
            (31, "another text of that id"),
            (None, " ".join(tokens)),
        ],
    ]
    actual = collect_sorted(
        find_jaccard_components(texts(spark, rows), words=3, threshold=0.9)
    )
    assert actual == expected(rows, 3, 0.9)
    assert {(31, 9, 30, 2), (32, 8, 32, 0)} <= set(actual)


def test_dedup_keeps_lowest_id_per_component_and_preserves_columns(spark):
    documents_df = texts(
        spark,
        [
            (3, "a b c d e f"),
            (2, "A b c d e f"),
            (4, None),
            (5, None),
            (None, "a b c d e f"),
        ],
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert collect_sorted(deduped_df, "doc_id") == [(2,), (4,), (5,), (None,)]


def test_dedup_drops_duplicate_rows_and_treats_texts_with_same_id_separately(spark):
    duplicated_rows = [
        (1, "a b c d e f"),
        (2, "a b c d e f"),
        (3, None),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(
        texts(spark, [*duplicated_rows, *duplicated_rows, (2, "a text of its own")])
    )
    expected_rows = [
        (1, "a b c d e f"),
        (2, "a text of its own"),
        (3, None),
        (None, "no id"),
        (None, "no id"),
    ]
    assert collect_sorted(deduped_df, "doc_id", "text") == expected_rows


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (1, 0.4)])
def test_components_are_the_same_when_links_are_not_counted(
    spark, tiny_tiles, width, threshold
):
    rows = generate_near_duplicates(width)
    result_df = find_jaccard_components(
        texts(spark, rows), words=width, threshold=threshold, count_links=False
    )
    assert collect_sorted(result_df) == sorted(
        (row[:3] for row in expected(rows, width, threshold)), key=repr
    )


def test_large_near_duplicate_cluster_has_bounded_tile_replication(
    spark, tiny_tiles, tile_rows
):
    base = words(random.Random(0), 100)
    near_duplicates = [
        (doc_id, " ".join([*base, f"own{doc_id}"])) for doc_id in range(600)
    ]
    # The first borderline document matches exactly one near duplicate; the second matches none.
    borderline = [
        (600 + i, " ".join([*base, "own7", *[f"x{i}.{n}" for n in range(24 + i)]]))
        for i in (0, 1)
    ]
    assert collect_sorted(
        drop_near_duplicates(texts(spark, near_duplicates + borderline)), "doc_id"
    ) == [(0,), (601,)]
    assert sum(tile_rows) < 8 * len(near_duplicates)


def test_dedup_shuffles_only_affected_documents(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    ids_df = spark.range(300).union(spark.range(5, 7))
    deduped_df = drop_near_duplicates(
        ids_df.selectExpr("id AS doc_id", "'text number ' || id % 290 AS text")
    )
    exchanges = filter_operators(
        get_executed_operators(deduped_df), "Exchange", "text_hash"
    )
    assert (
        0
        < max(node.longMetric("shuffleRecordsWritten").value() for node in exchanges)
        <= 10 + 2 * 2
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(290))
