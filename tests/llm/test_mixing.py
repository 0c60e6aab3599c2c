"""Tests for Sainte-Lague apportionment, checked against seat-by-seat allocation, and the source mixing built on it."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from lotledger.llm import mixing
from lotledger.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    allocate_sainte_lague,
    sample_documents,
)
from tests.helpers import make_df
from tests.llm.corpus import collect_sorted, with_conflicting_columns
from tests.scans import filter_operators, get_executed_operators

DDL = "doc_id bigint, text string, source string"


def test_allocates_seats_by_highest_quotient():
    rng = random.Random(0)
    for _ in range(60):
        votes = [
            Fraction(rng.choice([0, 1, 3, 3, 9, 50]))
            for _ in range(rng.randrange(1, 6))
        ]
        caps, allocated = [rng.randrange(40) for _ in votes], [0] * len(votes)
        for seats in range(60):
            assert allocate_sainte_lague(votes, seats, caps) == allocated
            if eligible := [
                party
                for party, vote in enumerate(votes)
                if vote and allocated[party] < caps[party]
            ]:
                allocated[
                    max(
                        eligible,
                        key=lambda party: votes[party] / (2 * allocated[party] + 1),
                    )
                ] += 1


def test_excess_over_caps_is_redistributed():
    assert compute_capped_targets([5, 2, 1, 0], [10, 40, 900, 900], Fraction(80)) == [
        10,
        40,
        30,
        0,
    ]
    assert compute_capped_targets([1, 1], [0, 5], Fraction(80)) == [0, 5]


def test_shard_quotas_are_filled_with_whole_blocks(spark, tiny_blocks):
    rng = random.Random(0)
    sources = ["B"] * 6 + ["a"] * 200 + ["é"] * 60 + [None] * 100
    rows = [
        (doc_id, "word\t" * rng.randrange(60), source)
        for doc_id, source in enumerate(sources)
    ]
    mixed_rows = (
        mix_sources(make_df(spark, DDL, rows), [5, 2, 1], shards=4, block_words=16)
        .orderBy("doc_id")
        .collect()
    )

    sizes = Counter()
    sampled_words = Counter()
    block_sizes = Counter()
    for row in mixed_rows:
        sizes[row.source] += rows[row.doc_id][1].count("word")
        sampled_words[row.source] += row.taken
        assert row.taken == sum(piece.words for piece in row.pieces) <= 3 * row.size
        assert row.first_shard == (row.pieces[0].shard if row.pieces else None)
        for piece in row.pieces:
            assert 0 <= piece.first_word < piece.first_word + piece.words <= row.size
            block_sizes[row.source, piece.shard, piece.block] += piece.words
    remaining = sizes.total() - 3 * sizes["B"]
    targets = {
        "B": 3 * sizes["B"],
        "a": remaining * 2 / 8,
        "é": remaining / 8,
        None: remaining * 5 / 8,
    }
    assert {(row.source, row.source_size, row.target) for row in mixed_rows} == {
        (s, sizes[s], targets[s]) for s in sizes
    }
    assert all(
        abs(sampled_words[source] - target) <= 16 for source, target in targets.items()
    )
    assert sum(words != 16 for words in block_sizes.values()) <= 1
    quotas = Counter(key[:2] for key in block_sizes)
    assert all(
        abs(quotas[source, shard] - targets[source] / 64) < 2
        for source in targets
        for shard in range(4)
    )

    reversed_mix_df = mix_sources(
        make_df(spark, DDL, rows[::-1]), [5, 2, 1], shards=4, block_words=16
    )
    assert reversed_mix_df.orderBy("doc_id").collect() == mixed_rows


def test_small_source_reaches_target_regardless_of_corpus_size(spark):
    for large_size in (10**6, 10**10, 10**14):
        sizes_df = make_df(
            spark, "source string, size bigint", [("large", large_size), ("small", 300)]
        )
        large, small = mixing._plan_sources(
            sizes_df, [1], 1.0, 3, 40, None, 0
        ).collect()
        assert (small.target, small.blocks * small.block_words) == (900, 900)
        assert (
            abs(large.blocks * large.block_words - large.target) <= 3
            and large.blocks * large.stride < 2**62
        )


@pytest.mark.parametrize(("seed", "share"), [(0, 1.0), (7, 0.3), (2**40, 2.2)])
def test_sampling_follows_plan_without_shuffling_text(spark, set_conf, seed, share):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(seed)
    weights = {"a": 1, "b": 9, "c": 2, None: 3}
    sources = ["a"] * 200 + ["b"] * 5 + ["c"] * 40 + [None] * 80 + ["unwanted"] * 20
    rows = [
        (i % 300, "word " * rng.randrange(9), source)
        for i, source in enumerate(sources)
    ]
    documents_df = make_df(spark, DDL, rows + rows[::7]).selectExpr(
        "*", "1 AS seed", "2 AS last_pass", "3 AS of_source"
    )
    mixed_df = mix_sources(documents_df, weights, share=share, seed=seed)

    groups = {}
    for row in mixed_df.filter("size > 0").drop("pieces").collect():
        groups.setdefault((row.doc_id, row.source), []).append(row)
    epochs = {
        key: Fraction(sum(row.taken for row in group), sum(row.size for row in group))
        for key, group in groups.items()
    }
    expected = Counter(
        {
            key: len(group) * int(epochs[key] + Fraction(1, 2))
            for key, group in groups.items()
        }
    )
    sampled_df = sample_documents(documents_df, mixed_df)
    assert Counter((row.doc_id, row.source) for row in sampled_df.collect()) == expected
    assert sampled_df.columns == documents_df.columns and not filter_operators(
        get_executed_operators(sampled_df), "Exchange", "row"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "empty"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "x\xa0y", "a"),
    ]
    rows += [(4, "word " * 300_000, "long"), (5, "not wanted", "other")]
    documents_df = with_conflicting_columns(make_df(spark, DDL, rows))
    mixed_df = mix_sources(documents_df, {"a": 1, "empty": 1, "long": 1}, block_words=8)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 6),
        (3, 2, 6),
        (4, 300_000, 299_992),
        (5, 2, 0),
        (None, 1, 3),
    ]
    assert collect_sorted(mixed_df, "doc_id", "size", "taken") == expected
    sampled_df = sample_documents(documents_df, mixed_df)
    assert sampled_df.columns == documents_df.columns
    assert collect_sorted(sampled_df, "doc_id") == [(3,)] * 6 + [(4,)]
