"""Tests for the prefix trie, checked against a tuple-based reference implementation. All chat turns are synthetic."""

import random

import numpy as np
import pytest

from lotledger.llm import centroids, queries
from lotledger.llm.prefix_trie import build_prefix_trie
from tests.helpers import make_df
from tests.llm.corpus import collect_sorted, with_conflicting_columns
from tests.llm.dialogues import (
    TURNS_DDL,
    group_by_conversation,
    reference_trie_report,
    sha256,
)


@pytest.mark.parametrize("reach", [1, 3, 30, 1000])
def test_forest_sums_match_bottom_up_traversal(reach):
    rng = np.random.default_rng(reach)
    parents = np.maximum(np.arange(1000) - rng.integers(1, reach + 1, 1000), -1)
    values = rng.integers(-(2**40), 2**40, (1000, 2))
    expected_sums = values.copy()
    for node in np.flatnonzero(parents >= 0)[::-1]:
        expected_sums[parents[node]] += expected_sums[node]
    order = rng.permutation(1000)
    new_ids = np.append(np.argsort(order), -1)
    assert np.array_equal(
        centroids.forest_sums(new_ids[parents[order]], values[order]),
        expected_sums[order],
    )


def expected(rows, empty_conv_ids=()):
    turns = {
        conv_id: [row[1:] for row in conv_rows]
        for conv_id, conv_rows in group_by_conversation(rows).items()
    }
    return reference_trie_report(dict.fromkeys(empty_conv_ids, ()) | turns)


def test_deep_and_wide_subtrees_are_bisected_by_joins(spark, monkeypatch, tiny_blocks):
    monkeypatch.setattr(centroids, "TASK_NODES", 25)
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    rng = random.Random(0)
    conversations = [
        ["deep"] * length + ["fork"] * rng.randrange(3)
        for length in (40, 300, 7, 150, 151, 300, 299)
    ]
    conversations += [
        ["hot"] + rng.choices(["yes", "no!", "😀"], k=rng.randrange(5))
        for _ in range(150)
    ]
    rng.shuffle(conversations)
    rows = [
        (conv_id, n, "user", text)
        for conv_id, texts in enumerate(conversations)
        for n, text in enumerate(texts)
    ]
    assert collect_sorted(
        queries.build_trie_report(make_df(spark, TURNS_DDL, rows))
    ) == expected(rows)
    # With about 400 nodes, 300 of them in one chain, four bisections bring every subtree below 25 nodes.
    assert 3 <= len(split_calls) <= 4


def test_handles_edge_case_rows(spark):
    long_text = "é😀" * 200_000
    rows = [
        (1, None, None, None),
        (2, 5, "", ""),
        (2, None, "", None),
        (None, 0, "user", "no id"),
    ]
    rows += [(3, 0, "user", "twice")] * 2 + [
        (4, 0, "user", "twice"),
        (4, 0, "assistant", "tied"),
    ]
    rows += [(5, 0, "ab", "c"), (6, 0, "a", "bc")]
    rows += [
        (7, 0, "user", long_text),
        (8, 0, "user", long_text),
        (9, 0, "user", long_text + "!"),
    ]
    rows += [
        (conv_id, 9, "user", "same")
        for conv_id in (-(2**63), -20_000, -1, 10, 100, 20_000, 2**63 - 1)
    ]
    rows += [
        (11, 0, "user", "x"),
        (11, 1, "user", "y"),
        (12, 0, "user", "y"),
        (12, 1, "user", "x"),
    ]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_DDL, rows)).selectExpr(
        "*", "0 AS digest", "0 AS node", "0 AS depth"
    )
    ids_df = make_df(spark, "id bigint", [(1,), (50,), (50,), (None,), (-7,)])
    assert collect_sorted(queries.build_trie_report(turns_df, ids_df)) == expected(
        rows, [50, -7]
    )


def test_nodes_reference_their_turns_and_parents(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (2, 0, "system", "Be brief."),
    ]
    columns = ["chat", "number", "speaker", "said"]
    trie = build_prefix_trie(
        make_df(spark, TURNS_DDL, rows).toDF(*columns), columns=columns
    )
    root, prompt, greeting = (
        trie.nodes.join(trie.turns, "node").orderBy("depth").collect()
    )
    assert [node.text for node in (root, prompt, greeting)] == [
        None,
        "Be brief.",
        "Hi.",
    ]
    assert (root.parent, prompt.parent, greeting.parent) == (
        None,
        root.node,
        prompt.node,
    )
    assert collect_sorted(trie.endings) == [(1, greeting.node), (2, prompt.node)]


def test_empty_input_has_root_only_if_conversation_ids_are_given(spark):
    empty_df = make_df(spark, TURNS_DDL, [])
    assert queries.build_trie_report(empty_df).collect() == []
    assert collect_sorted(queries.build_trie_report(empty_df, spark.range(2))) == [
        (0, 0, None, 2, 0, 1, 0, sha256("0,1"))
    ]
