"""Build a trie of shared conversation prefixes and measure how much text deduplicating them would save."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotledger.llm.centroids import compute_subtree_sums
from lotledger.llm.execution import materialize
from lotledger.llm.turns import COLUMNS, order_turns, read_turns, with_content
from lotledger.operators.keyed import aggregate
from lotledger.operators.layout import union_all
from lotledger.operators.ordered import with_running_aggregates

# Two independent hashes of a turn and its depth. Their sums identify a sequence of turns.
_HASH_TERMS = {
    f"sum_{seed}": f"CAST(xxhash64({seed}, depth, digest) AS decimal(19))"
    for seed in (1, 2)
}


class Trie(NamedTuple):
    """Three lazy views of one trie. Each identifies a ``node`` by a 128-bit digest of the turns in its prefix.

    ``nodes`` has node, parent, depth, ``conv_id`` and ``parent_conv_id`` (the minimum conversation ids of the node and
    its parent), ``n_convs``, ``n_children``, and two inclusive subtree sums: ``n_leaves`` and ``saved_tokens``.
    Each node contributes (``n_convs`` - 1) times its last turn's text length, in code points, to ``saved_tokens``.
    ``endings`` maps each conv_id to its terminal node.
    ``turns`` maps each node to the ``role`` and ``text`` of its last turn, both null for the root.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame


def build_prefix_trie(
    conversations: DataFrame,
    ids: DataFrame | None = None,
    *,
    columns: Sequence[str] = COLUMNS,
) -> Trie:
    """Build a trie with one node per distinct turn prefix. A node's members are the conversations with that prefix.

    The root, at depth 0, contains all conversations, including any with no turns that are listed in the
    single-column DataFrame ``ids``. If there are no conversations, there is no root.

    Turns are equal if their role and full text match; a null role or text is treated as empty. Turns are sorted by
    turn number (nulls first), then by role and text, and duplicate rows count as separate turns. Rows with a null
    conversation id are dropped. Other columns are ignored. A conversation may have up to 2 ** 31 - 1 turns.
    """
    turns = read_turns(conversations, columns)
    prefixes = _steps(turns, ids)
    node_keys = ["node", "parent", "depth", "digest", "characters"]
    node_stats = materialize(
        aggregate(prefixes, node_keys, "min(conv_id) AS conv_id", "count(*) AS n_convs")
    )
    child_counts = aggregate(
        node_stats, ["parent"], "count(*) AS n_children"
    ).withColumnRenamed("parent", "node")
    nodes = materialize(
        node_stats.join(child_counts, "node", "left").fillna(0, ["n_children"])
    )

    node_value_exprs = [
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * characters AS saved_tokens",
    ]
    subtree_sums = compute_subtree_sums(
        nodes.selectExpr("conv_id AS path", "depth", *node_value_exprs),
        prefixes.selectExpr("conv_id AS path", "depth", "node", "parent"),
        ["n_leaves", "saved_tokens"],
    )
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    enriched_nodes = nodes.join(parents, "parent", "left").join(subtree_sums, "node")
    metric_columns = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return Trie(
        enriched_nodes.selectExpr(
            "node",
            "parent",
            "conv_id",
            "bigint(depth) AS depth",
            "parent_conv_id",
            *metric_columns,
        ),
        prefixes.filter("ends").select("conv_id", "node"),
        with_content(node_stats, turns).select("node", "role", "text"),
    )


def _steps(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation and depth, with the node at that depth and its parent.

    A hash chain would have to be computed sequentially. Summing hashes of each turn and its depth is
    associative, so a long conversation can be distributed across many tasks.
    """
    ordered_turns = order_turns(turns, "length(text) AS characters").selectExpr(
        "conv_id",
        "int(position) AS depth",
        "position = n_turns AS ends",
        "digest",
        "characters",
    )
    prefix_sums = with_running_aggregates(
        ordered_turns, ["conv_id"], ["depth"], sums=_HASH_TERMS
    )
    node_sql = _node_id_sql([f"{name} + {term}" for name, term in _HASH_TERMS.items()])
    parent_sql = _node_id_sql(list(_HASH_TERMS))
    prefixes = materialize(
        prefix_sums.selectExpr(
            *ordered_turns.columns, f"{node_sql} AS node", f"{parent_sql} AS parent"
        )
    )

    root_inputs = [prefixes.filter("depth = 1").selectExpr("conv_id", "false AS ends")]
    if ids is not None:
        root_inputs.append(
            ids.toDF("conv_id")
            .dropna()
            .selectExpr("bigint(conv_id) AS conv_id", "true AS ends")
        )
    root_members = materialize(
        aggregate(union_all(root_inputs), ["conv_id"], "every(ends) AS ends")
    )
    return union_all(
        [
            prefixes,
            root_members.selectExpr(
                "*",
                "0 AS depth",
                "0 AS characters",
                f"{_node_id_sql(['0', '0'])} AS node",
            ),
        ]
    )


def _node_id_sql(sums: Sequence[str]) -> str:
    return (
        f"unhex(md5(concat_ws(',', {', '.join(f'string({value})' for value in sums)})))"
    )
