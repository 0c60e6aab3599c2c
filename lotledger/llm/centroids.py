"""Subtree sums for a tree of any depth and shape, using centroid decomposition.

A component's centroid is the deepest node whose subtree contains over half of the component. Removing it leaves
subcomponents ("pieces") of at most half the size. The totals of the centroid and the pieces below it are added to
every node on the path from the centroid to the component's root, and the pieces are split recursively. Exactly one
centroid separates a node from a given descendant, and the descendant's value is added to the node at that split.

Components are split with joins until they fit in a single task, where the same recursion continues in NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.execution import materialize
from lotledger.operators.keyed import aggregate
from lotledger.operators.layout import union_all

# Components with at most this many nodes are decomposed within a single task.
TASK_NODES = 2**14


def compute_subtree_sums(
    nodes: DataFrame, steps: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Sum the integer columns ``values`` over the subtree of each ``node``, including the node itself.

    ``steps`` lists paths that start at the root and cover the tree, as rows of (path, depth, node, parent).
    ``nodes`` has one row per node, with the smallest ``path`` through it, its depth and its values.
    Both inputs are scanned several times. Node ids are binary, and the root's parent is null.
    """
    # Each path owns a suffix of its nodes, and ``below`` counts the owned nodes at or below a step, within the step's
    # component. Summing it over all paths through a node gives the node's subtree size in that component.
    owned_ranges = materialize(
        aggregate(nodes, ["path"], "min(depth) AS first", "max(depth) AS last")
    )
    joined = steps.join(
        nodes.select("path", "depth", *values), ["path", "depth"], "left"
    ).join(owned_ranges, "path", "left")
    num_nodes = nodes.count()
    steps = joined.selectExpr(
        *steps.columns,
        *values,
        "nvl(depth >= first, false) AS own",
        "nvl(last - greatest(first, depth) + 1, 0) AS below",
        "X'' AS component",
        f"{num_nodes}L AS size",
    )
    steps = materialize(steps)
    partial_sums = []
    local_steps = []
    while True:
        centroid_paths = materialize(_find_centroid_paths(steps))
        steps = materialize(_split(steps, centroid_paths))
        sum_exprs = [f"sum({name}) AS {name}" for name in values]
        pieces = materialize(
            aggregate(
                steps.filter("own"),
                ["component", "piece"],
                "count(*) AS size",
                *sum_exprs,
            )
        )
        totals = aggregate(
            pieces.filter("piece IS DISTINCT FROM component"), ["component"], *sum_exprs
        )
        partial_sums.append(
            centroid_paths.join(totals, "component").select("node", *values)
        )

        remaining = steps.filter("piece IS NOT NULL")
        large_pieces = pieces.filter(f"size > {TASK_NODES}").select("piece", "size")
        if large_pieces.isEmpty():
            local_steps.append(remaining)
            break
        large_pieces = materialize(large_pieces)
        local_steps.append(remaining.join(large_pieces, "piece", "left_anti"))
        steps = (
            remaining.join(large_pieces, "piece")
            .drop("component")
            .withColumnRenamed("piece", "component")
        )

    partial_sums.append(
        _compute_local_sums(union_all(local_steps).filter("own"), values, num_nodes)
    )
    return aggregate(union_all(partial_sums), ["node"], *sum_exprs)


def _find_centroid_paths(steps: DataFrame) -> DataFrame:
    """Return each component's root-to-centroid path: the nodes whose subtree contains over half of the component."""
    subtree_sizes = aggregate(
        steps.filter("below > 0"),
        ["component", "size", "node", "depth"],
        "sum(below) AS subtree",
    )
    return subtree_sizes.filter("2 * subtree > size").select(
        "component", "node", "depth"
    )


def _split(steps: DataFrame, spines: DataFrame) -> DataFrame:
    """Split each component at its centroid, given the root-to-centroid paths in ``spines``.

    Adds a ``piece`` column: null for the centroid, the centroid's child for steps in that child's subtree,
    and the current component otherwise.
    """
    centroids = aggregate(
        spines, ["component"], "max_by(node, depth) AS centroid", "max(depth) AS cut"
    )
    path_cuts = aggregate(
        steps.join(materialize(centroids), "component").filter(
            "centroid IN (node, parent)"
        ),
        ["component", "path", "cut"],
        "max(below) AS cut_off",
        "max(node) FILTER (WHERE depth > cut) AS child",
    )
    updates = {
        "piece": F.expr(
            "CASE WHEN depth > cut THEN child WHEN depth = cut THEN NULL ELSE component END"
        ),
        "below": F.expr("IF(depth < cut, below - cut_off, below)"),
    }
    split_steps = steps.join(
        materialize(path_cuts), ["component", "path"], "left"
    ).withColumns(updates)
    return split_steps.drop("size", "cut", "cut_off", "child")


def _compute_local_sums(
    nodes: DataFrame, values: Sequence[str], num_nodes: int
) -> DataFrame:
    """Compute subtree sums within each piece. Whole pieces are hashed into buckets of about a thousand nodes."""

    def roll_up(group: pa.Table) -> pa.Table:
        parents = pc.index_in(group["parent"], group["node"]).fill_null(-1).to_numpy()
        sums = forest_sums(
            parents, np.column_stack([group[name].to_numpy() for name in values])
        )
        return pa.table({"node": group["node"]} | dict(zip(values, sums.T.copy())))

    bucketed = nodes.selectExpr(
        f"pmod(xxhash64(piece), {num_nodes // 1024 + 1}) AS lot",
        "node",
        "parent",
        *values,
    )
    result_ddl = ", ".join(["node binary", *[f"{name} bigint" for name in values]])
    return bucketed.groupBy("lot").applyInArrow(roll_up, result_ddl)


def forest_sums(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the subtree sums of a forest whose roots have parent -1. Each iteration splits all components at once."""
    sums = np.zeros_like(values)
    node_idx = np.arange(len(parents))
    sizes, roots = _compute_sizes_and_roots(parents)
    while len(node_idx):
        on_centroid_path = 2 * sizes > sizes[roots]
        is_centroid = on_centroid_path.copy()
        is_centroid[parents[on_centroid_path & (parents >= 0)]] = False
        is_detached = is_centroid | ((parents >= 0) & is_centroid[parents])
        parents = np.where(is_detached, -1, parents)
        sizes, piece_roots = _compute_sizes_and_roots(parents)

        totals = np.zeros_like(values)
        in_centroid_subtree = is_detached[piece_roots]
        np.add.at(totals, roots[in_centroid_subtree], values[in_centroid_subtree])
        sums[node_idx[on_centroid_path]] += totals[roots[on_centroid_path]]

        remaining = ~is_centroid
        new_idx = np.append(np.cumsum(remaining) - 1, -1)
        node_idx = node_idx[remaining]
        values = values[remaining]
        sizes = sizes[remaining]
        parents = new_idx[parents[remaining]]
        roots = new_idx[piece_roots[remaining]]
    return sums


def _compute_sizes_and_roots(parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's subtree size and component root by pointer jumping."""
    sizes = np.ones(len(parents), np.int64)
    ancestors = parents.copy()
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while len(active := np.flatnonzero(ancestors >= 0)):
        np.add.at(sizes, ancestors[active], sizes[active])
        ancestors[active], roots = ancestors[ancestors[active]], roots[roots]
    return sizes, roots
