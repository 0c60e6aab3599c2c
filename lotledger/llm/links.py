"""Compute each item's connected component and link count from the links found within tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.llm.blocking import assign_blocks, assign_tiles
from lotledger.llm.execution import materialize
from lotledger.operators.components import connected_components
from lotledger.operators.keyed import aggregate

SUMMARY_DDL = "item bigint, id bigint, connected_to bigint, n_links bigint"


def summarize_links(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce links between rows of ``members`` (item, id, copies) to one row per linked member.

    Each row holds the member's link count, weighted by copies, and the id of the first row in its component,
    so the task emits a star graph for a group of near-duplicates instead of all pairs.
    """
    ids = members["id"].to_numpy()
    copies = members["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    linked_rows = np.flatnonzero(link_counts)
    roots = _find_component_roots(len(ids), left, right)[linked_rows]
    key_columns = {"item": members["item"].take(linked_rows), "id": ids[linked_rows]}
    return pa.record_batch(
        key_columns | {"connected_to": ids[roots], "n_links": link_counts[linked_rows]}
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def with_component_and_link_count(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to (item, id, copies) rows. Copies of the same item count as linked."""
    summaries = materialize(summaries)
    link_counts = items.join(
        aggregate(summaries, ["item"], "sum(n_links) AS partners"), "item", "left"
    )
    link_counts = link_counts.selectExpr(
        *items.columns, "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    return materialize(
        with_component_id(
            link_counts, connected_components(_summaries_to_edges(summaries))
        )
    )


def with_component_id(items: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` by joining on ``id`` to (node, component) rows, which omit each component's minimum id."""
    joined = items.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.selectExpr(*items.columns, "coalesce(component, id) AS component_id")


def find_group_components(
    members: DataFrame,
    group_keys: Sequence[str],
    block_rows: int,
    find_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (node, component) rows for all links within groups. ``find_links`` maps tiles to link summaries.

    Blocks are first searched independently. Each component's representative (its minimum id) is then reassigned
    to a block and searched again, as long as that halves the component count. Links within a group's largest
    component cannot change the result, so only the remaining members are compared with the whole group. The cost
    is linear in the number of near-duplicates.
    """

    def merge_components(components: DataFrame, tiles: DataFrame) -> DataFrame:
        return connected_components(
            _summaries_to_edges(materialize(find_links(tiles))).union(components)
        )

    blocks = assign_blocks(members, group_keys, block_rows)
    components = connected_components(
        _summaries_to_edges(materialize(find_links(blocks)))
    )
    split_members = blocks.filter("split")
    if not (previous_count := split_members.count()):
        return components
    while True:
        labelled = with_component_id(split_members, components)
        component_stats = materialize(
            aggregate(
                labelled,
                [*group_keys, "component_id"],
                "min(id) AS id",
                "count(*) AS size",
            )
        )
        component_count, group_count = component_stats.selectExpr(
            "count(*)", f"count(DISTINCT {', '.join(group_keys)})"
        ).first()
        if not group_count < component_count <= previous_count // 2:
            break
        representatives = assign_blocks(
            split_members.join(component_stats, [*group_keys, "id"], "left_semi"),
            group_keys,
            block_rows,
        )
        components, previous_count = (
            merge_components(components, representatives),
            component_count,
        )
    largest = materialize(
        aggregate(
            component_stats,
            group_keys,
            "max(struct(size, component_id)).component_id AS largest",
        )
    )
    tiles = assign_tiles(
        labelled.join(largest, list(group_keys)),
        group_keys,
        block_rows,
        "component_id = largest",
    )
    return components if tiles.isEmpty() else merge_components(components, tiles)


def _summaries_to_edges(summaries: DataFrame) -> DataFrame:
    return summaries.selectExpr("id AS a", "connected_to AS b")
