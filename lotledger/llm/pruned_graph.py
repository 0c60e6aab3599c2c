"""Batched construction and search of the neighbour graph for one shard of unit vectors.

The graph follows Subramanya et al., "DiskANN" (NeurIPS 2019), and points are inserted in batches as in
Manohar et al., "ParlayANN" (PPoPP 2024). ``edges`` has one adjacency list per point, padded with NO_NODE.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lotledger.llm.arrays import explode_indices, find_run_offsets, sorted_distinct

NO_NODE = -1
# Number of search entry points. With only one, a search could get stuck in a dense cluster around it.
ENTRY_POINTS = 32
# Number of nearest unexpanded nodes to expand in each search step.
_STEP_NODES = 4
_BATCH_ROWS = 256
# Vector elements are gathered in chunks of about this size so they stay in the CPU cache until they are multiplied.
_CACHED_VALUES = 2**16
# Sentinel beam entry that decodes to NO_NODE. It sorts last and counts as expanded.
_EMPTY_SLOT = (2**31 - 1) << 32


def iter_batch_slices(count: int, width: int) -> Iterator[slice]:
    """Yield batch slices small enough that all neighbour vectors of a batch fit in a few megabytes."""
    batch_size = _get_batch_size(width)
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _get_batch_size(width: int) -> int:
    return max(1, _BATCH_ROWS * 64 // max(width, 64))


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build a graph with up to ``degree`` + 1 edges per point, inserting in input order, which should be random.

    A greedy search of the current graph finds each point's candidate neighbours, which are then pruned. The
    selected neighbours get reverse edges and are pruned again if they exceed capacity. Each point's last edge
    links to the next point, so all points stay reachable regardless of pruning.
    """
    num_points = len(points)
    edges = np.full((num_points, degree + degree // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        # Points in the same batch are not candidates for each other, so keep batches small relative to the graph.
        batch_size = min(
            -(-num_inserted // 4),
            _get_batch_size(points.shape[1]),
            num_points - num_inserted,
        )
        new_nodes = np.arange(num_inserted, num_inserted + batch_size)
        candidates = beam_search(
            points[:num_inserted], edges[:num_inserted], points[new_nodes], beam
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        num_inserted += batch_size
    overflow_nodes = np.flatnonzero((edges[:, degree:] != NO_NODE).any(axis=1))
    edges[overflow_nodes, :degree] = robust_prune(
        points, overflow_nodes, edges[overflow_nodes], degree, alpha
    )
    return np.column_stack(
        [edges[:, :degree], np.roll(np.arange(num_points, dtype=np.int32), -1)]
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the ``beam`` nearest nodes found per query, nearest first. The search stops once all are expanded."""
    num_queries = len(queries)
    num_entry_points = min(ENTRY_POINTS, beam, len(points))
    stride = len(points) + 1
    entry_points = np.full((num_queries, beam), NO_NODE, np.int32)
    entry_points[:, :num_entry_points] = np.arange(num_entry_points)
    beam_entries = np.sort(_encode_beam_entries(points, entry_points, queries), axis=1)
    # Each query has one flag per node, preceded by a flag for NO_NODE that is always marked as visited.
    visited = np.tile(np.arange(stride) <= num_entry_points, num_queries)
    query_offsets = (np.arange(num_queries) * stride + 1).astype(
        np.int32 if len(visited) < 2**31 else np.int64
    )

    while (unexpanded := (beam_entries & 1).astype(bool)).any():
        row, slot = np.nonzero(
            unexpanded & (unexpanded.cumsum(axis=1, dtype=np.int32) <= _STEP_NODES)
        )
        beam_entries[row, slot] ^= 1
        flat_indices = (
            edges.take(_decode_node_ids(beam_entries[row, slot]), axis=0)
            + query_offsets[row, None]
        ).ravel()
        if not len(flat_indices := flat_indices.compress(~visited.take(flat_indices))):
            continue
        visited[flat_indices := sorted_distinct(flat_indices)] = True
        candidate_counts = np.diff(
            flat_indices.searchsorted(query_offsets), append=len(flat_indices)
        )
        active_rows = np.flatnonzero(candidate_counts)
        candidates = np.full(
            (len(active_rows), candidate_counts.max()), NO_NODE, np.int32
        )
        candidates[
            np.arange(candidate_counts.max()) < candidate_counts[active_rows, None]
        ] = flat_indices - query_offsets.repeat(candidate_counts)
        beam_entries[active_rows] = np.sort(
            np.hstack(
                [
                    beam_entries[active_rows],
                    _encode_beam_entries(points, candidates, queries[active_rows]),
                ]
            ),
            axis=1,
        )[:, :beam]
    return _decode_node_ids(beam_entries)


def _encode_beam_entries(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Encode each query's nodes as integers that sort by distance, so a single sort merges them into the beam.

    The upper 32 bits hold the distance. The lower 32 hold the node id and, in the lowest bit, the unexpanded flag.
    """
    distances = np.empty(nodes.shape, np.float32)
    chunk_size = max(1, _CACHED_VALUES // (nodes.shape[1] * points.shape[1]))
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = (
            1 - (points.take(nodes[chunk], axis=0) @ queries[chunk, :, None])[..., 0]
        )
    distance_bits = np.maximum(distances, 0).view(np.int32).astype(np.int64)
    return np.where(nodes == NO_NODE, _EMPTY_SLOT, distance_bits << 32 | 2 * nodes + 3)


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries.astype(np.int32) >> 1) - 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of distinct candidates.

    Candidates are selected nearest first, skipping any that are closer to a selected neighbour than to the node.
    A second pass fills the remaining slots, skipping a candidate only if a selected one is ``alpha`` times closer.
    """
    neighbours = np.full((len(nodes), degree), NO_NODE, np.int32)
    for batch in iter_batch_slices(len(nodes), points.shape[1]):
        batch_candidates = candidates[batch]
        distances = _squared_distances(
            points.take(batch_candidates, axis=0), points[nodes[batch], None]
        )[..., 0]
        distances[batch_candidates == NO_NODE] = np.inf
        sort_order = np.argsort(distances, axis=1)
        batch_candidates, distances = (
            np.take_along_axis(values, sort_order, axis=1)
            for values in (batch_candidates, distances)
        )
        vectors = points.take(batch_candidates, axis=0)
        pairwise_distances = _squared_distances(vectors, vectors)

        is_selected = np.zeros(batch_candidates.shape, bool)
        distance_to_selected = np.full_like(distances, np.inf)
        num_selected = np.zeros(len(batch_candidates), np.int64)
        for factor in (1, alpha**2):
            for i in range(batch_candidates.shape[1]):
                rows = np.flatnonzero(
                    ~is_selected[:, i]
                    & (factor * distance_to_selected[:, i] > distances[:, i])
                    & (num_selected < degree)
                )
                if not len(rows):
                    continue
                neighbours[batch][rows, num_selected[rows]], is_selected[rows, i] = (
                    batch_candidates[rows, i],
                    True,
                )
                distance_to_selected[rows, i:] = np.minimum(
                    distance_to_selected[rows, i:], pairwise_distances[rows, i, i:]
                )
                num_selected[rows] += 1
    return neighbours


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right).swapaxes(1, 2)
    distances += 2
    return np.maximum(distances, 0, out=distances)


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add edges back to each new node from its neighbours, pruning adjacency lists that exceed capacity."""
    row, column = np.nonzero(edges[new_nodes] != NO_NODE)
    target_order = np.argsort(edges[new_nodes[row], column], kind="stable")
    sources = new_nodes[row[target_order]]
    targets = edges[new_nodes[row], column][target_order]
    run_offsets = find_run_offsets(targets)
    unique_targets, (target_index, position) = targets[
        run_offsets[:-1]
    ], explode_indices(np.diff(run_offsets))

    capacity = edges.shape[1]
    current_degrees = (edges[unique_targets] != NO_NODE).sum(axis=1)
    new_degrees = current_degrees + np.diff(run_offsets)
    merged_edges = np.full(
        (len(unique_targets), max(capacity, new_degrees.max())), NO_NODE, np.int32
    )
    merged_edges[:, :capacity] = edges[unique_targets]
    merged_edges[target_index, current_degrees[target_index] + position] = sources
    edges[unique_targets] = np.where(
        new_degrees[:, None] > capacity, NO_NODE, merged_edges[:, :capacity]
    )
    # Prune the few high-degree hubs separately so that other rows are not padded to their width.
    for overflow_mask in (
        (capacity < new_degrees) & (new_degrees <= capacity + degree // 2),
        new_degrees > capacity + degree // 2,
    ):
        if overflow_mask.any():
            candidates = merged_edges[overflow_mask, : new_degrees[overflow_mask].max()]
            edges[unique_targets[overflow_mask], :degree] = robust_prune(
                points, unique_targets[overflow_mask], candidates, degree, alpha
            )
