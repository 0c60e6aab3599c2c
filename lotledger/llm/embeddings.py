"""Exact near-duplicate search over embeddings, using a pigeonhole join on subspaces.

Unit vectors with cosine similarity of at least t lie within a squared distance of 2 - 2t. If their coordinates
are split into blocks and that bound is allocated by block width, at least one block stays within its share.
Each block is therefore range-joined independently on a low-dimensional grid, and the candidates are verified
on the full vectors. A random rotation is applied first to spread the differences evenly across the blocks.

Vectors are shuffled in tiles of bounded size, and one task processes all subspaces and cells of a tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.blocking import assign_tiles, map_tiles, get_tile_sides
from lotledger.llm.execution import materialize
from lotledger.llm.links import (
    SUMMARY_DDL,
    summarize_links,
    with_component_and_link_count,
)
from lotledger.operators.keyed import aggregate

# Target number of vectors per cell, which determines the grid resolution.
CELL_ROWS = 1024
BLOCK_ROWS = 4096
_MATRIX_ROWS = 256
# Added to squared distance bounds so that rounding errors cannot drop a candidate.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Subspaces:
    """Rotates vectors of any dimension and splits them into blocks, each with a squared distance bound."""

    threshold: float
    block_width: int
    seed: int
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    def blocks(self, vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
        dim = vectors.shape[1]
        if dim not in self._rotations:
            self._rotations[dim] = np.linalg.qr(
                np.random.default_rng(self.seed).normal(size=(dim, dim))
            )[0]
        rotated = (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self._rotations[dim]
        )
        parts = np.array_split(rotated, math.ceil(dim / self.block_width), axis=1)
        return [
            (part, (2 - 2 * self.threshold) * part.shape[1] / dim + _TOLERANCE)
            for part in parts
        ]


def find_embedding_components(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    label_column: str | None = None,
    block_width: int = 8,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find connected components of vectors linked by a cosine similarity of at least ``threshold``.

    Only vectors with the same dimension, and the same label if ``label_column`` is set, are compared.
    Returns one row per input row: its id, ``n_links`` (number of directly linked rows), ``component_id`` (the
    minimum id in its component) and ``kept`` (whether that is its own id). Similarities are computed in
    double precision and no link is missed; ``block_width`` and ``seed`` only affect performance.

    A row has no links, and is kept, if its id or label is null or its vector is null, empty, zero or
    has a null or non-finite element. Repeated rows count as duplicates. Different vectors that share an id
    have separate link counts; if it is the minimum id of both components, they merge. Other columns are ignored.
    """
    if not (-1 <= threshold <= 1 and block_width >= 1):
        raise ValueError("need a threshold from -1 to 1 and a positive block width")
    subspaces = Subspaces(threshold, block_width, seed)
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = """id IS NOT NULL AND label IS NOT NULL
                AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"""
    # Identify each (label, vector) pair by two 64-bit hashes.
    digest = (
        "struct(xxhash64(label, vector) AS one, xxhash64(1, label, vector) AS other)"
    )
    rows = rows.selectExpr("*", f"IF({is_valid}, {digest}, NULL) AS digest")

    agg_exprs = ["min(id) AS id", "count(*) AS copies"]
    distinct = aggregate(
        rows.filter(is_valid), ["digest", "label", "vector"], *agg_exprs
    )
    distinct = materialize(
        distinct.selectExpr(
            "*", "size(vector) AS width", "monotonically_increasing_id() AS item"
        )
    )
    # A space is a group of comparable vectors: same label and same dimension.
    spaces = materialize(aggregate(distinct, ["label", "width"], "min(item) AS space"))
    members = distinct.join(spaces, ["label", "width"]).selectExpr(
        "space", "item", "8L * width AS weight"
    )
    tiles = assign_tiles(members, ["space"], BLOCK_ROWS).join(
        distinct.select("item", "id", "copies", "vector"), "item"
    )

    def compare_batch(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(bounds.tolist()):
            yield from _compare_tile(batch[start:end], subspaces)

    link_summaries = map_tiles(tiles, ["space"], ["id"], compare_batch, SUMMARY_DDL)
    components = with_component_and_link_count(
        distinct.select("digest", "item", "id", "copies"), link_summaries
    ).drop("id")
    component_id = F.coalesce("component_id", "id")
    return rows.join(components, "digest", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as matrix rows. Scaling each by a power of two avoids overflow and is exact."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _iter_grid_cells(
    points: np.ndarray, max_sq_dist: float, stddev: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each grid cell, the indices of the points to compare and a mask of those inside the cell."""
    grid_bits = ((len(points) - 1) // CELL_ROWS).bit_length()
    point_idx, cell_ids, in_cell = _find_nearby_cells(
        points, max_sq_dist + _TOLERANCE, grid_bits, stddev
    )
    return (
        (point_idx[cell_ids == cell_id], in_cell[cell_ids == cell_id])
        for cell_id in np.unique(cell_ids[in_cell])
    )


def _find_nearby_cells(
    points: np.ndarray, max_sq_dist: float, grid_bits: int, stddev: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (point index, nearby cell, in-cell flag) arrays for a grid of 2 ** ``grid_bits`` equiprobable cells."""
    n_points, dim = points.shape
    point_idx = np.arange(n_points)
    slack = np.full(n_points, max_sq_dist)
    cell_ids = np.zeros(n_points, np.int64)
    own_cell_ids = np.zeros(n_points, np.int64)
    for axis in range(min(dim, grid_bits)):
        n_bins = 2 ** (grid_bits // dim + (axis < grid_bits % dim))
        edges = np.array(
            [
                -np.inf,
                *[NormalDist(0, stddev).inv_cdf(k / n_bins) for k in range(1, n_bins)],
                np.inf,
            ]
        )
        coords = points[point_idx, axis][:, None]
        remaining = slack[:, None] - (coords - coords.clip(edges[:-1], edges[1:])) ** 2
        row_idx, bin_idx = np.nonzero(remaining >= 0)
        point_idx = point_idx[row_idx]
        cell_ids = cell_ids[row_idx] * n_bins + bin_idx
        slack = remaining[row_idx, bin_idx]
        own_cell_ids = (
            own_cell_ids * n_bins + np.searchsorted(edges, points[:, axis]) - 1
        )
    # For a pair in different cells, only the vector in the higher cell needs to probe the other cell.
    needed = cell_ids <= own_cell_ids[point_idx]
    return (
        point_idx[needed],
        cell_ids[needed],
        (cell_ids == own_cell_ids[point_idx])[needed],
    )


def _is_within_distance(
    points: np.ndarray, rows: np.ndarray, columns: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    left, right = points[rows], points[columns]
    return (
        left @ right.T - (right**2).sum(axis=1) / 2
        >= ((left**2).sum(axis=1, keepdims=True) - max_sq_dist) / 2
    )


def _iter_candidate_pairs(
    points: np.ndarray, max_sq_dist: float, stddev: float, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range-join one subspace, yielding batches of unique pairs on different ``sides`` within ``max_sq_dist``."""
    for nearby_idx, in_cell in _iter_grid_cells(points, max_sq_dist, stddev):
        in_cell_idx = nearby_idx[in_cell]
        for start in range(0, len(in_cell_idx), _MATRIX_ROWS):
            rows = in_cell_idx[start : start + _MATRIX_ROWS]
            row_idx, col_idx = np.divmod(
                np.flatnonzero(
                    _is_within_distance(points, rows, nearby_idx, max_sq_dist)
                ),
                len(nearby_idx),
            )
            left, right = rows[row_idx], nearby_idx[col_idx]
            unique_mask = np.where(
                in_cell[col_idx],
                sides[left] < sides[right],
                sides[left] != sides[right],
            )
            yield left[unique_mask], right[unique_mask]


def _compare_tile(
    members: pa.RecordBatch, subspaces: Subspaces
) -> Iterator[pa.RecordBatch]:
    """Verify each subspace's candidates on the full vectors. A pair is counted only in its first matching subspace."""
    vectors = _to_scaled_matrix(members["vector"])
    sides = get_tile_sides(members)
    sq_norms = (vectors**2).sum(axis=1)
    blocks = subspaces.blocks(vectors)
    for subspace_idx, (points, max_sq_dist) in enumerate(blocks):
        for left, right in _iter_candidate_pairs(
            points, max_sq_dist, vectors.shape[1] ** -0.5, sides
        ):
            rows, row_idx = np.unique(left, return_inverse=True)
            columns, col_idx = np.unique(right, return_inverse=True)
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.sqrt(sq_norms[rows, None] * sq_norms[columns])
            )
            is_new_match = cosines >= subspaces.threshold
            for prev_points, prev_max_sq_dist in blocks[:subspace_idx]:
                is_new_match &= ~_is_within_distance(
                    prev_points, rows, columns, prev_max_sq_dist
                )
            linked = is_new_match[row_idx, col_idx]
            if linked.any():
                yield summarize_links(members, left[linked], right[linked])
