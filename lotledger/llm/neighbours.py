"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Distinct rows are hash-partitioned into shards, so duplicate vectors and clusters of any size are spread evenly.
Each shard's graph is built in one task. A search sends each query block to every shard and shuffles only the
per-shard top k for merging. The index is a plain table that can be written anywhere and searched later.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm import arrays
from lotledger.llm.execution import materialize
from lotledger.llm.pruned_graph import (
    NO_NODE,
    iter_batch_slices,
    beam_search,
    build_graph,
)
from lotledger.operators.keyed import aggregate

# Each task holds one shard and about this many query vector elements.
QUERY_BLOCK_VALUES = 2**22

_VALID_VECTOR_CONDITION = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
_TILE_KEY = ["width", "shard", "block"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)

# Maps (shard unit vectors, shard edges, unit query vectors) to one row of candidate nodes per query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index all valid rows, returning one (width, shard, node, ids, vector, neighbours) row per node.

    Each node has about ``degree`` edges, selected from ``beam`` search candidates; a larger ``alpha`` prunes
    less. A search visits every shard, so make ``shard_rows`` as large as task memory allows.

    A row is dropped if its id is null or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions go to separate shards. Identical vectors in a shard share a node, so duplicate
    rows count once; different vectors with the same id are each indexed. Other columns are ignored.
    """
    if min(shard_rows, degree, beam) < 1 or alpha < 1:
        raise ValueError(
            "need a positive shard size, degree and beam, and an alpha of 1 or more"
        )
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    shard_counts = materialize(
        aggregate(valid_vectors, ["width"], f"ceil(count(*) / {shard_rows}) AS shards")
    )
    shard = F.expr(f"int(pmod(xxhash64({int(seed)}, id, vector), shards))")
    sharded = (
        valid_vectors.distinct().join(shard_counts, "width").withColumn("shard", shard)
    )

    def index_shard(rows: pa.Table) -> pa.Table:
        rows, matrix = rows.combine_chunks(), _to_matrix(rows["vector"])
        _, first_indices, inverse_indices = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        permutation = np.random.default_rng(seed).permutation(len(first_indices))
        node_indices, ids = np.unique(
            np.stack([np.argsort(permutation)[inverse_indices], rows["id"].to_numpy()]),
            axis=1,
        )
        edges = build_graph(
            _normalize_rows(_rescale_rows(matrix[first_indices[permutation]])),
            degree,
            beam,
            alpha,
        )
        nodes = rows.take(first_indices[permutation])
        edge_mask = edges != NO_NODE
        columns = {
            "width": nodes["width"],
            "shard": nodes["shard"],
            "node": np.arange(len(nodes), dtype=np.int32),
            "ids": _to_list_array(ids, np.bincount(node_indices)),
            "vector": nodes["vector"],
            "neighbours": _to_list_array(edges[edge_mask], edge_mask.sum(axis=1)),
        }
        return pa.table(columns)

    vector_type = dict(valid_vectors.dtypes)["vector"]
    ddl = f"width int, shard int, node int, ids array<bigint>, vector {vector_type}, neighbours array<int>"
    return materialize(
        sharded.drop("shards").groupBy("width", "shard").applyInArrow(index_shard, ddl)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    beam: int = 96,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, as query_id, rank, neighbour id and score.

    Ranks start at 1, and ties go to the smaller id. The score is the cosine similarity of the original vectors in
    double precision. A query only matches vectors of the same dimension, and never a row with its own id. A wider
    ``beam`` improves recall. Queries are filtered as in :func:`build_index`; if several share an id, only the
    lexicographically smallest vector is searched.
    """
    if not 1 <= k < beam:
        raise ValueError("need a positive k, and a beam wider than that")

    def search_graph(
        points: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return beam_search(points, edges, query_vectors, beam)

    return _find_top_k(
        index, _filter_valid_vectors(queries, id_column, vector_column), k, search_graph
    ).withColumnRenamed("id", id_column)


def compute_recall(
    index: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    *,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Compute recall@k of the ``results`` from :func:`search` against a brute-force scan of all nodes.

    A result tied with the last true neighbour counts as a hit. Recall is 1 if there are no true neighbours.
    """

    def search_brute_force(
        points: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        # Include every candidate within single-precision rounding error of the nearest neighbours.
        scores = query_vectors @ points.T
        tolerance = points.shape[1] * np.finfo(points.dtype).eps
        order = np.argsort(-scores, axis=1)
        cutoff_scores = np.take_along_axis(scores, order[:, : k + 1][:, -1:], axis=1)
        return order[:, : (scores >= cutoff_scores - 2 * tolerance).sum(axis=1).max()]

    ground_truth = _find_top_k(
        index,
        _filter_valid_vectors(queries, id_column, vector_column),
        k,
        search_brute_force,
    )
    thresholds = materialize(
        aggregate(ground_truth, ["query_id"], "min(score) AS bar", "count(*) AS wanted")
    )
    expected_count = thresholds.agg(F.sum("wanted")).first()[0]
    hits = results.join(thresholds, "query_id").filter(
        "score >= bar AND rank <= wanted"
    )
    return hits.count() / expected_count if expected_count else 1.0


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector_type = (
        "array<float>"
        if dict(vectors.dtypes)[vector_column] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        F.col(id_column).cast("bigint"), F.col(vector_column).cast(vector_type)
    ).toDF("id", "vector")
    return rows.filter(_VALID_VECTOR_CONDITION).withColumn("width", F.size("vector"))


def _find_top_k(
    index: DataFrame, queries: DataFrame, k: int, propose: CandidateGenerator
) -> DataFrame:
    """Search every (query block, shard) pair and merge the results into the top ``k`` per query."""
    queries = materialize(
        aggregate(queries, ["id"], "min(vector) AS vector").withColumn(
            "width", F.size("vector")
        )
    )
    block_counts = aggregate(
        queries, ["width"], f"int(ceil(sum(width) / {QUERY_BLOCK_VALUES})) AS blocks"
    )
    grid = materialize(
        block_counts.join(
            aggregate(index, ["width"], "max(shard) AS last_shard"), "width"
        )
    )
    replicated_nodes = index.join(grid, "width").selectExpr(
        *index.columns, "explode(sequence(0, blocks - 1)) AS block"
    )
    replicated_queries = queries.join(grid, "width").selectExpr(
        *queries.columns,
        "int(pmod(xxhash64(id), blocks)) AS block",
        "explode(sequence(0, last_shard)) AS shard",
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("node"), block.sort_by("id"), k, propose)

    tiles = replicated_nodes.groupBy(*_TILE_KEY).cogroup(
        replicated_queries.toDF(*replicated_queries.columns).groupBy(*_TILE_KEY)
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id bigint, id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, propose: CandidateGenerator
) -> pa.Table:
    if not (len(shard) and len(block)):
        return _RESULT_SCHEMA.empty_table()
    vectors = _rescale_rows(_to_matrix(shard["vector"]))
    query_vectors = _rescale_rows(_to_matrix(block["vector"]))
    points = _normalize_rows(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    edges, edge_mask = _to_padded_matrix(shard["neighbours"])
    edges[~edge_mask] = NO_NODE
    # Identical vectors tie, so only a node's k lowest ids are needed, plus one in case the query's id is among them.
    member_ids, member_mask = _to_padded_matrix(shard["ids"], k + 1)

    result_batches = []
    for batch in iter_batch_slices(len(block), query_vectors.shape[1]):
        queries = query_vectors[batch]
        query_ids = block["id"][batch].to_numpy()
        nodes = propose(points, edges, _normalize_rows(queries))
        # Row-wise sums make each cosine independent of its position in the matrix, preserving ties across shards.
        dot_products = (vectors[nodes] * queries[:, None]).sum(axis=2)
        cosines = dot_products / (
            norms[nodes] * np.linalg.norm(queries, axis=1, keepdims=True)
        )
        ids = member_ids[nodes].reshape(len(nodes), -1)
        scores = cosines.repeat(member_ids.shape[1], axis=1)
        is_valid = (member_mask[nodes] & (nodes != NO_NODE)[..., None]).reshape(
            ids.shape
        ) & (ids != query_ids[:, None])
        top_k = np.lexsort([ids, -scores, ~is_valid], axis=1)[:, :k]
        row, rank = np.nonzero(np.take_along_axis(is_valid, top_k, axis=1))
        selected = (row, top_k[row, rank])
        result_batches.append(
            pa.record_batch(
                [query_ids[row], ids[selected], scores[selected]], schema=_RESULT_SCHEMA
            )
        )
    return pa.Table.from_batches(result_batches)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, avoiding overflow while preserving cosine similarity."""
    return np.ldexp(
        matrix.astype(np.float64),
        -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1],
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lengths).astype(np.int32),
        np.ascontiguousarray(values),
    )


def _to_padded_matrix(
    lists: pa.ChunkedArray, max_length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists, optionally truncated to ``max_length``, to a padded matrix and its validity mask."""
    lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    positions = np.arange(lengths.max())[:max_length]
    return (
        values.take(
            arrays.lengths_to_offsets(lengths)[:-1, None] + positions, mode="clip"
        ),
        positions < lengths[:, None],
    )
