"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations grows logarithmically with the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.keyed import join_group_aggregates
from lotledger.sources.scratch import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for an edge list (a, b), labelling each component with its minimum id.

    The node with the minimum id in each component is omitted from the result.
    """
    edges = stage(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _has_converged(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_group_aggregates(edges, min_neighbours, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined_df = join_group_aggregates(edges, _min_neighbours(edges), ["high"])
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("count(*) AS degree"), F.expr("any(points_down) AS points_down")
    )
    return degrees.filter("points_down AND degree > 1").isEmpty()
