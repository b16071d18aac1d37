"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Edges are directed from the larger node to the smaller. Both steps rewire edges towards smaller nodes while preserving
connectivity. Once no node has more than one outgoing edge, the graph is a forest, and path compression reduces each
component to a star around its smallest node. Cliques and hubs take one or two iterations, and a chain of length n takes
O(log n). All aggregations use partial aggregation and all joins are eligible for Spark's skew join optimization, so a
hub with most of the edges does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.session import materialize

# Each path compression pass divides the forest's depth by this factor.
_SHORTCUT_HOPS = 4


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Find the connected components of an undirected graph whose edges are bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node in its component, for every node that has a neighbour.
    ``n_edges`` is a rough upper bound on the distinct edge count, used only as a size hint for the first step.
    """
    edges = (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        # No step adds edges, so the previous count is still an upper bound.
        edges = materialize(edges, "edges", n_edges)
        n_edges, n_multi_parent, n_internal = _compute_graph_stats(edges)
        if not (n_multi_parent or n_internal):
            break
        edges = (
            _small_star(_large_star(edges)).distinct()
            if n_multi_parent
            else _compress_paths(edges)
        )
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, _min_neighbours(edges), ["high"]).select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point each node at its ancestor ``_SHORTCUT_HOPS`` levels up, or at its root if that is closer."""
    edges = forest
    parents = forest.toDF("low", "parent")
    for _ in range(_SHORTCUT_HOPS - 1):
        edges = lookup_join(edges, parents, ["low"], "left").select(
            "high", F.coalesce("parent", "low").alias("low")
        )
    return edges


def _compute_graph_stats(edges: DataFrame) -> tuple[int, int, int]:
    """Count edges, nodes with multiple outgoing edges, and nodes with both incoming and outgoing edges."""
    endpoints = edges.selectExpr("posexplode(array(high, low)) AS (side, node)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("count_if(side = 0) AS n_out"), F.expr("count_if(side = 1) AS n_in")
    )
    return degrees.selectExpr(
        "zeroifnull(sum(n_out))",
        "count_if(n_out > 1)",
        "count_if(n_out > 0 AND n_in > 0)",
    ).first()
