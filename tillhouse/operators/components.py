"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in O(log n) steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``root``, the smallest id in its component.

    Root nodes and nodes with only self-loops are omitted.
    """
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct(),
        "links",
    )
    while not _has_converged(edges):
        edges = materialize(_large_star(edges), "links")
        edges = materialize(_small_star(edges), "links")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, {"root": min_neighbours}).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, {"node": _min_neighbours(edges)})
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, meaning each non-root node has exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (side, id)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("min(side) = 0 AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )
