"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from driftset.llm.steps import materialize
from driftset.operators.joins import join_salted


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Root nodes have no output row. In each iteration, every node takes its smallest neighbour as
    its parent and shortcuts to its grandparent, while the remaining edges are rewired to the
    parents of their endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components", 2019). The edge count never grows, and a path graph converges in a
    logarithmic number of iterations.

    Args:
        edges: Two integer columns, in either order. Duplicate edges and self-loops are ignored.
    """
    edges = _orient_edges(edges.toDF("a", "b"))
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.toDF("root", "next")
        joined = join_salted(edges, parents, ["node"], spread_by="root")
        in_degrees = edges.groupBy("root").count()
        joined = join_salted(
            joined, root_parents, ["root"], spread_by="node", counts=in_degrees
        )
        edges = _orient_edges(
            joined.selectExpr(
                "if(root = parent, node, parent) as a", "coalesce(next, root) as b"
            )
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as root"
    )
    return materialize(oriented.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, points)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("uses"), F.max("points").alias("points")
    )
    return degrees.filter("points and uses > 1").isEmpty()
