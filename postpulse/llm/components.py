"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.skew import join_skewed
from postpulse.storage.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Roots themselves are omitted. Each iteration makes a node's smallest neighbour its parent and
    links the node to its grandparent (pointer jumping). Every other edge is rewired to the parents
    of its endpoints. Path lengths halve on each iteration, and the edge count never grows.
    """
    edges = _orient_edges(edge_list)
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parent = join_skewed(edges, parents, ["node"], "root")
        with_both_parents = join_skewed(
            with_parent, parents.toDF("root", "above"), ["root"], "node", "left"
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = _orient_edges(
            with_both_parents.select(src, F.coalesce("above", "root"))
        )
    return edges


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("a", "b").filter("a != b")
    return materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, down, arriving)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("down") + F.max("arriving")).alias("roles")
    )
    return not role_counts.filter("roles > 1").count()
