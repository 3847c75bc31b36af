"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from anchorline.llm.frames import salted_join, settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the minimum node of its component.

    Edges are directed from the larger node to the smaller. In each iteration, a node takes its minimum neighbour as
    its parent, shortcuts that edge to its grandparent, and moves its other edges to the parent (Liu and Tarjan, 2019).
    The edge count never grows, and each iteration halves path lengths.
    """
    pointers = (
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        pointers = settle(pointers, "links")
        if _is_star_forest(pointers):
            return pointers
        parents = pointers.groupBy("node").agg(F.min("root").alias("least"))
        with_parent = salted_join(pointers, parents, "node", ["root"])
        with_grandparent = salted_join(
            parents, parents.toDF("least", "beyond"), "least", ["node"], "left"
        )
        rewired_edges = with_parent.where("root <> least").select("root", "least")
        pointers = (
            with_grandparent.select("node", coalesce("beyond", "least").alias("root"))
            .union(rewired_edges)
            .distinct()
        )


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no root has any."""
    endpoints = pointers.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("count(*) > 1 AND max(points) = 1").alias("open"))
        .where("open")
        .isEmpty()
    )
