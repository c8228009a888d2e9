"""Connected components by alternating large-star and small-star steps.

Both steps preserve connectivity and never increase the edge count. After a polylogarithmic number
of steps, each component is a star around its minimum node. The steps aggregate and join by node, so
Spark partially aggregates high-degree nodes, and it can split their skewed join partitions because
the aggregate is materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.steps import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node, ``root``. Roots are omitted.

    ``input_edges`` must have two columns of the same sortable type.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "nvl(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    new_edges = edges.join(min_neighbours, "node").selectExpr(
        "if(root = least, node, root)", "least"
    )
    return new_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    node_checks = endpoints.groupBy("id").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS tangled")
    )
    return node_checks.filter("tangled").count() == 0
