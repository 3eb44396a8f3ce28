"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.workspace import Store
from terrace.operators.skew import salted_join


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as ``root``.

    ``links`` has two integer columns. Each iteration hooks a node's smaller neighbours to the
    smallest one and applies pointer jumping, until the graph is a star forest. The number of
    iterations is logarithmic in the longest path. A node's edges are only aggregated, never
    collected into an adjacency list.
    """
    endpoints = links.toDF("one", "other").filter("one != other")
    directed = endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = store(directed.distinct())
    while not _is_star_forest(edges):
        min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("low")))
        edges = store(_hook_and_jump(edges, min_neighbours))
    return edges.union(edges.select("root", "root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0


def _hook_and_jump(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    grandparents = salted_join(
        min_neighbours, min_neighbours.toDF("low", "lower"), ["low"]
    )
    return (
        salted_join(edges, grandparents, ["node"], "inner")
        .selectExpr(
            "if(root = low, node, root) AS node", "coalesce(lower, low) AS root"
        )
        .distinct()
    )
