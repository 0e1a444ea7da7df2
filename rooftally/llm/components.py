"""Distributed connected components, computed without collecting the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from rooftally.llm.steps import store, store_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to its `root`, the smallest node in its component. Roots are omitted.

    Each iteration hooks every node to its smallest neighbour, redirects its other edges there, and halves all paths
    (Liu and Tarjan, 2019), so long chains converge quickly and the edge count never grows. Edges of high-degree
    nodes are partially aggregated before the shuffle, and adaptive query execution splits them in skewed joins.
    """
    current_edges = store(_orient_edges(edges).distinct())
    while True:
        parents = store(current_edges.groupBy("a").agg(F.min("b").alias("parent")))
        edges_with_parents = current_edges.join(parents, "a").join(
            parents.toDF("b", "beyond"), "b", "left"
        )
        is_tree_edge = col("b") == col("parent")
        updated_edges = edges_with_parents.select(
            when(is_tree_edge, col("a")).otherwise(col("parent")).alias("a"),
            coalesce("beyond", "b").alias("b"),
            (~is_tree_edge | col("beyond").isNotNull()).alias("moved"),
        )
        current_edges, metrics = store_with_metrics(
            _orient_edges(updated_edges)
            .groupBy("a", "b")
            .agg(bool_or("moved").alias("moved")),
            moves=count_if("moved"),
        )
        if not metrics["moves"]:
            return current_edges.select(col("a").alias("node"), col("b").alias("root"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge from its larger node `a` to its smaller node `b`."""
    return edges.where("a != b").withColumns(
        {"a": greatest("a", "b"), "b": least("a", "b")}
    )
