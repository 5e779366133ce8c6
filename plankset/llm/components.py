"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plankset.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two id columns); the smallest id names it.

    Edges are rewritten until every node hangs directly below the smallest id it can reach: first
    all larger neighbours of a node move to its smallest neighbour, then the smaller ones. The
    rounds grow with the logarithm of the longest path, edges never exceed their first number,
    and no neighbourhood is gathered in one place.
    """
    a, b = edges.columns
    edges = stored(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "edges")
    while not _settled(edges):
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        edges = both.where("root > node").join(smallest, "node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        smallest = edges.groupBy("node").agg(F.min("root").alias("low"))
        edges = edges.join(smallest, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e")
        ).select("e.*").where("node != root").distinct()
        edges = stored(edges, "edges")
    return edges.select("node", F.col("root").alias("component")).union(edges.select("root", "root").distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root has another above it."""
    ends = edges.select("node", F.lit(1).alias("up")).union(edges.select("root", F.lit(0)))
    return not ends.groupBy("node").agg(F.sum("up").alias("roots"), F.min("up").alias("low")).where(
        "roots > 1 or roots = 1 and low = 0").count()
