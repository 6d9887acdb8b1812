"""Connected components of a large edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger ones, or the smaller ones."""
    if large:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = edges.join(least, "a")
    if large:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (joined.select("b", "m").union(least).toDF("a", "b").filter("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of longs); root is the smallest node reachable.

    Each step is written to the shared work folder, so the plan does not grow with the number of steps.
    """
    edges = edges.toDF("x", "y").filter("x != y")
    edges = edges.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, edges = now, stored(_star(_star(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
