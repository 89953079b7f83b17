"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtrail.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Point each node's neighbours, as far as they are larger, at the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _to_parent(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of these."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.where("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named after its smallest node.

    Each round joins every node to the smallest one near it, until all are next to their component's smallest.
    """
    ordered = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    held, before = stored(ordered.distinct(), "components"), None
    while True:
        held = stored(_to_parent(_to_smallest(held)), "components")
        now = held.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = held.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return held.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots).distinct()
