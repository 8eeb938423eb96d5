"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.frozen import frozen


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels each node of `edges` (long columns a, b) with the smallest node it can reach.

    Alternates two steps that hang every node's neighbours under its smallest neighbour, until no edge changes.
    Both steps aggregate before they join, and each round is checkpointed, so the lineage stays short and a lost
    executor costs one round at most. Returns (node, component); a self-edge gives a node its own component;
    null ends are ignored.
    """
    current = frozen(edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = current.select(F.col("a").alias("node")).union(current.select("b")).distinct()
    current, seen = current.where("a <> b"), None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        current = frozen(small.select("e.*").where("a <> b").distinct())
        state = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen = state
    found = current.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(found, nodes["node"] == found["a"], "left").select(
        "node", F.coalesce("component", "node").alias("component"))
