"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import stored


def _star(links: DataFrame, least: DataFrame) -> DataFrame:
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, root.

    ``links`` has a and b, of one ordered type. Each round links every node to the
    smallest of its neighbourhood, first on its larger and then on its smaller
    neighbours, until each component is a star around its smallest node. The rounds grow
    with the logarithm of a component's size. Only aggregates and joins are used, so a
    node with very many links is split like any other skewed join key.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = stored(_star(both, least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _star(large, least).select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct(), "links")
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
        # All are stars when no node has two links up, or one up and one down.
        if ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down")).where("up > 0 and up + down > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
