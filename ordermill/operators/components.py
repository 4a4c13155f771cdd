"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import Scratch


def _to_least(pairs: DataFrame, with_self: bool) -> DataFrame:
    """Link each node's neighbours (column b) to the least of them and the node (column a)."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = skew_join(pairs, least, "a")
    if with_self:
        ends = F.explode(F.array("a", "b")).alias("a")
        linked = joined.select(ends, F.col("least").alias("b"))
    else:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("a != b").distinct()


def linked_groups(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id of each linked id's group: columns node, root. Unlinked ids have no row.

    ``links`` has two id columns; order and repeats do not matter. Each round points every
    node's larger neighbours, then its smaller ones, to the smallest node around it, until
    nothing changes. Chains shrink by half or more each round. An id with very many links
    is split over tasks like any hot join key. ``scratch`` holds the rounds and the result.
    """
    one, other = links.columns
    pairs = scratch.keep(links.where(F.col(one) != F.col(other)).select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct())
    state, before = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))], None
    while (now := tuple(pairs.agg(*state).first())) != before and now[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs, before = scratch.keep(_to_least(scratch.keep(_to_least(both, False)), True)), now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
