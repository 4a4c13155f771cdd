"""Joins that stay balanced when one key holds a large share of the rows.

When the smaller side's estimated size is within the broadcast threshold it is
broadcast, and skew cannot unbalance the join. Otherwise, since adaptive
execution splits a skewed sort-merge partition only when its thresholds fire,
hot keys are salted explicitly: the hot keys of
the large side are found from a sample (at most 1 / ``share`` of them, so only a
bounded list reaches the driver), each row with a hot key gets one of ``buckets``
salts from a hash of the row, and the matching rows of the other side are
replicated once per salt. Cold keys keep a single salt and join as usual. The
result equals the plain join for inner, left, left-semi and left-anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALT = "_salt"
ROWS_PER_TASK = 1_000_000
_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan, an upper bound after filters."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else str(size.toString()))


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes; -1 when broadcasting is off."""
    text = str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")).strip().lower()
    digits = text.rstrip("bkmg")
    unit = text[len(digits):] or "b"
    return int(float(digits) * _UNITS[unit])


def fits_broadcast(df: DataFrame) -> bool:
    limit = broadcast_limit(df)
    return limit > 0 and estimated_bytes(df) <= limit


def hot_keys(df: DataFrame, key: str, share: float = 0.01, sample_rows: int = 200_000,
             seed: int = 17) -> list:
    """Non-null keys holding at least ``share`` of the rows, estimated from a sample.

    ``df`` is a scan of a stored table, possibly with fewer or computed columns, so that
    counting its rows only reads file footers; about ``sample_rows`` rows are then drawn.
    The threshold comes from the sample's own size. At most 1 / ``share`` keys can reach
    it; they are returned most frequent first.
    """
    fraction = min(1.0, sample_rows / max(1, df.count()))
    sampled = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=seed)
    per_key = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    sample_size = F.sum("_n").over(Window.partitionBy())
    rows = (per_key.select(key, "_n", sample_size.alias("_total"))
            .where((F.col("_n") >= F.col("_total") * F.lit(share)) & (F.col("_n") >= 2))
            .orderBy(F.col("_n").desc()).collect())
    return [r[key] for r in rows]


def deal_by_key(scan: DataFrame, *sides: tuple) -> list[DataFrame]:
    """Partition each side, given as (rows, key column, ...), with about ``ROWS_PER_TASK`` rows of ``scan`` in a partition.

    Spark sizes partitions by their compressed bytes. Of rows with a few numbers, these hold
    many millions, which one task then has to sort and group. Here the number of partitions
    follows the rows of ``scan``, the stored table behind the largest side; counting it only
    reads file footers. Joins and groupings on the keys need no further shuffle. Where
    ``scan`` fits one partition, the sides are left to Spark.
    """
    parts = -(-scan.count() // ROWS_PER_TASK)
    if parts < 2:
        return [rows for rows, *_ in sides]
    parts = max(parts, scan.sparkSession.sparkContext.defaultParallelism)
    return [rows.repartition(parts, *keys) for rows, *keys in sides]


def skew_join(large: DataFrame, small: DataFrame, key: str, how: str = "inner", buckets: int = 32,
              share: float = 0.01, hot: list | None = None, scan: DataFrame | None = None) -> DataFrame:
    """Join ``large`` to ``small`` on the column ``key`` (present in both), salting hot keys.

    A ``small`` side whose estimated size fits the broadcast threshold is broadcast
    instead, with no hot-key search. Where ``large`` is itself a join, ``scan`` names the
    stored table its keys come from, and hot keys are sought there. Semi and anti joins
    keep their meaning with any number of ``small`` rows per key, since each salted row
    meets every replica of its key's rows only once per salt.
    """
    if hot is None and fits_broadcast(small):
        return large.join(F.broadcast(small), key, how)
    hot = hot_keys(large if scan is None else scan, key, share) if hot is None else hot
    if not hot:
        return large.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    salted_large = large.withColumn(
        SALT, F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(buckets)))
        .otherwise(F.lit(0)).cast("int"))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn(SALT, F.explode(salts))
    return salted_large.join(salted_small, [key, SALT], how).drop(SALT)
