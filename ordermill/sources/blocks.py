"""Growing tables stored in folders by ranges of an id, so that a batch opens only the ranges it touches.

Ids follow time, so a batch of new rows, late ones included, lies in a few ranges however
large the stored table has grown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDS_PER_BLOCK = 10_000_000
BLOCK, BATCH = "block", "batch"


def id_block(key: str, ids_per_block: int = IDS_PER_BLOCK) -> Column:
    """The number of the range that an id lies in."""
    return F.floor(F.col(key) / F.lit(ids_per_block)).cast("long")


def touched(*batches: DataFrame) -> list[int]:
    """The ranges that rows with a ``block`` column lie in: a list as long as the ranges opened."""
    blocks = batches[0].select(BLOCK)
    for batch in batches[1:]:
        blocks = blocks.unionByName(batch.select(BLOCK))
    return [r[0] for r in blocks.where(F.col(BLOCK).isNotNull()).distinct().collect()]


def write_blocks(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows with a ``block`` column into one folder for each range, in files of even size."""
    rows.hint("rebalance", BLOCK).write.mode(mode).partitionBy(BLOCK).parquet(path)


def read_blocks(spark: SparkSession, path: str, schema: T.StructType, blocks: list[int] | None = None, batches: bool = False) -> DataFrame:
    """Stored rows with their ``block``, of the named ranges or of all.

    ``batches`` tells that the ranges lie within a folder for each batch; its number comes along.
    """
    extra = [T.StructField(name, T.LongType()) for name in ([BATCH] if batches else []) + [BLOCK]]
    rows = spark.read.schema(T.StructType([*schema.fields, *extra])).parquet(path)
    return rows if blocks is None else rows.where(F.col(BLOCK).isin(blocks))
