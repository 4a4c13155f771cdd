"""Dense surrogate keys at scale.

A global ``row_number()`` window puts every row into one task. Instead rows are
range-partitioned and sorted on a unique key; each row's position inside its
partition comes from ``monotonically_increasing_id`` (partition index in the upper
31 bits, position in the lower 33), partition sizes are counted into a table with
one row per partition, and a running total over that small table gives each
partition's first number. Only the per-partition table is broadcast; its size is
the partition count, not the data size.

Range partitioning draws its bounds from a sample, and another evaluation may draw others.
The tagged rows are therefore checkpointed once, and both the counts and the numbers come
from those files, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import work_root

_POS_MASK = (1 << 33) - 1


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_sorted(df: DataFrame, order_by: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows on ``order_by``; partition i holds keys below partition i+1."""
    n = partitions or default_partitions(df)
    return df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)


def number_sorted(ranged: DataFrame, id_col: str, start_after: int | Column = 0) -> DataFrame:
    """Number the rows of a range-partitioned, sorted DataFrame 1, 2, ... in order.

    The numbers continue after ``start_after``. Rows may be expanded (for example
    exploded) after sorting, as long as partitioning and row order are kept.
    """
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))))
    work_root(ranged.sparkSession)  # names a checkpoint folder where a local session has none
    tagged = tagged.checkpoint()
    # One row per partition: small and bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(id_col, (base + F.col("_start") + F.col("_pos") + F.lit(1)).cast("long"))
            .drop("_mid", "_part", "_pos", "_start"))


def assign_ids(df: DataFrame, order_by: Sequence[str], id_col: str = "id",
               start_after: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Dense increasing ids in ``order_by`` order, continuing after ``start_after``.

    ``order_by`` must be unique for the ids to be repeatable.
    """
    return number_sorted(range_sorted(df, order_by, partitions), id_col, start_after)
