"""Restartable loads into stored tables: batched appends, merges on id, upserts."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.sources import fs
from ordermill.sources.blocks import BLOCK, IDS_PER_BLOCK, id_block, read_blocks, touched, write_blocks

CHUNK_COLUMN = "load_chunk"


def bulk_append(spark: SparkSession, rows: DataFrame, target: str, load_id: str, batch_rows: int = 5000,
                commit_batches: int = 2000) -> tuple[int, int]:
    """Append ``rows`` to the table folder ``target`` in whole batches of ``batch_rows``.

    ``rows`` is the scan of a stored table. A row's number follows from its place in
    storage: its position in its file and the rows of the files before it. So no row is
    sorted or moved to be numbered, and a restart numbers alike. Always ``commit_batches``
    consecutive batches are committed together, as one Spark write. It goes to a folder
    whose name starts with an underscore, which readers pass over, and gets the name
    ``load_chunk=<load_id>-<n>`` when it is complete. A rerun with the same ``load_id`` skips
    what is committed, so no batch is appended twice and none is ever half there.

    Returns (rows appended by this load over all its runs, rows now in the target).
    Readers of the target select the table's own columns; the sub-folder name is
    not part of the rows.
    """
    columns, per_commit = rows.columns, batch_rows * commit_batches
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    # One row for each file, on the driver: where its rows start in the whole table.
    sizes = placed.groupBy("_file").agg(F.max("_place") + 1).orderBy("_file").collect()
    ends = list(accumulate((n for _, n in sizes), initial=0))
    files = [(name, start, end) for (name, _), start, end in zip(sizes, ends, ends[1:], strict=False)]
    for commit, low in enumerate(range(0, ends[-1], per_commit)):
        name = f"{load_id}-{commit:05d}"
        folder = f"{target}/{CHUNK_COLUMN}={name}"
        if fs.exists(spark, folder):
            continue
        inside = [(f, start) for f, start, end in files if start < low + per_commit and end > low]
        starts = F.broadcast(spark.createDataFrame(inside, "_file string, _start long"))
        number = F.col("_start") + F.col("_place")
        (placed.where(F.col("_file").isin([f for f, _ in inside])).join(starts, "_file")
         .where((number >= low) & (number < low + per_commit)).select(*columns)
         .write.mode("overwrite").parquet(f"{target}/_loading-{name}"))
        fs.rename(spark, f"{target}/_loading-{name}", folder)
    if not fs.list_names(spark, target):
        return 0, 0
    table = spark.read.parquet(target)
    return int(table.where(F.col(CHUNK_COLUMN).startswith(f"{load_id}-")).count()), int(table.count())


def merge_into(spark: SparkSession, batch: DataFrame, target: str, key: str = "id",
               ids_per_block: int = IDS_PER_BLOCK) -> None:
    """Insert the batch's new keys into the table folder ``target``; stored keys stay as they are.

    Rows sharing a key are copies, so any one of them stands for the key; rows without one
    are left out. The table lies in folders by ranges of the key (``sources.blocks``), and
    only those the batch touches are read. A rerun of the same batch finds its keys stored
    and appends nothing.
    """
    new = batch.where(F.col(key).isNotNull()).dropDuplicates([key]).withColumn(BLOCK, id_block(key, ids_per_block))
    if fs.list_names(spark, target):
        stored = read_blocks(spark, target, batch.schema, touched(new))
        new = new.join(stored.select(key), key, "left_anti").select(*new.columns)
    write_blocks(new, target, "append")


def latest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the one latest in ``order``.

    A per-key ``max_by`` aggregation, partially aggregated before the shuffle, so a
    key with many corrections never gathers all its rows in one place.
    """
    value_cols = [c for c in rows.columns if c != key and c not in order]
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest"))
    return picked.select(key, *[F.col("_latest").getField(c).alias(c) for c in value_cols])


def upsert_latest(spark: SparkSession, corrections: DataFrame, target: str, key: str, order: list[str],
                  ids_per_block: int = IDS_PER_BLOCK) -> None:
    """Keep one current row for each key in the table folder ``target``.

    The latest correction of a key, by ``order``, takes the place of its stored row. Rows
    without a key are left out. Only the id ranges that hold corrected keys are read and
    written again; each is replaced as a whole, so a repeated run leaves the same rows.
    """
    schema = T.StructType([f for f in corrections.schema.fields if f.name not in order])
    latest = latest_per_key(corrections.where(F.col(key).isNotNull()), key, order).select(*schema.fieldNames(), id_block(key, ids_per_block).alias(BLOCK))
    if fs.list_names(spark, target):
        stored = read_blocks(spark, target, schema, touched(latest))
        latest = latest.unionByName(stored.join(latest.select(key), key, "left_anti").select(*latest.columns))
    latest.hint("rebalance", BLOCK).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(target)
