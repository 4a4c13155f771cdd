"""Portable snapshots of the shop database: export, restore and transfer.

A snapshot folder holds one Parquet folder per table and a ``manifest`` written
last: one JSON row per table with its row count and its columns as 'name type'
pairs. A snapshot without a manifest is incomplete and is refused on restore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import deal_by_key
from ordermill.schema import SCHEMAS, SHOP_TABLES, ddl
from ordermill.sources import fs
from ordermill.sources.parallel import run_together
from ordermill.sources.tables import scan_table, table_path

MANIFEST = "manifest"
MANIFEST_SCHEMA = "table_name string, row_count bigint, schema string"


class SnapshotError(RuntimeError):
    """A snapshot is missing or incomplete."""


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet and return the rows written, counted during the write."""
    obs = Observation(f"rows_{abs(hash(path))}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def export_snapshot(spark: SparkSession, db: dict[str, DataFrame], target: str,
                    tables: list[str] = SHOP_TABLES) -> DataFrame:
    """Copy every stored row of each table to ``target``, then write the manifest.

    Each table is written once; its row count is observed during that write, not by
    a second scan. The manifest goes last and marks the snapshot complete.
    """
    if fs.exists(spark, f"{target}/{MANIFEST}"):
        raise SnapshotError(f"{target} already holds a complete snapshot")
    counts = run_together([lambda t=t: write_counted(db[t].select(*SCHEMAS[t].fieldNames()), table_path(target, t))
                           for t in tables])
    rows = [(t, n, ddl(t)) for t, n in zip(tables, counts)]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").json(f"{target}/{MANIFEST}")
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    if not fs.exists(spark, f"{snapshot}/{MANIFEST}/_SUCCESS"):
        raise SnapshotError(f"{snapshot} has no manifest; the snapshot is incomplete")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{snapshot}/{MANIFEST}")


def multiset_difference(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: copy rows, source rows missing from the copy and copy rows absent from the source.

    Both sides are stacked with weights +1 and -1 and summed per distinct row in one
    aggregation (null equals null in grouping), so a row stored twice must be
    present twice.
    """
    cols = source.columns
    stacked = (source.select(*cols, F.lit(1).alias("_w"))
               .unionByName(copy.select(*cols, F.lit(-1).alias("_w"))))
    per_row = deal_by_key(source, (stacked, *cols))[0].groupBy(*cols).agg(F.sum("_w").alias("_d"), F.count_if(F.col("_w") < 0).alias("_c"))
    return per_row.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("copy_rows"),
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("long").alias("missing_rows"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("long").alias("extra_rows"))


def restore_snapshot(spark: SparkSession, snapshot: str) -> dict[str, DataFrame]:
    """The tables of a complete snapshot, read with their declared schemas."""
    read_manifest(spark, snapshot)
    return {t: scan_table(spark, snapshot, t) for t in SHOP_TABLES}


def verify_snapshot(spark: SparkSession, snapshot: str, source: dict[str, DataFrame],
                    tables: list[str] = SHOP_TABLES) -> DataFrame:
    """Per table: manifest count, restored count, multiset differences and ok."""
    manifest = read_manifest(spark, snapshot).select("table_name", F.col("row_count").alias("expected_rows"))
    restored = restore_snapshot(spark, snapshot)
    parts = [multiset_difference(source[t].select(*SCHEMAS[t].fieldNames()), restored[t])
             .select(F.lit(t).alias("table_name"), F.lit(i).alias("_pos"), "*") for i, t in enumerate(tables)]
    diffs = parts[0]
    for p in parts[1:]:
        diffs = diffs.unionByName(p)
    return (diffs.join(manifest, "table_name", "left")
            .select("table_name", "expected_rows", F.col("copy_rows").alias("restored_rows"),
                    "missing_rows", "extra_rows",
                    ((F.col("copy_rows") == F.col("expected_rows")) & (F.col("missing_rows") == 0)
                     & (F.col("extra_rows") == 0)).alias("ok"), "_pos")
            .orderBy("_pos").drop("_pos"))


def _load_table(spark: SparkSession, snapshot: str, table: str, expected: tuple[int, str], loading: str) -> None:
    """Copy one table of a snapshot to ``loading``; fail unless it is as the manifest says."""
    source, (rows, columns) = table_path(snapshot, table), expected
    if not fs.exists(spark, source):
        raise SnapshotError(f"{snapshot} lacks {table}")
    found = spark.read.parquet(source)
    if ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields) != columns or columns != ddl(table):
        raise SnapshotError(f"{table} in {snapshot} has other columns than its manifest or this database")
    if (copied := write_counted(found, table_path(loading, table))) != rows:
        raise SnapshotError(f"{table} in {snapshot} has {copied} rows, its manifest says {rows}")


def load_snapshot(spark: SparkSession, snapshot: str, target: str, tables: list[str] = SHOP_TABLES) -> DataFrame:
    """Make a new database of a received snapshot, whose source is out of reach.

    The manifest is all there is to check against. Tables are copied to a folder beside
    ``target`` and checked there. Only when all are whole does that folder get its name, so
    a database under ``target`` is complete. After a failure nothing is left of the copy. A
    repeated load finds the database, adds nothing and checks it again. Returns, for each
    table, the rows expected and those read back.
    """
    manifest = {r.table_name: (r.row_count, r.schema) for r in read_manifest(spark, snapshot).collect()}
    if missing := [t for t in tables if t not in manifest]:
        raise SnapshotError(f"the manifest of {snapshot} lacks {', '.join(missing)}")
    folder, name = target.rstrip("/").rsplit("/", 1)
    if not fs.exists(spark, target):
        loading = f"{folder}/_loading-{name}-{uuid.uuid4().hex[:12]}"
        try:
            run_together([lambda t=t: _load_table(spark, snapshot, t, manifest[t], loading) for t in tables])
            fs.rename(spark, loading, target)
        except BaseException:
            fs.delete_tree(spark, loading)
            raise
    loaded = run_together([lambda t=t: scan_table(spark, target, t).count() for t in tables])
    rows = [(t, int(manifest[t][0]), n) for t, n in zip(tables, loaded, strict=True)]
    if wrong := [t for t, expected, n in rows if expected != n]:
        raise SnapshotError(f"{target} holds other rows than {snapshot} in {', '.join(wrong)}")
    return spark.createDataFrame(rows, "table_name string, expected_rows bigint, loaded_rows bigint")


def transfer(spark: SparkSession, source: dict[str, DataFrame], temporary: str, target: str,
             tables: list[str] = SHOP_TABLES) -> DataFrame:
    """Move tables to ``target`` through a snapshot at ``temporary``, verify, remove the snapshot.

    Verification runs before the temporary snapshot is removed; its small result is
    materialised first so the returned rows do not depend on removed files.
    """
    export_snapshot(spark, source, temporary, tables)
    restored = restore_snapshot(spark, temporary)
    written = run_together([lambda t=t: write_counted(restored[t], table_path(target, t)) for t in tables])
    counts = dict(zip(tables, written))
    moved = {t: scan_table(spark, target, t) for t in tables}
    rows = []
    for t in tables:
        d = multiset_difference(source[t].select(*SCHEMAS[t].fieldNames()), moved[t]).first()
        source_rows = d.copy_rows - d.extra_rows + d.missing_rows
        rows.append((t, int(source_rows), counts[t], d.missing_rows == 0 and d.extra_rows == 0
                     and d.copy_rows == counts[t]))
    fs.delete_tree(spark, temporary)
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, target_rows bigint, ok boolean")
