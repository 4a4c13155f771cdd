"""Physical layout and statistics of stored tables.

Spark tables have one layout each, so access paths map to layouts:

* orders and their lines are bucketed on the order id with the same bucket count,
  so joining them reads matching buckets side by side with no shuffle;
* orders are partitioned by status (a handful of values), so a status filter,
  or a join with a filtered status lookup, prunes whole folders; inside each
  bucket they are sorted by order date, so date ranges skip row groups by their
  min/max statistics;
* Parquet bloom filters on orders.customer_id and order_items.product_id let point
  lookups skip row groups;
* products are range-partitioned and sorted by category, then id.

Buckets and statistics are catalog metadata. They reach the planner only when a job reads
the table by its catalog name, so tables are registered in a catalog database under their own
names, and every job takes ``catalog:<database>`` in place of a folder. Registering a table
again replaces the earlier entry, never its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.timefmt import utc_text_micros
from ordermill.schema import ORDER_ITEMS, ORDERS, PRODUCTS, SCHEMAS
from ordermill.sources.parallel import run_together
from ordermill.sources.tables import table_path

LAYOUT_TABLES = [PRODUCTS, ORDERS, ORDER_ITEMS]


LINES_PER_BUCKET, LINES_PER_TASK = 4_000_000, 50_000


def bucket_count(spark: SparkSession, lines: int) -> int:
    """Buckets for a database of so many order lines: files stay of one size as it grows.

    Small tables get a bucket for each core, unless they have too few rows for that.
    """
    return max(1, -(-lines // LINES_PER_BUCKET), min(spark.sparkContext.defaultParallelism, lines // LINES_PER_TASK))


def _free_name(spark: SparkSession, database: str, table: str) -> str:
    """The catalog name of a table, after removing an earlier entry; its files stay."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table that owns its files; choose another database")
        spark.sql(f"DROP TABLE {name}")
    return name


def register(spark: SparkSession, root: str, tables: list[str], database: str) -> list[str]:
    """Enter stored tables in a catalog database under their own names."""
    names = [_free_name(spark, database, table) for table in tables]
    for table, name in zip(tables, names, strict=True):
        spark.catalog.createTable(name, path=table_path(root, table), source="parquet", schema=SCHEMAS[table])
    return names


def save_laid_out(spark: SparkSession, table: str, df: DataFrame, target: str, buckets: int, database: str) -> tuple[str, int]:
    """Write one of products, orders or lines in its access layout at ``target``.

    Returns the catalog name of the written table and its row count, observed
    during the write. Row contents and types are unchanged.
    """
    rows = df.select(*SCHEMAS[table].fieldNames())
    if table == PRODUCTS:
        # (category_id, id) keeps the sort by category but stays splittable: a dozen
        # categories alone could fill only a dozen partitions.
        rows = rows.repartitionByRange(buckets, "category_id", "id").sortWithinPartitions("category_id", "id")
    elif table == ORDERS:
        rows = rows.repartition(buckets, "id")
    else:
        rows = rows.repartition(buckets, "order_id")
    obs = Observation(f"{table}_{uuid.uuid4().hex[:10]}")
    writer = rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet")
    if table == ORDERS:
        writer = (writer.partitionBy("status_id").bucketBy(buckets, "id").sortBy("order_date")
                  .option("parquet.bloom.filter.enabled#customer_id", "true"))
    elif table == ORDER_ITEMS:
        writer = (writer.bucketBy(buckets, "order_id").sortBy("order_id")
                  .option("parquet.bloom.filter.enabled#product_id", "true"))
    name = _free_name(spark, database, table)
    writer.option("path", table_path(target, table)).saveAsTable(name)
    return name, int(obs.get["rows"])


def optimize_layout(spark: SparkSession, db: dict[str, DataFrame], target: str, buckets: int | None = None,
                    database: str = "shop_laid_out") -> dict[str, tuple[str, int]]:
    """Rewrite products, orders and lines laid out for their access paths.

    Orders and lines get the same bucket count, by default one that follows the number of
    lines, so their join on the order id needs no shuffle. Returns, per table, the catalog
    name and the row count.
    """
    buckets = buckets or bucket_count(spark, db[ORDER_ITEMS].count())
    return {t: save_laid_out(spark, t, db[t], target, buckets, database) for t in LAYOUT_TABLES}


def _as_text(col: str, dtype: str):
    c = F.col(col)
    if dtype == "timestamp":
        return utc_text_micros(c)
    return c.cast("string")


def column_statistics(df: DataFrame, table: str) -> DataFrame:
    """Exact per-column statistics of one table.

    Row count, null counts, min and max come from one plain aggregation; min/max
    are taken in the column's own type (strings compare by code point) and then
    written as text. Exact distinct counts of all columns come from one
    distinct-only aggregation, which Spark runs by expanding each row once per
    column and de-duplicating (column, value) pairs map-side before the shuffle.
    The two one-row results are joined per column.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[table].fields]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, _ in fields:
        aggs += [F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"),
                 F.min(name).alias(f"{name}__min"), F.max(name).alias(f"{name}__max")]
    per_column = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col("_rows").alias("row_count"),
                                    F.col(f"{name}__nulls").alias("null_count"),
                                    _as_text(f"{name}__min", dtype).alias("min_value"),
                                    _as_text(f"{name}__max", dtype).alias("max_value"))
                           for name, dtype in fields])
    summary = df.agg(*aggs).select(F.inline(per_column))
    names = [name for name, _ in fields]
    distinct = (df.agg(*[F.count_distinct(name).alias(name) for name in names])
                .unpivot([], names, "column_name", "distinct_count"))
    return (summary.join(distinct, "column_name")
            .select(F.lit(table).alias("table_name"), "column_name", "row_count", "null_count",
                    "distinct_count", "min_value", "max_value"))


def analyze(spark: SparkSession, names: list[str]) -> None:
    """Record the planner's statistics of catalog tables.

    ``ANALYZE TABLE ... FOR ALL COLUMNS`` stores row counts, sizes, min/max and
    distinct estimates where the optimizer reads them for join planning.
    """
    run_together([lambda n=n: spark.sql(f"ANALYZE TABLE {n} COMPUTE STATISTICS FOR ALL COLUMNS") for n in names])
