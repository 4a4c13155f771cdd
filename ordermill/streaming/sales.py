"""A stored table of monthly sales for each category, kept current while orders and lines arrive.

Sales join two growing tables, and either side can be late. So what arrives is stored, and
each batch looks only at the orders it touches: what they added to their months before, and
what they add now. The difference corrects the monthly table, which is written as a new
version. A batch that is repeated after a stop writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import line_cents, money_from_cents
from ordermill.functions.timefmt import month_key
from ordermill.operators.joins import deal_by_key, skew_join
from ordermill.schema import ORDER_ITEMS, ORDERS, SCHEMAS
from ordermill.sources import fs
from ordermill.sources.blocks import BATCH, BLOCK, IDS_PER_BLOCK, id_block, read_blocks, touched, write_blocks

KEYS = ["month", "category_id"]
# Sums, and how many values are behind them: a sum over no values is null.
FIGURES = ["orders_count", "units", "units_known", "cents", "cents_known"]


def _figures(lines: DataFrame, counts: Column) -> list[Column]:
    """What one order adds to a month and category, over the lines for which ``counts`` is true."""
    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, value)), F.lit(0)).cast("long")

    amount = line_cents()
    return [F.max(F.when(counts, 1).otherwise(0)).cast("long").alias("orders_count"),
            total(F.col("quantity")).alias("units"), total(F.col("quantity").isNotNull().cast("long")).alias("units_known"),
            total(amount).alias("cents"), total(amount.isNotNull().cast("long")).alias("cents_known")]


def corrections(orders: DataFrame, lines: DataFrame, products: DataFrame, since: int = 0) -> DataFrame:
    """What the rows of batch ``since`` change in the monthly table: month, category_id and figures.

    ``orders`` and ``lines`` hold all rows of the touched orders, each with the batch it came
    in. Rows that share an id are copies; the first to arrive counts. A line counts from the
    batch on in which both it and its order are there.
    """
    placed = orders.groupBy(F.col("id").alias("order_id"), month_key(F.col("order_date")).alias("month")).agg(F.min(BATCH).alias("placed_in"))
    bought = lines.groupBy("order_id", "id", "product_id", "quantity", "unit_price").agg(F.min(BATCH).alias("listed_in"))
    sold = bought.join(placed, "order_id").withColumn("complete_in", F.greatest("placed_in", "listed_in"))
    categories = products.select(F.col("id").alias("product_id"), "category_id").where("category_id IS NOT NULL")
    known = skew_join(sold, categories, "product_id", scan=lines)
    per_order = known.groupBy("order_id", *KEYS).agg(
        F.struct(*_figures(known, F.lit(True))).alias("now"), F.struct(*_figures(known, F.col("complete_in") < since)).alias("before"))
    return per_order.groupBy(*KEYS).agg(*[F.sum(F.col(f"now.{f}") - F.col(f"before.{f}")).alias(f) for f in FIGURES])


def _versions(spark: SparkSession, store: str) -> list[int]:
    """Complete versions of the monthly table, oldest first."""
    names = fs.list_names(spark, f"{store}/monthly")
    return sorted(int(n.split("-")[1]) for n in names if n.startswith("version-") and fs.exists(spark, f"{store}/monthly/{n}/_SUCCESS"))


def add_batch(spark: SparkSession, store: str, orders: DataFrame, lines: DataFrame, products: DataFrame, batch: int,
              ids_per_block: int = IDS_PER_BLOCK) -> None:
    """Store a batch of orders and lines and write the monthly table that follows from it.

    Batches are numbered upwards; repeating the last one changes nothing. ``products`` must
    give a product the same category in every batch.
    """
    arrived = {ORDERS: orders.withColumn(BLOCK, id_block("id", ids_per_block)),
               ORDER_ITEMS: lines.withColumn(BLOCK, id_block("order_id", ids_per_block))}
    keys = {ORDERS: "id", ORDER_ITEMS: "order_id"}
    for table, rows in arrived.items():
        write_blocks(rows, f"{store}/{table}/{BATCH}={batch}", "overwrite")
    new = {t: read_blocks(spark, f"{store}/{t}", SCHEMAS[t], batches=True).where(F.col(BATCH) == batch) for t in arrived}
    blocks = touched(*new.values())
    ids = new[ORDERS].select(F.col("id").alias("touched_id")).unionByName(new[ORDER_ITEMS].select(F.col("order_id").alias("touched_id")))
    all_rows = {t: read_blocks(spark, f"{store}/{t}", SCHEMAS[t], blocks, batches=True).where(F.col(BATCH) <= batch) for t in arrived}
    *dealt, ids = deal_by_key(all_rows[ORDER_ITEMS], *[(rows, keys[t]) for t, rows in all_rows.items()], (ids, "touched_id"))
    stored = {t: rows.join(ids.distinct(), F.col(keys[t]) == F.col("touched_id"), "left_semi") for t, rows in zip(all_rows, dealt, strict=True)}
    changes = corrections(stored[ORDERS], stored[ORDER_ITEMS], products, batch)
    earlier = [v for v in _versions(spark, store) if v < batch]
    if earlier:
        changes = changes.unionByName(spark.read.parquet(f"{store}/monthly/version-{earlier[-1]}"))
    monthly = changes.groupBy(*KEYS).agg(*[F.sum(f).alias(f) for f in FIGURES])
    monthly.coalesce(1).write.mode("overwrite").parquet(f"{store}/monthly/version-{batch}")


def run_monthly_sales(spark: SparkSession, orders_source: str, lines_source: str, products: DataFrame, store: str, checkpoint: str,
                      files_per_batch: int | None = None, ids_per_block: int = IDS_PER_BLOCK) -> None:
    """Bring the stored monthly table up to date with every order and line that has arrived."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def source(table: str, path: str) -> DataFrame:
        rows = F.struct(*SCHEMAS[table].fieldNames())
        return reader.schema(SCHEMAS[table]).parquet(path).select(
            *[(rows if t == table else F.lit(None).cast(SCHEMAS[t])).alias(t) for t in (ORDERS, ORDER_ITEMS)])

    def process(batch: DataFrame, number: int) -> None:
        orders, lines = (batch.where(F.col(t).isNotNull()).select(f"{t}.*") for t in (ORDERS, ORDER_ITEMS))
        add_batch(spark, store, orders, lines, products, number, ids_per_block)

    (source(ORDERS, orders_source).unionByName(source(ORDER_ITEMS, lines_source)).writeStream.foreachBatch(process)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def monthly_sales(spark: SparkSession, store: str, categories: DataFrame) -> DataFrame:
    """The current monthly table with category names."""
    latest = spark.read.parquet(f"{store}/monthly/version-{_versions(spark, store)[-1]}")
    names = F.broadcast(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    return (latest.join(names, "category_id").where("orders_count > 0")
            .select("month", "category_id", "category", "orders_count", F.when(F.col("units_known") > 0, F.col("units")).alias("units_sold"),
                    F.when(F.col("cents_known") > 0, money_from_cents(F.col("cents"))).alias("revenue")))
