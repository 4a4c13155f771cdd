"""Live boards: running product sales and monthly cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import line_cents, money_from_cents, percentage
from ordermill.functions.timefmt import month_key
from ordermill.schema import CANCELLED, ORDER_ITEMS, ORDERS, SCHEMAS


def _overwrite_board(board: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole state; replacing the board makes a
        # replayed micro-batch harmless.
        batch.write.mode("overwrite").parquet(board)
    return write


def _run(stream_df: DataFrame, board: str, checkpoint: str) -> None:
    query = (stream_df.writeStream.outputMode("complete")
             .foreachBatch(_overwrite_board(board))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_product_sales(spark: SparkSession, lines_source: str, board: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Process every line that has arrived so far into running per-product totals."""
    reader = spark.readStream.schema(SCHEMAS[ORDER_ITEMS])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(lines_source)
    totals = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_cents()).alias("revenue_cents"))
    _run(totals, board, checkpoint)


def product_sales(spark: SparkSession, board: str, products: DataFrame) -> DataFrame:
    """The board with product names; null name for a product missing from the catalogue."""
    names = products.select(F.col("id").alias("product_id"), "name").dropDuplicates(["product_id"])
    return (spark.read.parquet(board).join(names, "product_id", "left")
            .select("product_id", "name", "lines", "units", money_from_cents(F.col("revenue_cents")).alias("revenue")))


def run_monthly_cancellations(spark: SparkSession, orders_source: str, statuses: DataFrame, board: str,
                              checkpoint: str, files_per_batch: int | None = None) -> None:
    """Process every order that has arrived so far into per-month counts.

    No watermark: a late order updates its month, and the state holds one row per
    month, which stays small.
    """
    reader = spark.readStream.schema(SCHEMAS[ORDERS])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    orders = reader.parquet(orders_source)
    lookup = F.broadcast(statuses.select(F.col("id").alias("status_id"),
                                         (F.col("name") == CANCELLED).alias("is_cancelled")))
    counts = (orders.join(lookup, "status_id")
              .groupBy(month_key(F.col("order_date")).alias("month"))
              .agg(F.count(F.lit(1)).alias("total_orders"),
                   F.count_if(F.col("is_cancelled")).alias("cancelled_orders")))
    _run(counts, board, checkpoint)


def monthly_cancellations(spark: SparkSession, board: str) -> DataFrame:
    return (spark.read.parquet(board)
            .select("month", "total_orders", "cancelled_orders",
                    percentage(F.col("cancelled_orders"), F.col("total_orders")).alias("cancel_rate_pct"))
            .orderBy(F.col("month").asc_nulls_first()))
