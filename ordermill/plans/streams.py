"""Streaming jobs over stored shop tables, each run until all arrived data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import CATEGORIES, CUSTOMER_FEED, CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS, SCHEMAS
from ordermill.session import fresh_dir
from ordermill.sources.blocks import read_blocks
from ordermill.sources.tables import scan_table, stream_path
from ordermill.streaming import boards, sales, signups


def stream_product_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running units, lines and revenue per product over the arriving order lines."""
    work = work or fresh_dir(spark, "product-sales")
    boards.run_product_sales(spark, stream_path(root, ORDER_ITEMS), f"{work}/board", f"{work}/checkpoint")
    return boards.product_sales(spark, f"{work}/board", scan_table(spark, root, PRODUCTS))


def stream_monthly_cancellations(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-month order and cancellation counts over the arriving orders."""
    work = work or fresh_dir(spark, "monthly-cancellations")
    boards.run_monthly_cancellations(spark, stream_path(root, ORDERS), scan_table(spark, root, ORDER_STATUSES),
                                     f"{work}/board", f"{work}/checkpoint")
    return boards.monthly_cancellations(spark, f"{work}/board")


def maintain_monthly_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Monthly sales for each category, corrected by every order and line that has arrived."""
    work = work or fresh_dir(spark, "monthly-sales")
    sales.run_monthly_sales(spark, stream_path(root, ORDERS), stream_path(root, ORDER_ITEMS), scan_table(spark, root, PRODUCTS),
                            f"{work}/sales", f"{work}/checkpoint")
    return sales.monthly_sales(spark, f"{work}/sales", scan_table(spark, root, CATEGORIES))


def ingest_customer_signups(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """New customers from the arriving sign-up feed; rejects go to a quarantine folder."""
    work = work or fresh_dir(spark, "signups")
    return signups.ingest(spark, stream_path(root, CUSTOMER_FEED), scan_table(spark, root, CUSTOMERS),
                          f"{work}/customers", f"{work}/checkpoint")


def merge_orders_by_id(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge arriving order batches into a stored order table on the order id."""
    work = work or fresh_dir(spark, "merge-orders")
    target = f"{work}/{ORDERS}"
    signups.merge_stream(spark, stream_path(root, ORDERS), SCHEMAS[ORDERS], target, f"{work}/checkpoint")
    return read_blocks(spark, target, SCHEMAS[ORDERS]).select(*SCHEMAS[ORDERS].fieldNames())
