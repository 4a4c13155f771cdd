"""Integrity jobs over stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import integrity
from ordermill.operators.keys import assign_ids as number_rows
from ordermill.operators.signups import conform_signups
from ordermill.schema import CUSTOMER_FEED, CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS
from ordermill.session import fresh_dir
from ordermill.sources.tables import load_shop, scan_table
from ordermill.sources.writers import write_tables


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(load_shop(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(load_shop(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(load_shop(spark, root))


def integrity_gate(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per rule, table and column.

    A load calls ``integrity.enforce`` on these rows, which fails when any count is
    above zero; see ``plans.storage.load_if_clean``.
    """
    return integrity.violation_counts(load_shop(spark, root))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return integrity.apply_defaults(scan_table(spark, root, CUSTOMER_FEED))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return conform_signups(scan_table(spark, root, CUSTOMER_FEED))


def highest_id(df: DataFrame) -> int:
    """Largest stored id, or 0 for an empty table (a single scalar on the driver)."""
    return int(df.agg(F.max("id")).first()[0] or 0)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense customer ids for the distinct sign-up seqs, after the highest existing id."""
    start = highest_id(scan_table(spark, root, CUSTOMERS, ["id"]))
    seqs = scan_table(spark, root, CUSTOMER_FEED, ["seq"]).distinct()
    return number_rows(seqs, ["seq"], "customer_id", start).select("seq", "customer_id")


def cascade_delete(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Delete every customer whose id is a multiple of 7, with their orders and lines.

    The remaining customers, orders and lines are written as new tables under
    ``target`` (a fresh working folder by default); the removed rows are returned.
    """
    db = load_shop(spark, root, [CUSTOMERS, ORDERS, ORDER_ITEMS])
    removed, remaining = integrity.cascade_delete(db)
    write_tables(remaining, target or fresh_dir(spark, "cascade-delete"), [CUSTOMERS, ORDERS, ORDER_ITEMS])
    return removed


def cascade_delete_orders(spark: SparkSession, root: str, target: str | None = None, status: str = "cancelled") -> DataFrame:
    """Delete the orders in one status with their lines, and nothing else.

    The remaining orders and lines are written as new tables under ``target`` (a
    fresh working folder by default); the removed rows are returned.
    """
    db = load_shop(spark, root, [ORDERS, ORDER_ITEMS])
    statuses = scan_table(spark, root, ORDER_STATUSES).where(F.col("name") == status)
    ids = [r.id for r in statuses.select("id").distinct().collect()]  # a fixed lookup of five rows
    removed, remaining = integrity.cascade_delete_orders(db, lambda orders: orders["status_id"].isin(ids))
    write_tables(remaining, target or fresh_dir(spark, "cascade-delete-orders"), [ORDERS, ORDER_ITEMS])
    return removed


def restricted_delete(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Delete the products whose id is a multiple of 7 unless order lines still use them.

    Returns the blocking lines. Only with no blocker is the product table, without
    the targets, written under ``target``.
    """
    db = load_shop(spark, root, [PRODUCTS, ORDER_ITEMS])
    blockers, remaining, deleted = integrity.restricted_delete(db, PRODUCTS)
    if deleted:
        write_tables(remaining, target or fresh_dir(spark, "restricted-delete"), [PRODUCTS])
    return blockers

