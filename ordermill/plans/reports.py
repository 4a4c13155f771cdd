"""The business reports over stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import reports
from ordermill.schema import (CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS,
                              PRODUCTS, SHOP_TABLES)
from ordermill.sources.tables import load_shop


def pending_orders(spark: SparkSession, root: str, status: str = "new") -> DataFrame:
    return reports.pending_orders(load_shop(spark, root, [ORDERS, CUSTOMERS, ORDER_STATUSES]), status)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_revenue(load_shop(spark, root, [ORDER_ITEMS, PRODUCTS, CATEGORIES]))


def top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return reports.top_products(load_shop(spark, root, [ORDER_ITEMS, PRODUCTS, CATEGORIES]), n)


def loyal_customers(spark: SparkSession, root: str, min_orders: int = 10, n: int = 20) -> DataFrame:
    db = load_shop(spark, root, [CUSTOMERS, ORDERS, ORDER_STATUSES, ORDER_ITEMS])
    return reports.loyal_customers(db, min_orders, n)


def monthly_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_cancellation_rate(load_shop(spark, root, [ORDERS, ORDER_STATUSES]))


def country_order_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_order_value(load_shop(spark, root, [CUSTOMERS, ORDERS, ORDER_ITEMS]))


def best_sellers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return reports.best_sellers(load_shop(spark, root, [ORDER_ITEMS, PRODUCTS]), n)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_row_counts(load_shop(spark, root, SHOP_TABLES))
