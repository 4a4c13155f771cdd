"""Single-operator queries over stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import basics
from ordermill.schema import (CATEGORIES, CUSTOMERS, GROWING_TABLES, ORDER_ITEMS, ORDER_STATUSES,
                              ORDERS, PRODUCTS)
from ordermill.sources.tables import load_shop, scan_table


def _t(spark: SparkSession, root: str, table: str) -> DataFrame:
    return scan_table(spark, root, table)


def group_by_keys(spark: SparkSession, root: str) -> DataFrame:
    return basics.orders_per_buyer_and_status(_t(spark, root, ORDERS))


def group_by_expression(spark: SparkSession, root: str) -> DataFrame:
    return basics.orders_per_year(_t(spark, root, ORDERS))


def group_dependent_column(spark: SparkSession, root: str) -> DataFrame:
    return basics.units_per_product(load_shop(spark, root, [ORDER_ITEMS, PRODUCTS]))


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    return basics.lines_per_order_with_total(_t(spark, root, ORDER_ITEMS))


def agg_count_conditional(spark: SparkSession, root: str) -> DataFrame:
    return basics.cancelled_per_buyer(_t(spark, root, ORDERS))


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    return basics.distinct_buyers_and_orders(_t(spark, root, ORDERS))


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    return basics.order_sums(_t(spark, root, ORDER_ITEMS))


def agg_avg_of_sums(spark: SparkSession, root: str) -> DataFrame:
    return basics.mean_order_value_per_status(load_shop(spark, root, [ORDER_ITEMS, ORDERS]))


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    return basics.products_by_price(_t(spark, root, PRODUCTS))


def top_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return basics.top_buyers(_t(spark, root, ORDERS), k)


def union_all(spark: SparkSession, root: str) -> DataFrame:
    return basics.growing_counts(load_shop(spark, root, GROWING_TABLES))


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    return basics.contact_sheet(_t(spark, root, CUSTOMERS))


def filter_equal(spark: SparkSession, root: str, status_id: int = 1) -> DataFrame:
    return basics.orders_in_status(_t(spark, root, ORDERS), status_id)


def filter_not_equal(spark: SparkSession, root: str, status_id: int = 5) -> DataFrame:
    return basics.orders_not_in_status(_t(spark, root, ORDERS), status_id)


def filter_having(spark: SparkSession, root: str, min_orders: int = 10) -> DataFrame:
    return basics.frequent_buyers(_t(spark, root, ORDERS), min_orders)


def case_when(spark: SparkSession, root: str) -> DataFrame:
    return basics.cancelled_flags(_t(spark, root, ORDERS))


def join_lookup(spark: SparkSession, root: str) -> DataFrame:
    return basics.orders_with_status(load_shop(spark, root, [ORDERS, ORDER_STATUSES]))


def join_equi(spark: SparkSession, root: str) -> DataFrame:
    return basics.lines_with_order(load_shop(spark, root, [ORDER_ITEMS, ORDERS]))


def join_multiway(spark: SparkSession, root: str) -> DataFrame:
    return basics.lines_with_product_and_category(load_shop(spark, root, [ORDER_ITEMS, PRODUCTS, CATEGORIES]))


def join_derived(spark: SparkSession, root: str) -> DataFrame:
    return basics.orders_with_totals(load_shop(spark, root, [ORDERS, ORDER_ITEMS]))


def line_amount(spark: SparkSession, root: str) -> DataFrame:
    return basics.line_amounts(_t(spark, root, ORDER_ITEMS))


def percentage(spark: SparkSession, root: str) -> DataFrame:
    return basics.status_shares(_t(spark, root, ORDERS))


def round_money(spark: SparkSession, root: str) -> DataFrame:
    return basics.mean_unit_price_per_order(_t(spark, root, ORDER_ITEMS))


def month_key(spark: SparkSession, root: str) -> DataFrame:
    return basics.order_months(_t(spark, root, ORDERS))


def iso_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return basics.registration_text(_t(spark, root, CUSTOMERS))


def timestamp_to_date(spark: SparkSession, root: str) -> DataFrame:
    return basics.registration_day(_t(spark, root, CUSTOMERS))


def string_concat(spark: SparkSession, root: str) -> DataFrame:
    return basics.customer_labels(_t(spark, root, CUSTOMERS))


def string_lower(spark: SparkSession, root: str) -> DataFrame:
    return basics.lower_emails(_t(spark, root, CUSTOMERS))


def scan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Read the order table with its declared schema."""
    return _t(spark, root, ORDERS)


def dedupe_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    return basics.distinct_lines_with_copies(_t(spark, root, ORDER_ITEMS))


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return basics.shared_emails(_t(spark, root, CUSTOMERS))
