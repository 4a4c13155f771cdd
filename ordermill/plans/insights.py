"""Analyses of buying behaviour over stored shop tables, and the merging of customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import accounts, insights
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS
from ordermill.session import fresh_dir
from ordermill.sources.parallel import run_together
from ordermill.sources.scratch import Scratch
from ordermill.sources.tables import load_shop, table_path


def products_bought_together(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    return insights.products_bought_together(load_shop(spark, root, [ORDER_ITEMS, PRODUCTS]), min_orders)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return insights.customer_rfm_scores(load_shop(spark, root, [CUSTOMERS, ORDERS, ORDER_STATUSES, ORDER_ITEMS]))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return insights.customer_cohort_retention(load_shop(spark, root, [CUSTOMERS, ORDERS]))


def reconcile_line_prices(spark: SparkSession, root: str) -> DataFrame:
    return insights.reconcile_line_prices(load_shop(spark, root, [ORDER_ITEMS, PRODUCTS]))


def merge_customer_accounts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge accounts that share an email; write the remaining customers and the orders with their new buyers.

    ``target`` receives both tables and ``merged_accounts``, the list of merges that is
    returned. It is written first, and both tables follow from the written list.
    """
    target = target or fresh_dir(spark, "merged-accounts")
    db = load_shop(spark, root, [CUSTOMERS, ORDERS])
    listed = f"{target}/merged_accounts"
    with Scratch(spark, "account-links") as scratch:
        accounts.moved_orders(db[ORDERS], accounts.merged_accounts(db[CUSTOMERS], scratch)).write.mode("overwrite").parquet(listed)
    merged = spark.read.parquet(listed)
    run_together([
        lambda: accounts.without_merged(db[CUSTOMERS], merged).write.mode("overwrite").parquet(table_path(target, CUSTOMERS)),
        lambda: accounts.with_new_buyers(db[ORDERS], merged).write.mode("overwrite").parquet(table_path(target, ORDERS)),
    ])
    return merged
