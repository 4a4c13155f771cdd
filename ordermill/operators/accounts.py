"""Merging customer accounts that share an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import email_key
from ordermill.operators.components import linked_groups
from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import Scratch


def merged_accounts(customers: DataFrame, scratch: Scratch) -> DataFrame:
    """Accounts to merge: merged_id and kept_id, the smallest id of its group.

    Ids belong together when they share an email, case and surrounding white space aside,
    directly or through other ids. An id stored in several rows has all their emails. Blank
    and null emails link nobody. Every id is linked to the smallest one of each of its emails
    only, so an email on very many ids costs one link each. ``scratch`` holds the result.
    """
    held = (customers.select("id", email_key(F.col("email")).alias("email_key"))
            .where(F.col("id").isNotNull() & (F.col("email_key") != "")).distinct())
    least = held.groupBy("email_key").agg(F.min("id").alias("least_id"), F.max("id").alias("last_id")).where("least_id != last_id")
    links = skew_join(held, least, "email_key", scan=customers.select(email_key(F.col("email")).alias("email_key")))
    return (linked_groups(links.select("id", "least_id"), scratch).where("node != root")
            .select(F.col("node").alias("merged_id"), F.col("root").alias("kept_id")))


def moved_orders(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """``merged`` with orders_moved, the distinct orders of each merged account."""
    buyers = merged.select(F.col("merged_id").alias("customer_id"))
    moved = (skew_join(orders.select("id", "customer_id"), buyers, "customer_id")
             .groupBy(F.col("customer_id").alias("merged_id")).agg(F.count_distinct("id").alias("orders_moved")))
    return merged.join(moved, "merged_id", "left").select("merged_id", "kept_id", F.coalesce("orders_moved", F.lit(0)).cast("long").alias("orders_moved"))


def without_merged(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """The customer rows that stay."""
    return customers.join(merged.select(F.col("merged_id").alias("id")), "id", "left_anti").select(*customers.columns)


def with_new_buyers(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """The orders, those of merged accounts under the account that was kept; all else as stored."""
    buyers = merged.select(F.col("merged_id").alias("customer_id"), "kept_id")
    joined = skew_join(orders, buyers, "customer_id", "left")
    return joined.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*orders.columns)
