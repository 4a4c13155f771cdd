"""The shop's business reports.

Each report takes the database as a dict of DataFrames keyed by table name and
returns a lazy DataFrame. Joins are inner and all stored rows count, repeats
included. Where it changes nothing in the result, lines are aggregated per order or
per product before they meet another table, so the widest join sees one row per
key instead of one per line. Lookups (five statuses, a few dozen categories) are
fixed-size and broadcast; joins between growing tables are left to Spark, which
broadcasts a side only when its measured size is under the broadcast threshold and
otherwise sort-merges. Joins of lines or orders to products or customers salt
the hot keys (``operators.joins``), since one product or buyer can carry a large
share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import line_cents, mean_money, money_from_cents, percentage
from ordermill.functions.timefmt import month_key
from ordermill.operators.joins import deal_by_key, skew_join
from ordermill.schema import (CANCELLED, CATEGORIES, CUSTOMERS, GROWING_TABLES, ORDER_ITEMS,
                              ORDER_STATUSES, ORDERS, PRODUCTS, SHOP_TABLES)

Db = dict[str, DataFrame]


def _lookup(df: DataFrame) -> DataFrame:
    """A fixed-size lookup table, shipped whole to every task."""
    return F.broadcast(df)


def order_totals(items: DataFrame) -> DataFrame:
    """Per order_id of the lines: line count and exact total of quantity x unit price in cents.

    The total is null when no line has both values; repeated lines count again.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_cents()).alias("order_cents"),
    )


def join_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``orders``, which have an order_id, joined to the totals of their lines."""
    orders, items = deal_by_key(items, (orders, "order_id"), (items, "order_id"))
    return orders.join(order_totals(items), "order_id")


def pending_orders(db: Db, status: str = "new") -> DataFrame:
    """Orders in one status with the buyer's contact details, oldest first, then by id."""
    statuses = _lookup(db[ORDER_STATUSES].where(F.col("name") == status)
                       .select(F.col("id").alias("status_id"), F.col("name").alias("status")))
    orders = db[ORDERS].join(statuses, "status_id")
    customers = db[CUSTOMERS].select(F.col("id").alias("customer_id"),
                                     F.col("name").alias("customer_name"), "email", "city")
    return (skew_join(orders, customers, "customer_id", scan=db[ORDERS].select("customer_id"))
            .select(F.col("id").alias("order_id"), "customer_name", "email", "city",
                    "order_date", "status")
            .orderBy(F.col("order_date").asc_nulls_first(), F.col("order_id").asc()))


def _with_category(df: DataFrame, db: Db) -> DataFrame:
    """Attach product name and category name to rows keyed by product_id.

    The growing product table is joined first and the fixed-size category lookup
    after it; joining the two dimensions to each other first would make the
    planner's size estimate of that join the product of both sizes and could push
    it to ship the fact side instead.
    """
    categories = _lookup(db[CATEGORIES].select(F.col("id").alias("category_id"),
                                               F.col("name").alias("category")))
    products = db[PRODUCTS].select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                                   "category_id")
    return df.join(products, "product_id").join(categories, "category_id")


def category_revenue(db: Db) -> DataFrame:
    """Per category: distinct orders, units sold and revenue; revenue descending.

    The heavy aggregation groups on the numeric category id (the distinct count
    first groups on (category id, order id), both longs); names are attached to
    the one-row-per-category result by an inner join, which also drops lines of
    products without a valid category.
    """
    products = db[PRODUCTS].select(F.col("id").alias("product_id"), "category_id")
    lines = db[ORDER_ITEMS].select("order_id", "product_id", "quantity", line_cents().alias("amount"))
    per_category = (skew_join(lines, products, "product_id")
                    .groupBy("category_id")
                    .agg(F.count_distinct("order_id").alias("orders_count"),
                         F.sum("quantity").cast("long").alias("units_sold"),
                         money_from_cents(F.sum("amount")).alias("revenue")))
    categories = _lookup(db[CATEGORIES].select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    return (per_category.join(categories, "category_id")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc())
            .select("category", "orders_count", "units_sold", "revenue"))


def _units_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum(line_cents()).alias("revenue_cents"))


def top_products(db: Db, n: int = 10) -> DataFrame:
    """The n products (by id) with the most units sold, with category and revenue."""
    sold = _units_per_product(db[ORDER_ITEMS])
    return (_with_category(sold, db)
            .orderBy(F.col("units_sold").desc_nulls_last(), F.col("product_id").asc())
            .limit(n)
            .select("product_name", "category", "units_sold", money_from_cents(F.col("revenue_cents")).alias("revenue")))


def loyal_customers(db: Db, min_orders: int = 10, n: int = 20) -> DataFrame:
    """Customers with at least ``min_orders`` non-cancelled orders with lines, top n by spend.

    Groups are customer rows (id, name, email, city). Lines are summed per order and
    orders per customer id before the customers are joined; a customer row stored
    k times then contributes k times the id's spend, exactly as the row-level join.
    """
    kept = _lookup(db[ORDER_STATUSES].where(F.col("name") != CANCELLED)
                   .select(F.col("id").alias("status_id")))
    # One row per (order id, customer id) with its stored copies: distinct orders
    # per customer become a plain count, and the grouping on the order id already
    # places rows for the join with the per-order totals.
    orders, items = deal_by_key(db[ORDER_ITEMS], (db[ORDERS].join(kept, "status_id"), "id"), (db[ORDER_ITEMS], "order_id"))
    orders = orders.groupBy(F.col("id").alias("order_id"), "customer_id").agg(F.count(F.lit(1)).alias("order_copies"))
    per_customer = (orders.join(order_totals(items), "order_id")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.sum(F.col("order_cents") * F.col("order_copies")).alias("spent"))
                    .where(F.col("total_orders") >= min_orders))
    customers = (db[CUSTOMERS]
                 .groupBy(F.col("id").alias("customer_id"), "name", "email", "city")
                 .agg(F.count(F.lit(1)).alias("copies")))
    return (customers.join(per_customer, "customer_id")
            .select("customer_id", "name", "email", "city", "total_orders",
                    money_from_cents(F.col("spent") * F.col("copies")).alias("total_spent"))
            .orderBy(F.col("total_spent").desc_nulls_last(), "customer_id", "name", "email", "city")
            .limit(n))


def monthly_cancellation_rate(db: Db) -> DataFrame:
    """Per 'YYYY-MM' of the order date: orders, cancellations and their percentage."""
    statuses = _lookup(db[ORDER_STATUSES].select(F.col("id").alias("status_id"),
                                                 (F.col("name") == CANCELLED).alias("is_cancelled")))
    return (db[ORDERS].join(statuses, "status_id")
            .groupBy(month_key(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(F.col("is_cancelled")).alias("cancelled_orders"))
            .select("month", "total_orders", "cancelled_orders",
                    percentage(F.col("cancelled_orders"), F.col("total_orders")).alias("cancel_rate_pct"))
            .orderBy(F.col("month").asc_nulls_first()))


def country_order_value(db: Db) -> DataFrame:
    """Per stored country: distinct buyers, distinct orders and mean order value.

    Orders with totals are summed per customer id first. An order id belongs to one
    customer id, so distinct orders add up across customer ids; a customer row
    stored k times for one country weighs the id's order totals k times in the mean.
    """
    per_customer = (join_totals(db[ORDERS].select(F.col("id").alias("order_id"), "customer_id"), db[ORDER_ITEMS])
                    .groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("orders"),
                         F.sum("order_cents").alias("total"),
                         F.count("order_cents").alias("totals")))
    customers = (db[CUSTOMERS].groupBy(F.col("id").alias("customer_id"), "country")
                 .agg(F.count(F.lit(1)).alias("copies")))
    return (customers.join(per_customer, "customer_id")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("customers_count"),
                 F.sum("orders").cast("long").alias("orders_count"),
                 F.sum(F.col("total") * F.col("copies")).alias("total"),
                 F.sum(F.col("totals") * F.col("copies")).alias("totals"))
            .select("country", "customers_count", "orders_count",
                    mean_money(F.col("total"), F.col("totals")).alias("avg_order_value"))
            .orderBy(F.col("orders_count").desc(), F.col("country").asc_nulls_first()))


def best_sellers(db: Db, n: int = 5) -> DataFrame:
    """The n products (by id) with the most units sold: name and units."""
    sold = db[ORDER_ITEMS].groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_qty"))
    products = db[PRODUCTS].select(F.col("id").alias("product_id"), "name")
    return (sold.join(products, "product_id")
            .orderBy(F.col("total_qty").desc_nulls_last(), F.col("product_id").asc())
            .limit(n)
            .select("name", "total_qty"))


def labelled_counts(db: Db, labels: list[tuple[str, str]], label_col: str, count_col: str) -> DataFrame:
    """Stored row count of each (label, table), stacked in the given order, duplicates kept."""
    parts = [db[table].agg(F.count(F.lit(1)).alias(count_col))
             .select(F.lit(i).alias("_pos"), F.lit(label).alias(label_col), count_col)
             for i, (label, table) in enumerate(labels)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.orderBy("_pos").drop("_pos")


def table_row_counts(db: Db) -> DataFrame:
    """Stored rows of each of the six shop tables, parents first."""
    return labelled_counts(db, [(t, t) for t in SHOP_TABLES], "table_name", "row_count")


def growing_table_counts(db: Db) -> DataFrame:
    """Stored rows of the four growing tables, labelled without the table prefix."""
    labels = [(t.removeprefix("shop_"), t) for t in GROWING_TABLES]
    return labelled_counts(db, labels, "tbl", "n")


REPORTS = {
    "pending_orders": pending_orders,
    "category_revenue": category_revenue,
    "top_products": top_products,
    "loyal_customers": loyal_customers,
    "monthly_cancellation_rate": monthly_cancellation_rate,
    "country_order_value": country_order_value,
    "best_sellers": best_sellers,
}
