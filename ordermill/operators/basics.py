"""Single-purpose queries over the shop tables: projections, filters, joins,
aggregations, sorts and scalar columns, each as Spark's built-in operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermill.functions.money import cents, line_amount_sum, line_cents, mean_money, money_from_cents, percentage
from ordermill.functions.text import customer_label, email_key
from ordermill.functions.timefmt import iso_timestamp, month_key, utc_date
from ordermill.operators.joins import skew_join
from ordermill.operators.reports import growing_table_counts, join_totals
from ordermill.schema import (CANCELLED_STATUS_ID, CATEGORIES, ORDER_ITEMS,
                              ORDER_STATUSES, ORDERS, PRODUCTS)

Db = dict[str, DataFrame]


# -- aggregation ---------------------------------------------------------------

def orders_per_buyer_and_status(orders: DataFrame) -> DataFrame:
    """Stored order rows per (customer_id, status_id); nulls form their own groups."""
    return orders.groupBy("customer_id", "status_id").agg(F.count(F.lit(1)).alias("order_rows"))


def orders_per_year(orders: DataFrame) -> DataFrame:
    """Stored rows and distinct order ids per year of the order date."""
    return (orders.groupBy(F.year("order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("order_rows"), F.count_distinct("id").alias("distinct_orders")))


def units_per_product(db: Db) -> DataFrame:
    """Units sold per product id, shown with the product's stored name."""
    sold = db[ORDER_ITEMS].groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_qty"))
    names = db[PRODUCTS].select(F.col("id").alias("product_id"), "name")
    return sold.join(names, "product_id").select("product_id", "name", "total_qty")


def lines_per_order_with_total(items: DataFrame) -> DataFrame:
    """Stored lines per order_id, plus one grand-total row whose order_id is null, 0 on an empty table."""
    lines = F.count(F.lit(1)).alias("line_rows")
    total = items.agg(lines).select(F.lit(None).cast("long").alias("order_id"), "line_rows")
    return items.groupBy("order_id").agg(lines).unionByName(total)


def cancelled_per_buyer(orders: DataFrame) -> DataFrame:
    """Per customer_id: stored orders and cancelled ones (0, never null)."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.col("status_id") == CANCELLED_STATUS_ID).alias("cancelled_rows"))


def distinct_buyers_and_orders(orders: DataFrame) -> DataFrame:
    """Per status_id: exact distinct buyers and distinct order ids."""
    return orders.groupBy("status_id").agg(
        F.count_distinct("customer_id").alias("buyers"), F.count_distinct("id").alias("orders"))


def order_sums(items: DataFrame) -> DataFrame:
    """Per order_id: units and exact amount of its stored lines."""
    return items.groupBy("order_id").agg(
        F.sum("quantity").cast("long").alias("units"), line_amount_sum().alias("amount"))


def mean_order_value_per_status(db: Db) -> DataFrame:
    """Per status_id: distinct orders with lines and the mean of their order totals."""
    orders = db[ORDERS].select(F.col("id").alias("order_id"), "status_id")
    return (join_totals(orders, db[ORDER_ITEMS]).groupBy("status_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 mean_money(F.sum("order_cents"), F.count("order_cents")).alias("avg_order_value")))


def mean_unit_price_per_order(items: DataFrame) -> DataFrame:
    """Per order_id: mean of the non-null unit prices, rounded half up to cents."""
    return items.groupBy("order_id").agg(
        mean_money(F.sum(cents("unit_price")), F.count("unit_price")).alias("avg_unit_price"))


def status_shares(orders: DataFrame) -> DataFrame:
    """Per status_id: stored rows and their percentage of all stored order rows.

    The total is a window over the grouped result, one row per status id.
    """
    grouped = orders.groupBy("status_id").agg(F.count(F.lit(1)).alias("order_rows"))
    total = F.sum("order_rows").over(Window.partitionBy())
    return grouped.select("status_id", "order_rows", percentage(F.col("order_rows"), total).alias("share_pct"))


# -- sorts and limits ------------------------------------------------------------

def products_by_price(products: DataFrame) -> DataFrame:
    """All products, most expensive first, ties by id."""
    return products.orderBy(F.col("price").desc_nulls_last(), F.col("id").asc())


def top_buyers(orders: DataFrame, k: int = 20) -> DataFrame:
    """The k customer ids with the most stored order rows."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_rows"))
            .orderBy(F.col("order_rows").desc(), F.col("customer_id").asc())
            .limit(k))


def growing_counts(db: Db) -> DataFrame:
    """Row counts of the four growing tables, stacked and labelled."""
    return growing_table_counts(db)


# -- projections and filters -------------------------------------------------------

def contact_sheet(customers: DataFrame) -> DataFrame:
    """Customer contact columns, renamed."""
    return customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                            "email", "city")


def orders_in_status(orders: DataFrame, status_id: int = 1) -> DataFrame:
    return orders.where(F.col("status_id") == status_id)


def orders_not_in_status(orders: DataFrame, status_id: int = CANCELLED_STATUS_ID) -> DataFrame:
    return orders.where(F.col("status_id") != status_id)


def frequent_buyers(orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Customer ids with at least ``min_orders`` distinct orders, threshold included."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count_distinct("id").alias("order_count"))
            .where(F.col("order_count") >= min_orders))


def cancelled_flags(orders: DataFrame) -> DataFrame:
    """1 for cancelled orders, null (no else branch) for the rest."""
    return orders.select(F.col("id").alias("order_id"),
                         F.when(F.col("status_id") == CANCELLED_STATUS_ID, F.lit(1)).alias("cancelled_flag"))


# -- joins -------------------------------------------------------------------------

def orders_with_status(db: Db) -> DataFrame:
    """Orders with their status name; unknown statuses drop out."""
    statuses = F.broadcast(db[ORDER_STATUSES].select(F.col("id").alias("status_id"), F.col("name").alias("status")))
    return (db[ORDERS].join(statuses, "status_id")
            .select(F.col("id").alias("order_id"), "customer_id", "order_date", "status"))


def lines_with_order(db: Db) -> DataFrame:
    """Order lines with their order's buyer and date."""
    orders = db[ORDERS].select(F.col("id").alias("order_id"), "customer_id", "order_date")
    return (db[ORDER_ITEMS].select(F.col("id").alias("line_id"), "order_id")
            .join(orders, "order_id").select("line_id", "order_id", "customer_id", "order_date"))


def lines_with_product_and_category(db: Db) -> DataFrame:
    """Order lines with product and category names."""
    categories = F.broadcast(db[CATEGORIES].select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    products = db[PRODUCTS].select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_id")
    lines = db[ORDER_ITEMS].select(F.col("id").alias("line_id"), "product_id")
    return (skew_join(lines, products, "product_id").join(categories, "category_id")
            .select("line_id", "product_id", "product_name", "category"))


def orders_with_totals(db: Db) -> DataFrame:
    """Orders with their line count and exact total, through an aggregated subquery."""
    orders = db[ORDERS].select(F.col("id").alias("order_id"), "customer_id")
    return (join_totals(orders, db[ORDER_ITEMS])
            .select("order_id", "customer_id", "line_count",
                    money_from_cents(F.col("order_cents")).alias("order_total")))


# -- scalar columns ------------------------------------------------------------------

def line_amounts(items: DataFrame) -> DataFrame:
    return items.select(F.col("id").alias("line_id"), "order_id",
                        money_from_cents(line_cents(), DecimalType(22, 2)).alias("amount"))


def order_months(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"), month_key(F.col("order_date")).alias("month"))


def registration_text(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"), iso_timestamp(F.col("created_at")).alias("created_text"))


def registration_day(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"), utc_date(F.col("created_at")).alias("created_date"))


def customer_labels(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"), customer_label(F.col("name"), F.col("id")).alias("label"))


def lower_emails(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"), F.lower("email").alias("email_lower"))


# -- repeats -------------------------------------------------------------------------

def distinct_lines_with_copies(items: DataFrame) -> DataFrame:
    """Each distinct stored line once, with how many times it is stored."""
    cols = ["id", "order_id", "product_id", "quantity", "unit_price"]
    return items.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def shared_emails(customers: DataFrame) -> DataFrame:
    """Emails held by two or more customer ids once case and surrounding space are ignored."""
    return (customers.where(F.col("email").isNotNull())
            .groupBy(email_key(F.col("email")).alias("email_key"))
            .agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("ids") >= 2))
