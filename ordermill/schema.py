"""Declared shape of the shop database: tables, types, keys and rules."""

from __future__ import annotations

from pyspark.sql import types as T

CATEGORIES = "shop_categories"
ORDER_STATUSES = "shop_order_statuses"
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
CUSTOMER_FEED = "shop_customer_feed"

MONEY = T.DecimalType(12, 2)
# Sums of money: wide enough for any realistic total, exact to the cent.
MONEY_SUM = T.DecimalType(38, 2)

SCHEMAS: dict[str, T.StructType] = {
    CATEGORIES: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    ORDER_STATUSES: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    CUSTOMERS: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    PRODUCTS: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("price", MONEY),
    ]),
    ORDERS: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
    ]),
    ORDER_ITEMS: T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]),
    CUSTOMER_FEED: T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]),
}

# The six tables of the database, parents before children.
SHOP_TABLES = [CATEGORIES, ORDER_STATUSES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS]
# The four tables that grow with the business.
GROWING_TABLES = [CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS]

# Declared foreign keys: (child table, key column, parent table). Parent key is `id`.
FOREIGN_KEYS = [
    (PRODUCTS, "category_id", CATEGORIES),
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDERS, "status_id", ORDER_STATUSES),
    (ORDER_ITEMS, "order_id", ORDERS),
    (ORDER_ITEMS, "product_id", PRODUCTS),
]

# Columns declared unique, besides every table's `id`.
UNIQUE_COLUMNS = [(CATEGORIES, "name"), (ORDER_STATUSES, "name"), (CUSTOMERS, "email")]

# Declared default of an omitted column.
DEFAULT_COUNTRY = "Estonia"

# The fixed order statuses; the id is the position in this list, from 1.
STATUS_NAMES = ["new", "paid", "shipped", "delivered", "cancelled"]
CANCELLED_STATUS_ID = 5
CANCELLED = "cancelled"


def unique_checks() -> list[tuple[str, str]]:
    """Every (table, column) pair declared unique: all ids, then the named columns."""
    return [(t, "id") for t in SHOP_TABLES] + UNIQUE_COLUMNS


def ddl(table: str) -> str:
    """Columns of a table as 'name type' pairs joined by ', '."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
