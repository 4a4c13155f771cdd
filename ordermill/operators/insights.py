"""Analyses of buying behaviour: baskets, customer scores, retention and price changes.

Rows of orders and lines that share an id are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import cents, line_cents, money_from_cents, percentage
from ordermill.functions.timefmt import month_key, utc_date
from ordermill.operators.joins import deal_by_key, fits_broadcast, skew_join
from ordermill.operators.keys import assign_ids
from ordermill.schema import CANCELLED, CUSTOMERS, MONEY, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS
from ordermill.session import work_root
from ordermill.sources.parallel import run_together

Db = dict[str, DataFrame]
BASKET_PART = 64  # products of a basket that are paired in one place, about


# -- baskets ---------------------------------------------------------------------------

def baskets(db: Db) -> DataFrame:
    """The distinct products of each order that the catalogue holds: order_id, product_id."""
    known = db[PRODUCTS].select(F.col("id").alias("product_id")).distinct()
    held = skew_join(db[ORDER_ITEMS].select("order_id", "product_id"), known, "product_id", "left_semi")
    return deal_by_key(db[ORDER_ITEMS], (held, "order_id"))[0].distinct()


def basket_pairs(held: DataFrame, part: int = BASKET_PART, scan: DataFrame | None = None) -> DataFrame:
    """In how many baskets each pair of products stands: product_a < product_b, orders_together.

    A basket of more than ``part`` products is cut into parts, and each two parts are
    paired in a place of their own, so the pairs of one large basket come from many tasks.
    ``scan`` names the stored table that ``held`` was worked out from, whose rows are counted.
    """
    large = (held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts")).where("parts > 1"))
    dealt = (held.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("product_id"), "parts")))
    meets = dealt.select("order_id", "product_id", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    place = ["order_id", "low", "high"]
    scan = held if scan is None else scan
    meets = meets.select("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "product_id")
    met = deal_by_key(scan, (meets.repartition(*place), *place))[0].groupBy(*place).agg(F.collect_list(F.struct("product_id", "part")).alias("members"))
    paired = (met.select("low", "high", "members", F.explode("members").alias("one"))
              .select("one.product_id", F.explode(F.filter("members", lambda m: (m["product_id"] > F.col("one.product_id")) & (
                  (F.col("low") == F.col("high")) | (m["part"] != F.col("one.part"))))).alias("two")))
    paired = paired.select(F.col("product_id").alias("product_a"), F.col("two.product_id").alias("product_b"))
    return (deal_by_key(scan, (paired, "product_a", "product_b"))[0].groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("orders_together")))


def products_bought_together(db: Db, min_orders: int = 2) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` baskets, with their lift.

    Lift is how often the pair occurs over how often it would if the two were bought
    independently. Every order counts, whatever its status.
    """
    held = baskets(db)
    total = held.select(F.count_distinct("order_id")).scalar()
    # Pairs need products that are in enough baskets themselves.
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    if fits_broadcast(db[PRODUCTS].select("id", F.col("id").alias("orders"))):  # one row for each product at most
        alone = F.broadcast(alone)
    pairs = basket_pairs(held.join(alone, "product_id", "left_semi"), scan=db[ORDER_ITEMS]).where(F.col("orders_together") >= min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# -- customer scores -------------------------------------------------------------------

def buyer_values(db: Db) -> DataFrame:
    """Last order date, number of orders and spend of each customer with a counted order.

    An order counts when it has a line and a known status other than cancelled.
    """
    kept = F.broadcast(db[ORDER_STATUSES].where(F.col("name") != CANCELLED).select(F.col("id").alias("status_id")).distinct())
    orders = (db[ORDERS].join(kept, "status_id", "left_semi").select(F.col("id").alias("order_id"), "customer_id", "order_date")
              .dropDuplicates(["order_id"]))
    spent = (db[ORDER_ITEMS].dropDuplicates(["order_id", "id"]).groupBy("order_id").agg(F.sum(line_cents()).alias("order_cents")))
    buyers = (orders.join(spent, "order_id").groupBy("customer_id")
              .agg(F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders_count"), F.sum("order_cents").alias("spent_cents")))
    return buyers.join(db[CUSTOMERS].select(F.col("id").alias("customer_id")), "customer_id", "left_semi")


def fifths(rows: DataFrame, key: str, column: str, n: int) -> Column:
    """The score from 1 to 5 of each value of ``column`` among the ``n`` rows.

    The score is 1 + floor(5 * L / n), L being the rows with a smaller value and null the
    smallest of all. It rises where L reaches a fifth, two fifths and so on of the rows, that
    is just above the values at these places of the sorted column. Rows are numbered in
    order with range partitions, and only those four values reach the driver.
    """
    places = {-(-k * n // 5) for k in (1, 2, 3, 4)}
    sorted_rows = assign_ids(rows.select(column, key), [column, key], "place")
    limits = {r.place: r[column] for r in sorted_rows.where(F.col("place").isin(*places)).collect()}
    score = F.lit(1)
    for k in (1, 2, 3, 4):
        limit = limits[-(-k * n // 5)]
        above = F.col(column).isNotNull() if limit is None else F.coalesce(F.col(column) > F.lit(limit), F.lit(False))
        score = score + above.cast("int")
    return score


def customer_rfm_scores(db: Db) -> DataFrame:
    """Every buyer's recency, frequency and spend with a score from 1 to 5 for each."""
    work_root(db[CUSTOMERS].sparkSession)  # names a checkpoint folder where a local session has none
    buyers = buyer_values(db).checkpoint()
    n = buyers.count()
    columns = {"recency_score": "last_order_date", "frequency_score": "orders_count", "monetary_score": "spent_cents"}
    scores = run_together([lambda c=c: fifths(buyers, "customer_id", c, n) for c in columns.values()]) if n else [F.lit(1)] * 3
    return buyers.select("customer_id", "last_order_date", "orders_count", money_from_cents(F.col("spent_cents")).alias("total_spent"),
                         *[score.alias(name) for name, score in zip(columns, scores, strict=True)])


# -- retention -------------------------------------------------------------------------

def customer_cohort_retention(db: Db) -> DataFrame:
    """For each registration month, how many of its customers ordered in each later month.

    Every later month with any order has a row, with 0 where nobody of the cohort ordered.
    """
    joined = (db[CUSTOMERS].where(F.col("created_at").isNotNull()).groupBy(F.col("id").alias("customer_id"))
              .agg(month_key(utc_date(F.min("created_at"))).alias("cohort_month")))
    active = (db[ORDERS].where(F.col("order_date").isNotNull())
              .select("customer_id", month_key(F.col("order_date")).alias("order_month")).distinct())
    returning = (active.join(joined, "customer_id").where("order_month > cohort_month")
                 .groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("returning_customers")))
    months = active.select(F.collect_set("order_month")).scalar()  # one entry for each calendar month
    grid = (joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers")).withColumn("months", months)
            .select("cohort_month", "customers", F.explode("months").alias("order_month")).where("order_month > cohort_month"))
    found = F.coalesce("returning_customers", F.lit(0)).cast("long")
    return (grid.join(returning, ["cohort_month", "order_month"], "left")
            .select("cohort_month", "order_month", "customers", found.alias("returning_customers"),
                    percentage(found, F.col("customers")).alias("retention_pct")))


# -- prices ----------------------------------------------------------------------------

def reconcile_line_prices(db: Db) -> DataFrame:
    """Products with lines sold at another price than today's, and what that made in money.

    Lines are first summed for each product and price paid, so a best seller meets its
    catalogue row once for each price and not once for each line.
    """
    paid = (db[ORDER_ITEMS].where(F.col("unit_price").isNotNull()).dropDuplicates(["id"]).groupBy("product_id", "unit_price")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    products = db[PRODUCTS].select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.col("price").alias("current_price"))
    above, below = F.col("unit_price") > F.col("current_price"), F.col("unit_price") < F.col("current_price")
    differing = F.when(above | below, F.col("unit_price"))
    difference = F.when(above | below, F.col("units") * (cents("unit_price") - cents("current_price")))

    def lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    return (paid.join(products, "product_id").groupBy("product_id", "product_name", "current_price")
            .agg(F.sum("lines").alias("compared_lines"), lines(above).alias("lines_above"), lines(below).alias("lines_below"),
                 F.min(differing).cast(MONEY).alias("lowest_paid"), F.max(differing).cast(MONEY).alias("highest_paid"),
                 money_from_cents(F.sum(difference)).alias("amount_difference"))
            .where("lines_above + lines_below > 0"))
