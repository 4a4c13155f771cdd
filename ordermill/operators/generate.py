"""Deterministic generation of a synthetic shop database, keyed by given ids.

Every value is a function of (seed, column tag, row key) through
``functions.draws``, so the same ids give identical rows on any cluster,
partitioning or row order. Foreign keys are drawn as a uniform position among the
parent's distinct ids and resolved by a join on that position, so every generated
key exists in its parent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import draws
from ordermill.functions.vocab import (ABROAD_PLACES, EMAIL_DOMAINS, FIRST_NAMES, HOME_COUNTRY,
                                       HOME_TOWNS, LAST_NAMES, PRODUCT_ADJECTIVES,
                                       PRODUCT_MATERIALS, PRODUCT_NOUNS)
from ordermill.operators.keys import assign_ids, number_sorted, range_sorted

SEED = draws.DEFAULT_SEED
# The shop's time span: from 2022-01-01 up to, not including, 2026-06-14 (UTC).
SPAN_START = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
SPAN_END = dt.datetime(2026, 6, 14, tzinfo=dt.timezone.utc)
SPAN_DAYS = (SPAN_END - SPAN_START).days
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
SPAN_START_MICROS = (SPAN_START - _EPOCH) // dt.timedelta(microseconds=1)
SPAN_END_MICROS = (SPAN_END - _EPOCH) // dt.timedelta(microseconds=1)
SPAN_START_DAY = (SPAN_START - _EPOCH).days

# Status weights for ids 1-5: new, paid, shipped, delivered, cancelled.
STATUS_WEIGHTS = [0.05, 0.15, 0.15, 0.60, 0.05]
HOME_SHARE = 0.7
N_CATEGORIES = 12
LINES_MIN, LINES_MAX = 2, 4
QUANTITY_MIN, QUANTITY_MAX = 1, 5


def draw(seed: int, tag: str, *keys: Column | str) -> Column:
    return draws.seeded_draw(seed, tag, *keys)


def home_or_abroad(seed: int, key: Column | str, p: float = HOME_SHARE, tag: str = "home") -> tuple[Column, Column, Column]:
    """One flip per key choosing the source of both city and country.

    Returns (is_home, city, country): a home town and the home country, or a
    foreign town with its own country.
    """
    is_home = draws.coin_flip(draw(seed, tag, key), p)
    home_town = draws.pick_vocabulary(draw(seed, f"{tag}_town", key), HOME_TOWNS)
    place_index = draws.uniform_int(draw(seed, f"{tag}_abroad", key), 1, len(ABROAD_PLACES)).cast("int")
    places = F.array(*[F.struct(F.lit(c).alias("country"), F.lit(t).alias("city")) for c, t in ABROAD_PLACES])
    place = F.element_at(places, place_index)
    city = F.when(is_home, home_town).otherwise(place.getField("city"))
    country = F.when(is_home, F.lit(HOME_COUNTRY)).otherwise(place.getField("country"))
    return is_home, city, country


def created_instant(seed: int, key: Column | str, tag: str = "created") -> Column:
    return draws.uniform_timestamp(draw(seed, tag, key), SPAN_START_MICROS, SPAN_END_MICROS)


def product_price(seed: int, key: Column | str) -> Column:
    return draws.skewed_price(draw(seed, "price_a", key), draw(seed, "price_b", key))


def order_status(seed: int, key: Column | str) -> Column:
    return draws.weighted_choice(draw(seed, "status", key), STATUS_WEIGHTS)


def generate_customers(ids: DataFrame, seed: int = SEED) -> DataFrame:
    """A customer row per ``id`` (ids distinct): names, a unique lower-case email, home or abroad, registration time."""
    key = F.col("id")
    first = draws.pick_vocabulary(draw(seed, "first_name", key), FIRST_NAMES)
    last = draws.pick_vocabulary(draw(seed, "last_name", key), LAST_NAMES)
    domain = draws.pick_vocabulary(draw(seed, "domain", key), EMAIL_DOMAINS)
    _, city, country = home_or_abroad(seed, key)
    return ids.select(
        key.alias("id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("."), key.cast("string"), F.lit("@"), domain)).alias("email"),
        city.alias("city"),
        country.alias("country"),
        created_instant(seed, key).alias("created_at"),
    )


def generate_products(ids: DataFrame, seed: int = SEED) -> DataFrame:
    """A catalogue row per ``id`` (ids distinct): a three-word name, a uniform category 1-12, a skewed price."""
    key = F.col("id")
    name = F.concat_ws(" ",
                       draws.pick_vocabulary(draw(seed, "adjective", key), PRODUCT_ADJECTIVES),
                       draws.pick_vocabulary(draw(seed, "material", key), PRODUCT_MATERIALS),
                       draws.pick_vocabulary(draw(seed, "noun", key), PRODUCT_NOUNS))
    return ids.select(
        key.alias("id"), name.alias("name"),
        draws.uniform_int(draw(seed, "category", key), 1, N_CATEGORIES).alias("category_id"),
        product_price(seed, key).alias("price"),
    )


def positions(ids: DataFrame, id_col: str = "id") -> tuple[DataFrame, int]:
    """Distinct ids numbered 1..n in id order, and n (one scalar on the driver)."""
    distinct = ids.select(F.col(id_col).alias("ref_id")).distinct()
    numbered = assign_ids(distinct, ["ref_id"], "position")
    return numbered, distinct.count()


def generate_orders(order_ids: DataFrame, customer_ids: DataFrame | None, seed: int = SEED,
                    customer_count: int | None = None) -> DataFrame:
    """An order row per ``id`` (ids distinct): a uniform existing customer, a weighted status, a uniform day.

    With ``customer_count`` the customer ids are taken to be exactly 1..count and
    the draw is the id itself; otherwise the distinct ``customer_ids`` are numbered
    and the drawn position is joined back to its id.
    """
    key = F.col("id")
    status = order_status(seed, key).cast("long").alias("status_id")
    day = draws.uniform_day(draw(seed, "order_date", key), SPAN_START_DAY, SPAN_DAYS).alias("order_date")
    if customer_count is not None:
        customer = draws.uniform_int(draw(seed, "customer", key), 1, max(customer_count, 1))
        return order_ids.select(key.alias("id"), customer.alias("customer_id"), status, day)
    customers, n_customers = positions(customer_ids)
    orders = order_ids.select(
        key.alias("id"),
        draws.uniform_int(draw(seed, "customer", key), 1, max(n_customers, 1)).alias("position"),
        status, day)
    return (orders.join(customers, "position")
            .select("id", F.col("ref_id").alias("customer_id"), "status_id", "order_date"))


def explode_lines(ranged_orders: DataFrame, seed: int = SEED) -> DataFrame:
    """Two to four numbered lines per order of a range-partitioned, sorted order-id column.

    Lines are exploded inside each partition, so they are already in (order, line)
    order and get dense ids without shuffling the lines themselves.
    """
    count = draws.uniform_int(draw(seed, "line_count", "order_id"), LINES_MIN, LINES_MAX).cast("int")
    lines = ranged_orders.select("order_id", F.explode(F.sequence(F.lit(1), count)).alias("line_no"))
    lines = number_sorted(lines, "id")
    return lines.select(
        "id", "order_id", "line_no",
        draws.uniform_int(draw(seed, "quantity", "order_id", "line_no"), QUANTITY_MIN, QUANTITY_MAX)
        .cast("int").alias("quantity"))


def generate_order_items(order_ids: DataFrame, products: DataFrame, seed: int = SEED) -> DataFrame:
    """Two to four lines per order id (ids distinct), ids dense in (order id, line number) order.

    Only the order ids are range-partitioned and sorted. Products are resolved by a
    uniform position among their distinct ids; the unit price is that product's price.
    """
    numbered_products, n_products = positions(products)
    prices = (products.select(F.col("id").alias("ref_id"), "price").dropDuplicates(["ref_id"])
              .join(numbered_products, "ref_id"))
    ranged = range_sorted(order_ids.select(F.col("id").alias("order_id")), ["order_id"])
    lines = explode_lines(ranged, seed).select(
        "id", "order_id", "quantity",
        draws.uniform_int(draw(seed, "product", "order_id", "line_no"), 1, max(n_products, 1)).alias("position"))
    return (lines.join(prices, "position")
            .select("id", "order_id", F.col("ref_id").alias("product_id"), "quantity",
                    F.col("price").alias("unit_price")))


def generate_dense_order_items(ranged_orders: DataFrame, product_count: int, seed: int = SEED) -> DataFrame:
    """Lines for orders whose products are exactly ids 1..product_count generated with ``seed``.

    The product id is the drawn position and the unit price is recomputed from the
    product's own price draw, so no join with the catalogue is needed.
    """
    lines = explode_lines(ranged_orders, seed)
    product = draws.uniform_int(draw(seed, "product", "order_id", "line_no"), 1, max(product_count, 1))
    return lines.select("id", "order_id", product.alias("product_id"), "quantity",
                        product_price(seed, product).alias("unit_price"))
