"""Generation jobs keyed by the ids of stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions import draws
from ordermill.operators import generate as gen
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.sources.tables import scan_table

SEED = draws.DEFAULT_SEED
# Word list of the vocabulary pick.
TEST_WORDS = ["lamp", "chair", "kettle", "scarf", "mug", "shelf", "clock", "vase"]


def _ids(spark: SparkSession, root: str, table: str) -> DataFrame:
    return scan_table(spark, root, table, ["id"]).distinct()


def seeded_draw(spark: SparkSession, root: str, seed: int = SEED, tag: str = "draw") -> DataFrame:
    return _ids(spark, root, ORDERS).select("id", draws.seeded_draw(seed, tag, "id").alias("draw"))


def uniform_int(spark: SparkSession, root: str, lo: int = 1, hi: int = 5, seed: int = SEED,
                tag: str = "quantity") -> DataFrame:
    value = draws.uniform_int(draws.seeded_draw(seed, tag, "id"), lo, hi).cast("int")
    return _ids(spark, root, ORDER_ITEMS).select("id", value.alias("value"))


def weighted_choice(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return _ids(spark, root, ORDERS).select("id", gen.order_status(seed, "id").alias("status_id"))


def bernoulli_mix(spark: SparkSession, root: str, p: float = gen.HOME_SHARE, seed: int = SEED) -> DataFrame:
    is_home, city, country = gen.home_or_abroad(seed, "id", p)
    return _ids(spark, root, CUSTOMERS).select("id", is_home.alias("is_home"), city.alias("city"),
                                               country.alias("country"))


def pick_vocabulary(spark: SparkSession, root: str, words: list[str] | None = None, seed: int = SEED,
                    tag: str = "word") -> DataFrame:
    word = draws.pick_vocabulary(draws.seeded_draw(seed, tag, "id"), words or TEST_WORDS)
    return _ids(spark, root, PRODUCTS).select("id", word.alias("word"))


def uniform_timestamp(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return _ids(spark, root, CUSTOMERS).select("id", gen.created_instant(seed, "id").alias("created_at"))


def skewed_price(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return _ids(spark, root, PRODUCTS).select("id", gen.product_price(seed, "id").alias("price"))


def generate_customers(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return gen.generate_customers(_ids(spark, root, CUSTOMERS), seed)


def generate_products(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return gen.generate_products(_ids(spark, root, PRODUCTS), seed)


def generate_orders(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    return gen.generate_orders(_ids(spark, root, ORDERS), scan_table(spark, root, CUSTOMERS, ["id"]), seed)


def generate_order_items(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Lines for the stored order ids, drawing from stored products and their prices."""
    products = scan_table(spark, root, PRODUCTS, ["id", "price"])
    return gen.generate_order_items(_ids(spark, root, ORDERS), products, seed)
