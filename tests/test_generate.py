"""Generated tables: repeatable on any partitioning, valid keys, expected distributions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ordermill.functions.vocab import HOME_TOWNS
from ordermill.operators import generate as gen
from ordermill.operators.integrity import check_foreign_keys
from ordermill.plans import generation, storage
from ordermill.schema import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS
from ordermill.sources.tables import load_shop, scan_table, table_path
from tests.conftest import data_dir
from tests.fixtures import golden_rows, stored


def within(share, p, n):
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def ids(spark, root, table, parts):
    return scan_table(spark, root, table, ["id"]).repartition(parts)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customers_identical_on_any_partitioning(spark, root):
    a = gen.generate_customers(ids(spark, root, CUSTOMERS, 1))
    b = gen.generate_customers(ids(spark, root, CUSTOMERS, 7).orderBy(F.rand(3)))
    assert sorted_rows(a) == sorted_rows(b)


def test_customer_properties(spark, root):
    df = generation.generate_customers(spark, root)
    n = scan_table(spark, root, CUSTOMERS, ["id"]).distinct().count()
    rows = df.collect()
    assert len(rows) == n == len({r.id for r in rows})
    assert all(None not in tuple(r) for r in rows)
    assert len({r.email for r in rows}) == n
    assert all(r.email == r.email.lower() and r.email.endswith(tuple("@" + d for d in gen.EMAIL_DOMAINS))
               for r in rows)
    assert all(f".{r.id}@" in r.email and r.name.count(" ") == 1 for r in rows)
    home = [r for r in rows if r.country == "Estonia"]
    assert within(len(home) / n, 0.7, n)
    assert all(r.city in HOME_TOWNS for r in home)
    assert all(r.city not in HOME_TOWNS for r in rows if r.country != "Estonia")


def test_products_properties(spark, root):
    rows = generation.generate_products(spark, root).collect()
    n = len(rows)
    assert n == scan_table(spark, root, PRODUCTS).count()
    for c in range(1, 13):
        assert within(sum(r.category_id == c for r in rows) / n, 1 / 12, n)
    assert len({r.name for r in rows}) < n


def test_orders_use_existing_customers_and_weights(spark, root):
    df = generation.generate_orders(spark, root)
    rows = df.collect()
    n = len(rows)
    assert n == scan_table(spark, root, ORDERS, ["id"]).distinct().count()
    customers = {r.id for r in scan_table(spark, root, CUSTOMERS, ["id"]).collect()}
    assert all(r.customer_id in customers for r in rows)
    for status, p in enumerate(gen.STATUS_WEIGHTS, start=1):
        assert within(sum(r.status_id == status for r in rows) / n, p, n)
    dates = [r.order_date for r in rows]
    assert min(dates).isoformat() >= "2022-01-01" and max(dates).isoformat() <= "2026-06-13"


def test_order_items_dense_ids_and_prices(spark, root):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = generation.generate_order_items(spark, root)
    rows = sorted_rows(a)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    b = sorted_rows(generation.generate_order_items(spark, root))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert rows == b
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r[1], r[0]) for r in rows]
    assert keys == sorted(keys)
    prices = {r.id: r.price for r in scan_table(spark, root, PRODUCTS).collect()}
    assert all(r[4] == prices[r[2]] and 1 <= r[3] <= 5 for r in rows)
    per_order = {}
    for r in rows:
        per_order[r[1]] = per_order.get(r[1], 0) + 1
    n = len(per_order)
    assert n == scan_table(spark, root, ORDERS, ["id"]).distinct().count()
    for k in (2, 3, 4):
        assert within(sum(v == k for v in per_order.values()) / n, 1 / 3, n)


def test_seed_dataset_writes_six_tables_without_orphans(spark, scratch_dir):
    root = data_dir("sf0.001")
    result = {r.table_name: r.row_count for r in storage.seed_shop_dataset(spark, root, scratch_dir).collect()}
    inputs = load_shop(spark, root)
    assert list(result) == ["shop_order_statuses", "shop_categories", CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS]
    assert result[CUSTOMERS] == inputs[CUSTOMERS].select("id").distinct().count()
    assert result[ORDERS] == inputs[ORDERS].select("id").distinct().count()
    n = result[ORDERS]
    assert abs(result[ORDER_ITEMS] - 3 * n) <= 4 * 0.8165 * math.sqrt(n)
    written = load_shop(spark, scratch_dir)
    assert check_foreign_keys(written).count() == 0
    assert written[ORDER_ITEMS].count() == result[ORDER_ITEMS]
    # A rerun replaces the copy instead of adding to it.
    again = {r.table_name: r.row_count for r in storage.seed_shop_dataset(spark, root, scratch_dir).collect()}
    assert again == result
    assert load_shop(spark, scratch_dir)[ORDER_ITEMS].count() == result[ORDER_ITEMS]


def test_generated_database_at_a_scale(spark, scratch_dir):
    result, timings = storage.generate_shop_dataset(spark, f"{scratch_dir}/a", 0.01, partitions=3)
    counts = {r.table_name: r.row_count for r in result.collect()}
    assert counts == {**counts, "shop_order_statuses": 5, "shop_categories": 12, CUSTOMERS: 1500,
                      PRODUCTS: 80, ORDERS: 7000}
    assert abs(counts[ORDER_ITEMS] - 21000) <= 4 * 0.8165 * math.sqrt(7000)
    db = load_shop(spark, f"{scratch_dir}/a")
    assert check_foreign_keys(db).count() == 0
    lines = db[ORDER_ITEMS]
    assert lines.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, counts[ORDER_ITEMS],
                                                                                    counts[ORDER_ITEMS])
    prices = db[PRODUCTS].select(F.col("id").alias("product_id"), "price")
    assert lines.join(prices, "product_id").where(F.col("price") != F.col("unit_price")).count() == 0
    assert set(timings) >= {"generate_load_layout", "verify", "statistics", "total"}
    # Another partitioning gives the same rows.
    storage.generate_shop_dataset(spark, f"{scratch_dir}/b", 0.01, partitions=5)
    again = load_shop(spark, f"{scratch_dir}/b")
    for t in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS):
        assert again[t].exceptAll(db[t]).count() == 0 and db[t].exceptAll(again[t]).count() == 0


def test_a_new_shop_needs_only_the_lookups(spark, scratch_dir):
    root = stored(spark, {t: r for t, r in golden_rows().items() if t in (ORDER_STATUSES, CATEGORIES)}, f"{scratch_dir}/lookups")
    lookups = scan_table(spark, data_dir("sf0.001"), CATEGORIES)
    lookups.write.mode("overwrite").parquet(table_path(root, CATEGORIES))
    # 1.5 products and 131.25 orders at this scale: halves go up.
    counts = [tuple(r) for r in storage.seed_new_shop(spark, root, f"{scratch_dir}/new", scale=0.0001875).collect()]
    assert counts[:5] == [("order_statuses", 5), ("categories", 14), ("customers", 28), ("products", 2), ("orders", 131)]
    db = load_shop(spark, f"{scratch_dir}/new")
    assert counts[5] == ("order_items", db[ORDER_ITEMS].count()) and check_foreign_keys(db).count() == 0
    assert sorted(r.id for r in db[ORDERS].collect()) == list(range(1, 132))
    generated = gen.generate_customers(spark.range(1, 29))
    assert db[CUSTOMERS].exceptAll(generated).count() == 0 and generated.exceptAll(db[CUSTOMERS]).count() == 0
