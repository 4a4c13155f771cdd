"""Salted joins give exactly the plain join's rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermill.operators import insights, integrity, joins, reports
from ordermill.operators.joins import hot_keys, skew_join
from ordermill.schema import ORDER_ITEMS, ORDERS, PRODUCTS, SCHEMAS, SHOP_TABLES
from ordermill.sources import snapshot
from ordermill.streaming import sales
from tests.helpers import canonical


@pytest.fixture(scope="module")
def tables(spark):
    # A third of the rows on key 3, the rest spread; key 99 has no partner, and a few nulls.
    big = spark.range(30000).select(F.col("id").alias("row"),
                                    F.when(F.col("id") % 3 == 0, F.lit(3)).when(F.col("id") % 97 == 1, F.lit(None))
                                    .otherwise(F.col("id") % 50).cast("long").alias("k"))
    big = big.unionByName(spark.createDataFrame([(10**6, 99)], "row long, k long"))
    small = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    return big, small


def test_small_side_is_broadcast_without_search(tables):
    big, small = tables
    plan = skew_join(big, small, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" not in plan and "broadcast" in plan.lower()


def test_hot_key_found(tables):
    big, _ = tables
    assert hot_keys(big, "k", share=0.1) == [3]


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(tables, no_broadcast, how):
    big, small = tables
    got = skew_join(big, small, "k", how, buckets=8, share=0.1)
    assert "_salt" in got._jdf.queryExecution().optimizedPlan().toString()
    want = big.join(small, "k", how)
    assert sorted(got.columns) == sorted(want.columns)
    cols = want.columns
    assert canonical(got.select(*cols).collect()) == canonical(want.collect())


def test_empty_large_side_has_no_hot_keys(spark):
    # A key column holding only nulls, in a plan without a size estimate.
    empty = spark.createDataFrame([], "row long, k long").unionByName(
        spark.createDataFrame([(1, None)], "row long, k long"))
    assert hot_keys(empty, "k") == []


@pytest.fixture()
def many_lines(spark, monkeypatch):
    """400 orders with 1,200 lines, where a task may have 50 lines."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    return {ORDERS: spark.range(400).selectExpr("id", "id % 9 AS customer_id", "id % 5 + 1 AS status_id", "DATE'2024-01-01' AS order_date"),
            ORDER_ITEMS: spark.range(1200).selectExpr("id", "id % 400 AS order_id", "id DIV 400 AS product_id", "1 AS quantity", "CAST(2 AS DECIMAL(12, 2)) AS unit_price"),
            PRODUCTS: spark.createDataFrame([(i, f"p{i}", 1, None) for i in range(3)], SCHEMAS[PRODUCTS])}


def test_deleting_orders_bounds_the_rows_of_a_task(many_lines):
    removed, remaining = integrity.cascade_delete_orders(many_lines, lambda orders: orders["status_id"] == 2)
    assert (removed.count(), remaining[ORDER_ITEMS].count()) == (80 + 240, 960)
    assert remaining[ORDER_ITEMS].rdd.getNumPartitions() == 24


def test_order_totals_bound_the_rows_of_a_task(many_lines):
    totals = reports.join_totals(many_lines[ORDERS].select(F.col("id").alias("order_id")), many_lines[ORDER_ITEMS])
    assert {(r.line_count, r.order_cents) for r in totals.collect()} == {(3, 600)}
    assert totals.rdd.getNumPartitions() == 24


def test_baskets_bound_the_rows_of_a_task(many_lines):
    held = insights.baskets(many_lines)
    assert held.count() == 1200 and held.rdd.getNumPartitions() == 24
    assert {(r.product_a, r.product_b, r.orders_together) for r in insights.basket_pairs(held).collect()} == {(0, 1, 400), (0, 2, 400), (1, 2, 400)}


def test_monthly_sales_bound_the_rows_of_a_task(spark, many_lines, monkeypatch, tmp_path):
    sizes = []

    def dealt(scan, *sides):
        found = joins.deal_by_key(scan, *sides)
        sizes.extend(rows.rdd.getNumPartitions() for rows in found)
        return found

    monkeypatch.setattr(sales, "deal_by_key", dealt)
    products = many_lines[PRODUCTS].select("id", "name", F.lit(1).cast("long").alias("category_id"), "price")
    sales.add_batch(spark, str(tmp_path), many_lines[ORDERS], many_lines[ORDER_ITEMS], products, 0)
    month = spark.read.parquet(f"{tmp_path}/monthly/version-0").first()
    assert (month.month, month.orders_count, month.units, month.cents) == ("2024-01", 400, 1200, 240000)
    assert sizes == [24, 24, 24]


def test_comparing_tables_bounds_the_rows_of_a_task(many_lines):
    lines = many_lines[ORDER_ITEMS]
    copy = lines.where("id > 0").unionByName(lines.where("id = 5"))
    difference = snapshot.multiset_difference(lines, copy)
    assert tuple(difference.first()) == (1200, 1, 1)
    assert "RepartitionByExpression" in difference._jdf.queryExecution().optimizedPlan().toString()


def test_transfers_bound_the_rows_of_a_task(spark, many_lines, monkeypatch, tmp_path):
    sizes = []

    def dealt(scan, *sides):
        found = joins.deal_by_key(scan, *sides)
        sizes.extend(rows.rdd.getNumPartitions() for rows in found)
        return found

    monkeypatch.setattr(snapshot, "deal_by_key", dealt)
    db = {t: many_lines[t] if t in many_lines else spark.createDataFrame([], SCHEMAS[t]) for t in SHOP_TABLES}
    moved = {r.table_name: tuple(r)[1:] for r in snapshot.transfer(spark, db, f"{tmp_path}/temporary", f"{tmp_path}/target").collect()}
    assert moved[ORDERS] == (400, 400, True) and moved[ORDER_ITEMS] == (1200, 1200, True)
    assert all(ok for *_, ok in moved.values()) and max(sizes) == 24
