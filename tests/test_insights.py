"""Baskets and customer scores on made-up rows against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.operators import insights
from ordermill.schema import ORDER_ITEMS, PRODUCTS


@pytest.mark.parametrize("part", [4, 64])
def test_pairs_equal_plain_python_with_large_baskets(spark, part):
    draw = random.Random(3)
    baskets = [draw.sample(range(500), draw.choice([1, 2, 3, 4, 9, 30])) for _ in range(300)] + [range(400), range(200, 500)]
    rows = [(order, product) for order, basket in enumerate(baskets) for product in basket]
    expected = Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))
    found = insights.basket_pairs(spark.createDataFrame(rows, "order_id long, product_id long"), part).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == expected and len(found) == len(expected)


def test_a_basket_of_five_thousand_products_counts_in_full(spark):
    whole = spark.range(5000).select(F.lit(1).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    again = spark.range(0, 5000, 50).select(F.lit(2).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    db = {ORDER_ITEMS: whole.unionByName(again).unionByName(again), PRODUCTS: spark.range(5000)}
    pairs = insights.products_bought_together(db)
    assert pairs.count() == 100 * 99 // 2 and pairs.where("lift != 1 or orders_together != 2").isEmpty()


@pytest.mark.parametrize("values", [[7], [1, 1, 1], [None, None, 3], [None, 1, 2, 2, 3, 3, 3, 4, 5, 5], list(range(11)), [1] * 30 + [2, 3]])
def test_scores_count_smaller_values(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    found = {r.id: r.score for r in rows.select("id", insights.fifths(rows, "id", "v", len(values)).alias("score")).collect()}

    def smaller(value):
        return sum(value is not None and (v is None or v < value) for v in values)

    assert found == {i: 1 + 5 * smaller(v) // len(values) for i, v in enumerate(values)}


def test_no_window_runs_over_all_customers(spark):
    rows = spark.range(100).select("id", (F.col("id") % 7).alias("v"))
    plan = rows.select(insights.fifths(rows, "id", "v", 100))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
