"""Reports return the rows, in order, that plain Python works out."""

from __future__ import annotations

import pytest

from ordermill.operators.basics import lines_per_order_with_total
from ordermill.plans import reports, streams
from ordermill.schema import ORDER_ITEMS, SCHEMAS
from tests import expected_reports
from tests.conftest import data_dir

REPORTS = ["pending_orders", "category_revenue", "top_products", "best_sellers", "loyal_customers", "monthly_cancellation_rate",
           "country_order_value"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, name, folder):
    root = data_dir(folder)
    got, want = [tuple(r) for r in getattr(reports, name)(spark, root).collect()], getattr(expected_reports, name)(root)
    if name == "pending_orders":  # a repeated order or customer leaves ties, which come in any order
        assert [(r[4], r[0]) for r in got] == [(r[4], r[0]) for r in want]
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_months_of_streamed_orders(spark, folder):
    found = streams.stream_monthly_cancellations(spark, data_dir(folder)).collect()
    assert [tuple(r) for r in found] == expected_reports.monthly_cancellation_rate(data_dir(folder))


def test_months_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = reports.monthly_cancellation_rate(spark, data_dir("odd")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in found] == expected_reports.monthly_cancellation_rate(data_dir("odd"))


def test_an_empty_table_counts_no_lines(spark):
    assert [tuple(r) for r in lines_per_order_with_total(spark.createDataFrame([], SCHEMAS[ORDER_ITEMS])).collect()] == [(None, 0)]


def test_rows_are_numbered_once_each(spark):
    """Payload columns make separate evaluations of a range partitioning draw different bounds."""
    from pyspark.sql import functions as F

    from ordermill.operators.keys import assign_ids

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(0, 800_000, 1, 8).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
        ids = assign_ids(rows, ["key"], "number", partitions=16)
        counts = ids.agg(F.count("number"), F.count_distinct("number"), F.min("number"), F.max("number")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(counts) == (800_000, 800_000, 1, 800_000)
