"""Streaming jobs: arrival in several rounds with restarts equals one pass over everything."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ordermill.operators import reports
from ordermill.schema import CATEGORIES, CUSTOMER_FEED, CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS, SCHEMAS
from ordermill.sources.tables import load_shop, scan_table
from ordermill.streaming import boards, sales, signups
from tests.conftest import data_dir
from tests.helpers import canonical

ODD = data_dir("odd")


def arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_product_sales_over_two_rounds_with_restart(spark, scratch_dir):
    lines = scan_table(spark, ODD, ORDER_ITEMS)
    first, second, third = lines.randomSplit([0.4, 0.3, 0.3], seed=11)
    src, board, ck = f"{scratch_dir}/src", f"{scratch_dir}/board", f"{scratch_dir}/ck"
    arrive(first, src)
    arrive(second, src)
    boards.run_product_sales(spark, src, board, ck, files_per_batch=1)
    arrive(third, src)
    boards.run_product_sales(spark, src, board, ck, files_per_batch=1)
    # Running again with nothing new changes nothing.
    boards.run_product_sales(spark, src, board, ck, files_per_batch=1)
    products = scan_table(spark, ODD, PRODUCTS)
    got = boards.product_sales(spark, board, products).collect()
    want = (lines.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"))
            .join(products.select(F.col("id").alias("product_id"), "name"), "product_id", "left")
            .select("product_id", "name", "lines", "units", "revenue").collect())
    assert canonical(got) == canonical(want)


def test_monthly_cancellations_update_earlier_months(spark, scratch_dir):
    orders = scan_table(spark, ODD, ORDERS)
    early = orders.where(F.col("order_date") < F.lit(dt.date(2024, 1, 1)))
    late = orders.where(~(F.col("order_date") < F.lit(dt.date(2024, 1, 1))) | F.col("order_date").isNull())
    src, board, ck = f"{scratch_dir}/src", f"{scratch_dir}/board", f"{scratch_dir}/ck"
    statuses = scan_table(spark, ODD, ORDER_STATUSES)
    late_a, late_b = late.randomSplit([0.5, 0.5], seed=5)
    arrive(late_a, src)
    boards.run_monthly_cancellations(spark, src, statuses, board, ck)
    arrive(early, src)
    arrive(late_b, src)
    boards.run_monthly_cancellations(spark, src, statuses, board, ck)
    got = boards.monthly_cancellations(spark, board).collect()
    want = reports.monthly_cancellation_rate(load_shop(spark, ODD, [ORDERS, ORDER_STATUSES])).collect()
    assert canonical(got, ordered=True) == canonical(want, ordered=True)


def test_signups_in_two_rounds_equal_one_pass(spark, scratch_dir):
    feed = scan_table(spark, ODD, CUSTOMER_FEED)
    customers = scan_table(spark, ODD, CUSTOMERS)
    cut = feed.agg(F.expr("percentile(batch_no, 0.5)")).first()[0]
    once_src = f"{scratch_dir}/once"
    arrive(feed, once_src)
    once = signups.ingest(spark, once_src, customers, f"{scratch_dir}/t1", f"{scratch_dir}/ck1")
    src = f"{scratch_dir}/src"
    arrive(feed.where(F.col("batch_no") <= cut), src)
    signups.ingest(spark, src, customers, f"{scratch_dir}/t2", f"{scratch_dir}/ck2")
    arrive(feed.where(F.col("batch_no") > cut), src)
    twice = signups.ingest(spark, src, customers, f"{scratch_dir}/t2", f"{scratch_dir}/ck2")
    again = signups.ingest(spark, src, customers, f"{scratch_dir}/t2", f"{scratch_dir}/ck2")
    assert canonical(once.collect()) == canonical(twice.collect()) == canonical(again.collect())
    rows = once.collect()
    start = customers.agg(F.max("id")).first()[0]
    assert sorted(r.id for r in rows) == list(range(start + 1, start + 1 + len(rows)))
    assert len({r.email for r in rows}) == len(rows)
    assert all(r.created_at is not None and r.country == "Estonia" for r in rows)


def test_signups_get_the_same_ids_in_any_order_of_arrival(spark, scratch_dir):
    feed, customers = scan_table(spark, ODD, CUSTOMER_FEED), scan_table(spark, ODD, CUSTOMERS)
    results = []
    for name, parts in {"once": [feed], "late": [feed.where("seq % 3 = 1"), feed.where("seq % 3 != 1"), feed.where("seq % 5 = 0")]}.items():
        for part in parts:
            arrive(part, f"{scratch_dir}/{name}")
            result = signups.ingest(spark, f"{scratch_dir}/{name}", customers, f"{scratch_dir}/{name}-out", f"{scratch_dir}/{name}-checkpoint", 1)
        results.append(canonical(result.collect()))
    assert results[0] and results[0] == results[1]
    # The new customers stand in a table that every job can read.
    table = scan_table(spark, f"{scratch_dir}/late-out", CUSTOMERS)
    assert table.count() == customers.count() + len(results[0])


def test_signup_rules(spark, scratch_dir):
    # Made-up sign-ups covering each rejection reason.
    rows = [
        (1, 1, " Mari Tamm\u000b", "mari@example.com\t", "Tartu", "2026-05-20T10:00:00.000Z"),
        (2, 1, "Jaan Saar", "jaan@example.com", "Tallinn", "n/a"),
        (3, 1, "Kati Kask", "taken@example.com", "Narva", "2026-05-20 11:00:00"),
        (4, 1, "Mari Again", "mari@example.com", "Tartu", "2026-05-21T10:00:00+03:00"),
        (5, 1, "", "empty@example.com", "Tartu", "2026-05-21T10:00:00Z"),
        (6, 1, "Ott Org", "ott@example.com", "Võru", "2026-05-22T09:30:00Z"),
        (6, 1, "Ott Org", "ott@example.com", "Võru", "2026-05-22T09:30:00Z"),
        (7, 1, "Bad Date", "ott@example.com", "Võru", "2026-02-30T09:30:00Z"),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS[CUSTOMER_FEED])
    existing = spark.createDataFrame(
        [(40, "Old One", "taken@example.com", "Pärnu", "Estonia", dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))],
        SCHEMAS[CUSTOMERS])
    src = f"{scratch_dir}/src"
    arrive(feed, src)
    got = signups.ingest(spark, src, existing, f"{scratch_dir}/t", f"{scratch_dir}/ck").orderBy("id").collect()
    assert [(r.id, r.name, r.email) for r in got] == [(41, "Mari Tamm", "mari@example.com"),
                                                      (42, "Ott Org", "ott@example.com")]
    rejected = {r.seq: r.reason for r in spark.read.parquet(f"{scratch_dir}/t/rejected").collect()}
    assert rejected == {2: "bad_created_at", 3: "email_taken", 4: "email_repeated", 5: "missing_field",
                        7: "bad_created_at"}


def test_monthly_sales_for_any_split_and_order_of_arrival(spark, scratch_dir):
    db = load_shop(spark, ODD)
    orders, lines = db[ORDERS].where("id % 5 = 0"), db[ORDER_ITEMS].where("order_id % 5 = 0")
    store, checkpoint = f"{scratch_dir}/store", f"{scratch_dir}/checkpoint"
    parts = {f"{scratch_dir}/orders": orders.randomSplit([0.5, 0.5], seed=1), f"{scratch_dir}/lines": lines.randomSplit([0.3, 0.4, 0.3], seed=2)}
    for round_number in range(3):  # lines before their orders, then orders of past months
        for folder, pieces in parts.items():
            piece = round_number - (folder.endswith("orders"))
            if 0 <= piece < len(pieces):
                arrive(pieces[piece], folder)
            elif not round_number:
                arrive(pieces[0].limit(0), folder)
        sales.run_monthly_sales(spark, f"{scratch_dir}/orders", f"{scratch_dir}/lines", db[PRODUCTS], store, checkpoint, 1, 2000)
    # The same rows delivered again, and the last batch repeated after a stop.
    last = max(int(n.split("-")[1]) for n in os.listdir(f"{store}/monthly"))
    for _ in range(2):
        sales.add_batch(spark, store, orders.limit(700), lines.limit(700), db[PRODUCTS], last + 1, 2000)
    got = sales.monthly_sales(spark, store, db[CATEGORIES])
    whole = f"{scratch_dir}/whole"
    sales.add_batch(spark, whole, orders, lines, db[PRODUCTS], 0)
    assert last == 2 and canonical(got.collect()) == canonical(sales.monthly_sales(spark, whole, db[CATEGORIES]).collect())
