"""Reports, deletes and integrity rules on the hand-made database, row order included."""

from __future__ import annotations

import copy
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.operators import integrity, reports
from ordermill.plans import reports as report_jobs
from ordermill.schema import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.fixtures import as_db, golden_rows, stored

D = Decimal


@pytest.fixture(scope="module")
def db(spark):
    return as_db(spark, golden_rows())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_pending_orders_oldest_first_then_id(db):
    got = rows(reports.pending_orders(db).select("order_id"))
    assert got == [(3,), (6,)]


def test_category_revenue(db):
    assert rows(reports.category_revenue(db)) == [("Alpha", 4, 8, D("119.00")), ("Beta", 3, 3, D("7.01"))]


def test_top_products_groups_by_id_not_name(db):
    assert rows(reports.top_products(db)) == [("Lamp", "Alpha", 4, D("39.00")), ("Lamp", "Alpha", 4, D("80.00")),
                                              ("Book", "Beta", 3, D("7.01"))]


def test_loyal_customers_threshold_inclusive(db):
    got = rows(reports.loyal_customers(db, min_orders=2).select("customer_id", "total_orders", "total_spent"))
    assert got == [(1, 2, D("44.00")), (3, 2, D("2.01"))]


def test_loyal_customers_repeated_customer_row_counts_again(spark):
    data = golden_rows()
    data[CUSTOMERS] = data[CUSTOMERS] + [data[CUSTOMERS][0]]
    got = rows(reports.loyal_customers(as_db(spark, data), min_orders=2)
               .select("customer_id", "total_orders", "total_spent"))
    assert got == [(1, 2, D("88.00")), (3, 2, D("2.01"))]


def test_monthly_cancellation_rate(db):
    assert rows(reports.monthly_cancellation_rate(db)) == [
        ("2023-12", 1, 0, D("0.00")), ("2024-01", 3, 1, D("33.33")), ("2024-02", 3, 0, D("0.00"))]


def test_country_order_value_rounds_half_up(db):
    assert rows(reports.country_order_value(db)) == [("Estonia", 2, 4, D("31.00")), ("Norway", 1, 2, D("1.01"))]


def test_best_sellers_fewer_rows_than_limit(db):
    assert rows(reports.best_sellers(db)) == [("Lamp", 4), ("Lamp", 4), ("Book", 3)]


def test_table_row_counts_from_storage(spark, scratch_dir):
    root = stored(spark, golden_rows(), scratch_dir)
    got = rows(report_jobs.table_row_counts(spark, root))
    assert [n for _, n in got] == [3, 5, 4, 4, 7, 8]


def test_cascade_delete_two_levels(db):
    removed, remaining = integrity.cascade_delete(db, lambda df: F.col("id") == 1)
    got = sorted(rows(removed))
    assert got == sorted([(CUSTOMERS, 1), (ORDERS, 1), (ORDERS, 2), (ORDERS, 5),
                          (ORDER_ITEMS, 1), (ORDER_ITEMS, 2), (ORDER_ITEMS, 3), (ORDER_ITEMS, 7)])
    assert remaining[ORDER_ITEMS].count() == 4
    assert remaining[PRODUCTS].count() == 4


def test_restricted_delete_refused_while_used(db):
    blockers, remaining, deleted = integrity.restricted_delete(db, PRODUCTS, lambda df: F.col("id") == 1)
    assert not deleted
    assert sorted(r.child_id for r in blockers.collect()) == [1, 4, 5]
    assert remaining[PRODUCTS].count() == 4


@pytest.mark.parametrize("parent,target", [(PRODUCTS, 4), (CATEGORIES, 3)])
def test_restricted_delete_allowed_when_unused(db, parent, target):
    blockers, remaining, deleted = integrity.restricted_delete(db, parent, lambda df: F.col("id") == target)
    assert deleted and blockers.count() == 0
    assert remaining[parent].where(F.col("id") == target).count() == 0


def gate(spark, data):
    counts = integrity.violation_counts(as_db(spark, data))
    return {(r.rule, r.table_name, r.column_name): r.violations for r in counts.collect() if r.violations}


def test_clean_fixture_passes_gate(spark):
    assert gate(spark, golden_rows()) == {}
    integrity.enforce(integrity.violation_counts(as_db(spark, golden_rows())))


def with_customer(extra):
    data = copy.deepcopy(golden_rows())
    data[CUSTOMERS] = data[CUSTOMERS] + [extra]
    return data


def test_duplicate_id(spark):
    data = with_customer((1, "Ann2", "ann2@example.com", "Tartu", "Estonia", golden_rows()[CUSTOMERS][0][5]))
    assert gate(spark, data) == {("unique", CUSTOMERS, "id"): 1}
    dups = rows(integrity.check_unique(as_db(spark, data)))
    assert dups == [(CUSTOMERS, "id", "1", 2)]
    with pytest.raises(integrity.IntegrityError):
        integrity.enforce(integrity.violation_counts(as_db(spark, data)))


def test_duplicate_email_is_case_sensitive(spark):
    created = golden_rows()[CUSTOMERS][0][5]
    same = with_customer((5, "Eve", "ann@example.com", "Tartu", "Estonia", created))
    assert gate(spark, same) == {("unique", CUSTOMERS, "email"): 1}
    upper = with_customer((5, "Eve", "ANN@example.com", "Tartu", "Estonia", created))
    assert gate(spark, upper) == {}


def test_null_country_is_not_filled(spark):
    data = copy.deepcopy(golden_rows())
    c = list(data[CUSTOMERS][1])
    c[4] = None
    data[CUSTOMERS][1] = tuple(c)
    assert gate(spark, data) == {("not_null", CUSTOMERS, "country"): 1}
    df = as_db(spark, data)[CUSTOMERS]
    assert integrity.apply_defaults(df).where(F.col("country").isNull()).count() == 1


def test_missing_country_column_gets_default(spark):
    df = as_db(spark, golden_rows())[CUSTOMERS].drop("country")
    assert {r.country for r in integrity.apply_defaults(df).collect()} == {"Estonia"}


@pytest.mark.parametrize("table,index,column", [
    (PRODUCTS, 2, "category_id"), (ORDERS, 1, "customer_id"), (ORDERS, 2, "status_id"),
    (ORDER_ITEMS, 1, "order_id"), (ORDER_ITEMS, 2, "product_id")])
def test_each_foreign_key_reports_exactly_that_row(spark, table, index, column):
    data = copy.deepcopy(golden_rows())
    row = list(data[table][0])
    row[index] = 99
    data[table][0] = tuple(row)
    orphans = rows(integrity.check_foreign_keys(as_db(spark, data)))
    assert [(o[0], o[1], o[2]) for o in orphans] == [(table, data[table][0][0], column)]


def test_null_foreign_key_is_not_an_orphan(spark):
    data = copy.deepcopy(golden_rows())
    row = list(data[ORDERS][0])
    row[1] = None
    data[ORDERS][0] = tuple(row)
    assert gate(spark, data) == {("not_null", ORDERS, "customer_id"): 1}


def test_cascade_delete_of_one_order_removes_only_its_lines(db):
    removed, remaining = integrity.cascade_delete_orders(db, lambda df: F.col("id") == 3)
    assert sorted(rows(removed)) == sorted([(ORDERS, 3), (ORDER_ITEMS, 4), (ORDER_ITEMS, 5)])
    assert remaining[CUSTOMERS].count() == 4 and remaining[ORDERS].count() == 6


def test_conform_table_casts_and_fills(spark):
    from ordermill.sources.tables import conform_table
    # Made-up raw rows with text values, one of them unparseable.
    raw = spark.createDataFrame([("7", "3", "2", "2024-02-29", "x"), ("8", "oops", "2", "2024-02-30", "y")],
                                "id string, customer_id string, status_id string, order_date string, extra string")
    got = rows(conform_table(raw, ORDERS))
    assert [r[:3] for r in got] == [(7, 3, 2), (8, None, 2)]
    assert got[0][3].isoformat() == "2024-02-29" and got[1][3] is None
    feed = spark.createDataFrame([(1, "Ann")], "id bigint, name string")
    filled = rows(conform_table(feed, CUSTOMERS, {"country": "Estonia"}))
    assert filled == [(1, "Ann", None, None, "Estonia", None)]


def test_validation_quarantines_through_foreign_keys(spark, scratch_dir):
    from ordermill.plans import storage

    data = with_customer((5, "Eve", "ann@example.com", "Tartu", "Estonia", golden_rows()[CUSTOMERS][0][5]))
    data[ORDERS] = data[ORDERS] + [data[ORDERS][3]]
    summary = {r.table_name: (r.kept_rows, r.quarantined_rows, r.repeats_dropped)
               for r in storage.validate_tables(spark, as_db(spark, data), f"{scratch_dir}/clean",
                                                f"{scratch_dir}/bad").collect()}
    assert summary[CUSTOMERS] == (3, 2, 0)
    assert summary[ORDERS] == (4, 3, 1)
    assert summary[ORDER_ITEMS] == (4, 4, 0)
    bad = spark.read.parquet(f"{scratch_dir}/bad/{CUSTOMERS}.parquet").collect()
    assert sorted(r.id for r in bad) == [1, 5] and all(r.broken_rules == ["unique:email"] for r in bad)
    lines = spark.read.parquet(f"{scratch_dir}/bad/{ORDER_ITEMS}.parquet").collect()
    assert sorted(r.id for r in lines) == [1, 2, 3, 7]
    assert all(r.broken_rules == ["foreign_key:order_id"] for r in lines)


def test_gated_load_writes_only_clean_databases(spark, scratch_dir):
    import os

    from ordermill.plans import storage

    storage.load_if_clean(spark, as_db(spark, golden_rows()), f"{scratch_dir}/ok")
    assert os.path.isdir(f"{scratch_dir}/ok/{ORDER_ITEMS}.parquet")
    dirty = with_customer((1, "Ann2", "ann2@example.com", "Tartu", "Estonia", golden_rows()[CUSTOMERS][0][5]))
    with pytest.raises(integrity.IntegrityError):
        storage.load_if_clean(spark, as_db(spark, dirty), f"{scratch_dir}/bad")
    assert not os.path.exists(f"{scratch_dir}/bad")
