"""Every job with reference SQL returns what the SQL computes, on clean and dirty tables."""

from __future__ import annotations

import os

import pytest

from ordermill.plans import basics, generation, insights, integrity, reports, storage, streams
from ordermill.plans.reference import available, reference_sql
from ordermill.session import fresh_dir
from tests.conftest import data_dir
from tests.helpers import canonical, duck, duck_rows, spark_rows

MODULES = [reports, insights, basics, integrity, generation, storage, streams]
ALIASES = {"scan_table": basics.scan_orders}


def restore_after_export(spark, root):
    snap = fresh_dir(spark, "snapshot-test")
    storage.export_shop_snapshot(spark, root, snap)
    return storage.restore_shop_snapshot(spark, snap, root)


ALIASES["restore_shop_snapshot"] = restore_after_export


def job(name):
    if name in ALIASES:
        return ALIASES[name]
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


# Jobs whose row order is part of the result.
ORDERED = {"table_row_counts", "sort_rows", "union_all", "top_k"}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    got_cols, got = spark_rows(job(name)(spark, root))
    want_cols, want = duck_rows(duck(root), reference_sql(name))
    assert got_cols == want_cols
    assert canonical(got) == canonical(want)
    if name in ORDERED:
        assert got == want


@pytest.mark.parametrize("name", ["iso_timestamp", "timestamp_to_date", "month_key", "conform_schema",
                                  "analyze_tables", "customer_cohort_retention", "ingest_customer_signups",
                                  "current_customer_profile"])
def test_time_results_ignore_session_zone(spark, name):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got_cols, got = spark_rows(job(name)(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want_cols, want = duck_rows(duck(root), reference_sql(name))
    assert got_cols == want_cols
    assert canonical(got) == canonical(want)
