"""Physical plans: built-in operators only, pruned scans, pushed filters."""

from __future__ import annotations

import re

import pytest

from ordermill.plans import basics, generation, integrity, reports
from tests.conftest import data_dir

ROOT = data_dir("sf0.001")
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow")

JOBS = [reports.pending_orders, reports.category_revenue, reports.top_products, reports.loyal_customers,
        reports.monthly_cancellation_rate, reports.country_order_value, reports.best_sellers,
        basics.join_equi, basics.join_multiway, basics.join_derived, basics.agg_avg_of_sums,
        basics.dedupe_repeated_rows, basics.iso_timestamp, integrity.check_unique, integrity.integrity_gate,
        integrity.check_foreign_keys, integrity.conform_schema, generation.generate_customers,
        generation.generate_order_items]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    text = plan_text(job(spark, ROOT))
    assert not any(node in text for node in PYTHON_NODES)


def read_schemas(text: str) -> dict[str, str]:
    out = {}
    for m in re.finditer(r"Location: InMemoryFileIndex\(1 paths\)\[[^\]]*/(\w+)\.parquet\].*?ReadSchema: (struct<[^>]*>)",
                         text):
        out.setdefault(m.group(1), m.group(2))
    return out


def test_category_revenue_reads_only_needed_columns(spark):
    schemas = read_schemas(plan_text(reports.category_revenue(spark, ROOT)))
    assert schemas["shop_order_items"] == "struct<order_id:bigint,product_id:bigint,quantity:int,unit_price:decimal(12,2)>"
    assert schemas["shop_products"] == "struct<id:bigint,category_id:bigint>"


def test_reports_never_read_line_ids(spark):
    for job in (reports.category_revenue, reports.top_products, reports.loyal_customers,
                reports.country_order_value, reports.best_sellers):
        schema = read_schemas(plan_text(job(spark, ROOT))).get("shop_order_items", "")
        assert "struct<id:" not in schema


def test_status_filter_reaches_the_scan(spark):
    text = plan_text(reports.pending_orders(spark, ROOT))
    assert "EqualTo(name,new)" in text


def test_lookups_are_broadcast(spark):
    text = plan_text(reports.monthly_cancellation_rate(spark, ROOT))
    assert "BroadcastHashJoin" in text
