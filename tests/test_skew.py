"""Reports stay exact when one product and one customer carry a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermill.plans import reports
from ordermill.plans.reference import reference_sql
from ordermill.schema import ORDER_ITEMS, ORDERS, SHOP_TABLES
from ordermill.sources.tables import load_shop
from ordermill.sources.writers import write_tables
from tests import expected_reports
from tests.conftest import data_dir
from tests.helpers import canonical, duck, duck_rows, spark_rows


def expected(root, name):
    """Result rows from reference SQL, or worked out in plain Python."""
    if hasattr(expected_reports, name):
        return None, [tuple(r) for r in getattr(expected_reports, name)(root)]
    return duck_rows(duck(root), reference_sql(name))


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    """The odd tables with every third line moved to product 3 and every third order to customer 2."""
    root = str(tmp_path_factory.mktemp("skewed"))
    db = load_shop(spark, data_dir("odd"))
    third = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    db[ORDER_ITEMS] = db[ORDER_ITEMS].withColumn("product_id", F.when(third, F.lit(3)).otherwise(F.col("product_id")))
    db[ORDERS] = db[ORDERS].withColumn("customer_id", F.when(third, F.lit(2)).otherwise(F.col("customer_id")))
    write_tables(db, root, SHOP_TABLES)
    return root


@pytest.mark.parametrize("name", ["category_revenue", "top_products", "loyal_customers", "country_order_value",
                                  "best_sellers"])
def test_reports_exact_under_skew(spark, skewed_root, name):
    got_cols, got = spark_rows(getattr(reports, name)(spark, skewed_root))
    want_cols, want = expected(skewed_root, name)
    assert want_cols in (None, got_cols) and canonical(got) == canonical(want)


def test_hot_product_is_salted(spark, skewed_root):
    from ordermill.operators.joins import hot_keys
    from ordermill.sources.tables import scan_table

    lines = scan_table(spark, skewed_root, ORDER_ITEMS)
    assert hot_keys(lines, "product_id")[0] == 3
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # A catalogue too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reports.category_revenue(spark, skewed_root)
        assert "_salt" in df._jdf.queryExecution().optimizedPlan().toString()
        got_cols, got = spark_rows(df)
        want_cols, want = expected(skewed_root, "category_revenue")
        assert canonical(got) == canonical(want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", ["pending_orders", "category_revenue", "join_multiway", "check_foreign_keys",
                                  "integrity_gate", "cascade_delete", "restricted_delete", "validate_shop_tables"])
def test_salted_paths_match_sql_without_broadcasts(spark, name):
    from ordermill.plans import basics, integrity, storage

    job = next(getattr(m, name) for m in (reports, basics, integrity, storage) if hasattr(m, name))
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Dimensions too large to broadcast: every product and customer join salts its hot keys.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got_cols, got = spark_rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want_cols, want = expected(root, name)
    assert want_cols in (None, got_cols) and canonical(got) == canonical(want)
