"""Snapshots, layouts, restartable loads, merges and validation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordermill.operators import integrity, validate
from ordermill.plans import basics, reports, storage
from ordermill.schema import ORDER_ITEMS, ORDERS, SCHEMAS, SHOP_TABLES
from ordermill.sources import layout, loading, snapshot
from ordermill.sources.blocks import read_blocks
from ordermill.sources.scratch import Scratch
from ordermill.sources.tables import load_shop, scan_table, table_path
from tests.conftest import data_dir
from tests.fixtures import golden_rows, stored
from tests.helpers import canonical

ODD = data_dir("odd")


def test_snapshot_round_trip_is_lossless(spark, scratch_dir):
    src = stored(spark, golden_rows(), f"{scratch_dir}/src")
    manifest = storage.export_shop_snapshot(spark, src, f"{scratch_dir}/snap")
    assert {r.table_name: r.row_count for r in manifest.collect()}[ORDER_ITEMS] == 8
    checked = storage.restore_shop_snapshot(spark, f"{scratch_dir}/snap", src).collect()
    assert [r.table_name for r in checked] == SHOP_TABLES
    assert all(r.ok and r.missing_rows == 0 and r.extra_rows == 0 for r in checked)
    restored = snapshot.restore_snapshot(spark, f"{scratch_dir}/snap")
    assert restored["shop_customers"].schema == SCHEMAS["shop_customers"]


def test_restore_detects_a_missing_repeat(spark, scratch_dir):
    rows = golden_rows()
    rows[ORDERS] = rows[ORDERS] + [rows[ORDERS][0]]
    src = stored(spark, rows, f"{scratch_dir}/src")
    storage.export_shop_snapshot(spark, src, f"{scratch_dir}/snap")
    one_copy = rows.copy()
    one_copy[ORDERS] = rows[ORDERS][:-1]
    other = stored(spark, one_copy, f"{scratch_dir}/other")
    result = {r.table_name: r for r in storage.restore_shop_snapshot(spark, f"{scratch_dir}/snap", other).collect()}
    assert result[ORDERS].extra_rows == 1 and not result[ORDERS].ok
    assert result[ORDER_ITEMS].ok


def test_snapshot_without_manifest_is_refused(spark, scratch_dir):
    with pytest.raises(snapshot.SnapshotError):
        snapshot.restore_snapshot(spark, scratch_dir)


def test_transfer_removes_temporary_snapshot(spark, scratch_dir):
    src = load_shop(spark, ODD)
    tmp, target = f"{scratch_dir}/tmp", f"{scratch_dir}/target"
    result = snapshot.transfer(spark, src, tmp, target).collect()
    assert all(r.ok and r.source_rows == r.target_rows for r in result)
    assert not os.path.exists(tmp)
    assert scan_table(spark, target, ORDER_ITEMS).count() == src[ORDER_ITEMS].count()


def test_rebuild_twice_never_doubles(spark, scratch_dir):
    first = storage.rebuild_shop_dataset(spark, ODD, scratch_dir).collect()
    second = storage.rebuild_shop_dataset(spark, ODD, scratch_dir).collect()
    assert first == second
    assert scan_table(spark, scratch_dir, ORDERS).count() == scan_table(spark, ODD, ORDERS).count()


def test_bucketed_orders_and_lines_join_without_shuffle(spark, scratch_dir):
    db = load_shop(spark, ODD, layout.LAYOUT_TABLES)
    written = layout.optimize_layout(spark, db, scratch_dir, buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders = spark.table(written[ORDERS][0])
        items = spark.table(written[ORDER_ITEMS][0])
        joined = items.join(orders, items.order_id == orders.id)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        direct = db[ORDER_ITEMS].alias("i").join(db[ORDERS].alias("o"), F.col("i.order_id") == F.col("o.id"))
        assert joined.count() == direct.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for t in layout.LAYOUT_TABLES:
        again = scan_table(spark, scratch_dir, t)
        assert again.exceptAll(db[t]).count() == 0 and db[t].exceptAll(again).count() == 0


def test_jobs_read_the_layout_and_its_statistics_by_name(spark, scratch_dir):
    storage.optimize_layout(spark, ODD, f"{scratch_dir}/first", database="shop_test")
    storage.optimize_layout(spark, ODD, f"{scratch_dir}/second", database="shop_test")
    assert sorted(t.name for t in spark.catalog.listTables("shop_test")) == sorted(SHOP_TABLES)
    lines = scan_table(spark, ODD, ORDER_ITEMS).count()
    storage.analyze_tables(spark, "catalog:shop_test")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = basics.join_equi(spark, "catalog:shop_test")
        execution = joined._jdf.queryExecution()
        assert "Exchange" not in execution.executedPlan().toString()
        assert f"{lines:.2e}"[:4] in execution.stringWithStats() and "rowCount=" in execution.stringWithStats()
        assert canonical(joined.collect()) == canonical(basics.join_equi(spark, ODD).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert reports.category_revenue(spark, "catalog:shop_test").collect() == reports.category_revenue(spark, ODD).collect()


def test_buckets_follow_the_number_of_lines(spark):
    few, many = layout.bucket_count(spark, 1000), layout.bucket_count(spark, 300_000_000_000)
    assert few == 1 and many == 75_000


def damaged(spark, folder, change):
    """A snapshot of the made-up shop after ``change``, a function of its folder."""
    storage.export_shop_snapshot(spark, stored(spark, golden_rows(), f"{folder}/source"), f"{folder}/snapshot")
    change(f"{folder}/snapshot")
    return f"{folder}/snapshot"


def test_a_received_snapshot_becomes_a_database_once(spark, scratch_dir):
    storage.export_shop_snapshot(spark, ODD, f"{scratch_dir}/snapshot")
    target = f"{scratch_dir}/new/shop"
    first = storage.load_received_snapshot(spark, f"{scratch_dir}/snapshot", target).collect()
    assert first == storage.load_received_snapshot(spark, f"{scratch_dir}/snapshot", target).collect()
    assert [r.table_name for r in first] == SHOP_TABLES and all(r.expected_rows == r.loaded_rows for r in first)
    source, loaded = load_shop(spark, ODD), load_shop(spark, target)
    for t in SHOP_TABLES:
        difference = snapshot.multiset_difference(source[t], loaded[t]).first()
        assert difference.copy_rows and not difference.missing_rows and not difference.extra_rows


@pytest.mark.parametrize("fault", ["manifest", "table", "rows", "columns"])
def test_a_damaged_snapshot_leaves_no_database(spark, scratch_dir, fault):
    def change(folder):
        orders = table_path(folder, ORDERS)
        if fault in ("manifest", "table"):
            os.rename(f"{folder}/manifest" if fault == "manifest" else orders, f"{folder}/lost")
        elif fault == "rows":
            spark.createDataFrame(golden_rows()[ORDERS][:1], SCHEMAS[ORDERS]).write.mode("append").parquet(orders)
        else:
            spark.range(7).write.mode("overwrite").parquet(orders)

    received = damaged(spark, scratch_dir, change)
    with pytest.raises(snapshot.SnapshotError):
        storage.load_received_snapshot(spark, received, f"{scratch_dir}/new/shop")
    assert not os.path.exists(f"{scratch_dir}/new") or not os.listdir(f"{scratch_dir}/new")


def test_bulk_append_resumes_without_doubling(spark, scratch_dir):
    lines = scan_table(spark, ODD, ORDER_ITEMS)
    n = lines.count()
    target = f"{scratch_dir}/lines"
    assert loading.bulk_append(spark, lines, target, "load1", 500, 8) == (n, n)
    chunks = sorted(p for p in os.listdir(target) if p.startswith("load_chunk="))
    assert len(chunks) == -(-n // (500 * 8)) > 1
    # A stop before the last commit got its name: readers do not see it.
    os.rename(os.path.join(target, chunks[-1]), os.path.join(target, chunks[-1].replace("load_chunk=", "_loading-")))
    assert spark.read.parquet(target).count() == 500 * 8 * (len(chunks) - 1)
    assert loading.bulk_append(spark, lines, target, "load1", 500, 8) == (n, n)
    # A second load appends on top of the first.
    assert loading.bulk_append(spark, lines, target, "load2", 500, 8) == (n, 2 * n)
    back = spark.read.schema(SCHEMAS[ORDER_ITEMS]).parquet(target).select(*SCHEMAS[ORDER_ITEMS].fieldNames())
    assert back.exceptAll(lines.unionAll(lines)).count() == 0


def test_batches_of_one_load_are_whole(spark, scratch_dir):
    scan_table(spark, ODD, ORDER_ITEMS).repartition(7).write.parquet(table_path(f"{scratch_dir}/parts", ORDER_ITEMS))
    lines = scan_table(spark, f"{scratch_dir}/parts", ORDER_ITEMS)
    loading.bulk_append(spark, lines, f"{scratch_dir}/t", "x", 5000, 1)
    stored_lines = spark.read.parquet(f"{scratch_dir}/t")
    sizes = [r["count"] for r in stored_lines.groupBy("load_chunk").count().orderBy("load_chunk").collect()]
    assert all(s == 5000 for s in sizes[:-1]) and 0 < sizes[-1] <= 5000 and sum(sizes) == lines.count()
    assert loading.bulk_append(spark, lines.limit(0), f"{scratch_dir}/none", "x") == (0, 0)


def test_merge_is_idempotent_and_split_independent(spark, scratch_dir):
    orders = scan_table(spark, ODD, ORDERS)
    a, b = orders.randomSplit([0.5, 0.5], seed=7)
    t1, t2 = f"{scratch_dir}/m1", f"{scratch_dir}/m2"
    for batch in (a, b, a):
        loading.merge_into(spark, batch, t1)
    loading.merge_into(spark, orders, t2)
    loading.merge_into(spark, orders, t2)
    m1, m2 = (spark.read.parquet(t).select(*SCHEMAS[ORDERS].fieldNames()) for t in (t1, t2))
    distinct = orders.distinct()
    assert m1.count() == m2.count() == distinct.count() == orders.select("id").distinct().count()
    assert m1.exceptAll(distinct).count() == 0 and m2.exceptAll(distinct).count() == 0


def test_merge_opens_only_the_id_ranges_of_the_batch(spark, scratch_dir):
    orders = scan_table(spark, ODD, ORDERS)
    loading.merge_into(spark, orders.where("id < 9000"), scratch_dir, ids_per_block=1000)
    untouched = f"{scratch_dir}/block=2"
    for name in os.listdir(untouched):
        os.remove(os.path.join(untouched, name))
    with open(os.path.join(untouched, "part-0.parquet"), "w") as unreadable:
        unreadable.write("not a Parquet file")
    batch = orders.where("id BETWEEN 8500 AND 9500")
    loading.merge_into(spark, batch, scratch_dir, ids_per_block=1000)
    stored = read_blocks(spark, scratch_dir, SCHEMAS[ORDERS], [8, 9])
    assert stored.where("id >= 8500").count() == batch.select("id").distinct().count()


def test_corrections_replace_only_their_own_profiles(spark, scratch_dir):
    columns = "id long, city string, at int"
    first = spark.createDataFrame([(1, "Tartu", 1), (1, "Narva", 2), (2, "Võru", 1), (25, "Elva", 1), (None, "Nowhere", 1)], columns)
    second = spark.createDataFrame([(2, "Pärnu", 1), (3, "Valga", 5), (3, "Keila", 4)], columns)
    for corrections in (first, second, second):
        loading.upsert_latest(spark, corrections, scratch_dir, "id", ["at"], ids_per_block=10)
    assert {r.id: r.city for r in spark.read.parquet(scratch_dir).collect()} == {1: "Narva", 2: "Pärnu", 3: "Valga", 25: "Elva"}


def test_validation_yields_clean_tables(spark, scratch_dir):
    summary = storage.validate_shop_tables(spark, ODD, scratch_dir).collect()
    src = load_shop(spark, ODD)
    for r in summary:
        assert r.kept_rows + r.quarantined_rows + r.repeats_dropped == src[r.table_name].count()
    clean = load_shop(spark, f"{scratch_dir}/clean")
    counts = integrity.violation_counts(clean).collect()
    assert all(c.violations == 0 for c in counts), [c for c in counts if c.violations]
    quarantine = spark.read.parquet(table_path(f"{scratch_dir}/quarantine", ORDER_ITEMS))
    assert quarantine.where(F.size("broken_rules") == 0).count() == 0
    by_table = {r.table_name: r for r in summary}
    assert by_table[ORDER_ITEMS].quarantined_rows > 0 and by_table[ORDER_ITEMS].repeats_dropped > 0


def test_validation_leaves_whole_rows_where_they_are(spark):
    db = load_shop(spark, ODD)
    with Scratch(spark, "assessed") as scratch:
        assessed = validate.assess(ORDER_ITEMS, db[ORDER_ITEMS], db, scratch.keep)
        assert "hashpartitioning" not in assessed._jdf.queryExecution().executedPlan().toString()
        copies = assessed.agg(F.sum(validate.COPIES_COLUMN), F.max(validate.COPIES_COLUMN)).first()
        assert copies[0] == db[ORDER_ITEMS].count() and copies[1] > 1


def test_analyze_matches_direct_counts(spark):
    stats = {(r.table_name, r.column_name): r for r in storage.analyze_tables(spark, ODD).collect()}
    orders = scan_table(spark, ODD, ORDERS)
    s = stats[(ORDERS, "customer_id")]
    assert s.row_count == orders.count()
    assert s.null_count == orders.where(F.col("customer_id").isNull()).count()
    assert s.distinct_count == orders.select("customer_id").dropna().distinct().count()
    assert len(stats) == sum(len(SCHEMAS[t].fields) for t in SHOP_TABLES)


def test_status_filter_prunes_order_partitions(spark, scratch_dir):
    db = load_shop(spark, ODD, layout.LAYOUT_TABLES)
    layout.optimize_layout(spark, db, scratch_dir, buckets=2)
    new_orders = scan_table(spark, scratch_dir, ORDERS).where(F.col("status_id") == 1)
    plan = new_orders._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status_id" in plan and "(status_id#" in plan
    assert new_orders.count() == db[ORDERS].where(F.col("status_id") == 1).count()
