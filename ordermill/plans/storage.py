"""Loading, layout, snapshot and upkeep jobs over stored shop tables.

Jobs that write take an optional target folder; by default they write to a fresh
folder under the session's shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import generate as gen
from ordermill.operators import integrity, validate
from ordermill.operators.reports import REPORTS
from ordermill.schema import (CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS,
                              SCHEMAS, SHOP_TABLES, STATUS_NAMES)
from ordermill.session import fresh_dir
from ordermill.sources import fs, layout, loading, snapshot
from ordermill.sources.parallel import run_together
from ordermill.sources.scratch import Scratch
from ordermill.sources.tables import CATALOG, load_shop, scan_table, table_path

LOG = logging.getLogger("ordermill")
LOOKUP_TABLES = {ORDER_STATUSES: "order_statuses", CATEGORIES: "categories"}


def _rows_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result of per-table figures gathered by the driver."""
    return spark.createDataFrame(rows, schema)


# -- lookups ---------------------------------------------------------------------------

def check_statuses(statuses: DataFrame) -> None:
    """Fail unless the status lookup is exactly the fixed five, ids 1 to 5 in order."""
    got = sorted((r.id, r.name) for r in statuses.limit(len(STATUS_NAMES) + 1).collect())
    want = list(enumerate(STATUS_NAMES, start=1))
    if got != want:
        raise ValueError(f"order statuses differ from the fixed list: {got}")


def write_lookups(spark: SparkSession, db: dict[str, DataFrame], target: str) -> DataFrame:
    """Write both lookups to ``target``, replacing earlier copies; statuses are checked first."""
    check_statuses(db[ORDER_STATUSES])
    for table in (ORDER_STATUSES, CATEGORIES):
        db[table].select("id", "name").write.mode("overwrite").parquet(table_path(target, table))
    parts = [scan_table(spark, target, t).select(F.lit(label).alias("lookup"), "id", "name")
             for t, label in LOOKUP_TABLES.items()]
    return parts[0].unionByName(parts[1])


def load_lookups(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    db = load_shop(spark, root, [ORDER_STATUSES, CATEGORIES])
    return write_lookups(spark, db, target or fresh_dir(spark, "lookups"))


# -- whole-database copies -------------------------------------------------------------

def rebuild_shop_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the tables under ``target`` with the stored ones; reruns never double rows."""
    target = target or fresh_dir(spark, "rebuild")
    db = load_shop(spark, root)
    counts = run_together([lambda t=t: snapshot.write_counted(db[t], table_path(target, t)) for t in SHOP_TABLES])
    return _rows_df(spark, list(zip(SHOP_TABLES, counts)), "table_name string, row_count bigint")


def export_shop_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return snapshot.export_snapshot(spark, load_shop(spark, root), target or fresh_dir(spark, "snapshot"))


def restore_shop_snapshot(spark: SparkSession, snapshot_dir: str, source_root: str) -> DataFrame:
    """Verify a snapshot against the source tables it was taken from."""
    return snapshot.verify_snapshot(spark, snapshot_dir, load_shop(spark, source_root))


def load_received_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Make a new shop database of the snapshot received under ``root``, checked against its manifest."""
    return snapshot.load_snapshot(spark, root, target or fresh_dir(spark, "received"))


def transfer_shop_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    temporary = fresh_dir(spark, "transfer-snapshot")
    return snapshot.transfer(spark, load_shop(spark, root), temporary, target or fresh_dir(spark, "transfer"))


def load_if_clean(spark: SparkSession, db: dict[str, DataFrame], target: str) -> list[tuple[str, str, str, int]]:
    """Write the six tables to ``target`` only when no declared rule is broken.

    Every per-rule count is computed and logged before deciding; any violation
    raises ``IntegrityError`` before a single table is written.
    """
    rows = [(r.rule, r.table_name, r.column_name, int(r.violations))
            for r in integrity.violation_counts(db).collect()]
    for rule, table, column, n in rows:
        LOG.info("integrity %s %s.%s: %d", rule, table, column, n)
    integrity.enforce(_rows_df(spark, rows, "rule string, table_name string, column_name string, violations bigint"))
    for table in SHOP_TABLES:
        snapshot.write_counted(db[table], table_path(target, table))
    return rows


# -- layout and statistics ---------------------------------------------------------------

def optimize_layout(spark: SparkSession, root: str, target: str | None = None, buckets: int | None = None,
                    database: str = "shop_laid_out") -> DataFrame:
    """Rewrite the growing tables laid out for access, and offer the whole shop as ``catalog:<database>``.

    Jobs that read by that name join orders with their lines without a shuffle.
    """
    written = layout.optimize_layout(spark, load_shop(spark, root, layout.LAYOUT_TABLES), target or fresh_dir(spark, "layout"), buckets, database)
    layout.register(spark, root, [t for t in SHOP_TABLES if t not in written], database)
    return _rows_df(spark, [(t, n) for t, (_, n) in written.items()], "table_name string, row_count bigint")


def analyze_tables(spark: SparkSession, root: str, database: str = "shop_analyzed") -> DataFrame:
    """Exact column statistics; the planner's own statistics are recorded in the catalog too.

    A folder's tables are entered in ``database`` first. Jobs that read ``catalog:<database>``
    are planned with the recorded figures.
    """
    if root.startswith(CATALOG):
        names = [f"{root.removeprefix(CATALOG)}.{t}" for t in SHOP_TABLES]
    else:
        names = layout.register(spark, root, SHOP_TABLES, database)
    layout.analyze(spark, names)
    db = load_shop(spark, root)
    parts = [layout.column_statistics(db[t], t) for t in SHOP_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- restartable loads -------------------------------------------------------------------

def bulk_load_order_lines(spark: SparkSession, root: str, target: str | None = None,
                          load_id: str | None = None, batch_rows: int = 5000) -> DataFrame:
    """Append all stored lines to the line table under ``target`` in committed batches."""
    target = target or fresh_dir(spark, "bulk-load")
    counts = loading.bulk_append(spark, scan_table(spark, root, ORDER_ITEMS), table_path(target, ORDER_ITEMS),
                                 load_id or uuid.uuid4().hex[:12], batch_rows)
    return _rows_df(spark, [counts], "loaded_rows bigint, total_rows bigint")


def current_customer_profile(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bring the profile table under ``target`` up to date with the stored customer rows and return it.

    Stored rows are corrections in arrival order: file modification time, file path, row
    position in the file. The last one of an id is its current row. A table that holds
    profiles already keeps those of other ids, so later corrections can be stored on their own.
    """
    target = target or fresh_dir(spark, "profiles")
    rows = scan_table(spark, root, CUSTOMERS).select(
        "*", F.col("_metadata.file_modification_time").alias("_t"),
        F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r"))
    loading.upsert_latest(spark, rows, table_path(target, CUSTOMERS), "id", ["_t", "_f", "_r"])
    return scan_table(spark, target, CUSTOMERS)


# -- validation ------------------------------------------------------------------------

def _row_and_repeat_counts() -> list:
    """Rows written and extra stored copies they stand for."""
    return [F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.col(validate.COPIES_COLUMN) - 1), F.lit(0)).alias("extra")]


# Tables whose parents are all assessed in an earlier level; tables of one level
# are assessed together.
VALIDATION_LEVELS = [[CATEGORIES, ORDER_STATUSES, CUSTOMERS], [PRODUCTS, ORDERS], [ORDER_ITEMS]]


def _assess_and_write(spark: SparkSession, table: str, rows: DataFrame, kept_ids: dict[str, DataFrame],
                      clean_root: str, quarantine_root: str, scratch: Scratch) -> tuple[str, int, int, int]:
    assessed = validate.assess(table, rows, kept_ids, scratch.keep)
    kept_obs = Observation(f"kept_{table}_{uuid.uuid4().hex[:6]}")
    bad_obs = Observation(f"bad_{table}_{uuid.uuid4().hex[:6]}")
    (assessed.where(F.size(validate.RULES_COLUMN) == 0).observe(kept_obs, *_row_and_repeat_counts())
     .select(*SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(table_path(clean_root, table)))
    (validate.quarantined(assessed, table).observe(bad_obs, *_row_and_repeat_counts())
     .write.mode("overwrite").parquet(table_path(quarantine_root, table)))
    k, b = kept_obs.get, bad_obs.get
    return table, int(k["rows"]), int(b["rows"]), int(k["extra"]) + int(b["extra"])


def validate_tables(spark: SparkSession, db: dict[str, DataFrame], clean_root: str,
                    quarantine_root: str) -> DataFrame:
    """Assess tables parents first; write clean and quarantined rows; return per-table counts.

    Each level's tables are assessed together; a child reads the ids of its
    parents' kept rows back from the written clean tables.
    """
    results: dict[str, tuple[str, int, int, int]] = {}
    kept_ids: dict[str, DataFrame] = {}
    for level in VALIDATION_LEVELS:
        with Scratch(spark, "assessed") as scratch:
            done = run_together([lambda t=t: _assess_and_write(spark, t, db[t], kept_ids, clean_root, quarantine_root, scratch)
                                 for t in level])
        for row in done:
            results[row[0]] = row
            kept_ids[row[0]] = scan_table(spark, clean_root, row[0], ["id"])
    return _rows_df(spark, [results[t] for t in SHOP_TABLES],
                    "table_name string, kept_rows bigint, quarantined_rows bigint, repeats_dropped bigint")


def validate_shop_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "validated")
    return validate_tables(spark, load_shop(spark, root), f"{target}/clean", f"{target}/quarantine")


# -- reports and seeding -------------------------------------------------------------------

def shop_report_suite(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the seven business reports and write each as its own result table."""
    target = target or fresh_dir(spark, "reports")
    db = load_shop(spark, root)
    names = list(REPORTS)
    counts = run_together([lambda n=n: snapshot.write_counted(REPORTS[n](db), f"{target}/{n}") for n in names])
    return _rows_df(spark, list(zip(names, counts)), "report string, row_count bigint")


SEEDED = "shop_seeded"  # catalog database of the latest seeded shop


def seed_dataset(spark: SparkSession, inputs: dict[str, DataFrame], target: str,
                 seed: int = gen.SEED, buckets: int | None = None,
                 database: str = SEEDED) -> tuple[DataFrame, dict[str, float]]:
    """Generate, load, lay out, verify and analyse a shop database keyed by the inputs' ids.

    Tables are written parents first (lookups and customers, then products and
    orders, then lines), each replacing an earlier copy, and the growing ones
    go straight into their access layout (``sources.layout``): each table is
    written once. After loading, foreign keys are checked on the written
    tables and any orphan fails the job; then catalog statistics are computed.
    Returns per-table row counts and the elapsed seconds of each phase.
    """
    timings: dict[str, float] = {}
    started = time.perf_counter()
    counts: dict[str, int] = {}
    customers = gen.generate_customers(inputs[CUSTOMERS].select("id").distinct(), seed)
    products = gen.generate_products(inputs[PRODUCTS].select("id").distinct(), seed)
    sizes, counts[CUSTOMERS] = run_together([
        lambda: {r.lookup: r["count"] for r in write_lookups(spark, inputs, target).groupBy("lookup").count().collect()},
        lambda: snapshot.write_counted(customers, table_path(target, CUSTOMERS)),
    ])
    counts[ORDER_STATUSES], counts[CATEGORIES] = sizes.get("order_statuses", 0), sizes.get("categories", 0)
    # Orders have three lines on average.
    buckets = buckets or layout.bucket_count(spark, 3 * inputs[ORDERS].count())
    orders = gen.generate_orders(inputs[ORDERS].select("id").distinct(), scan_table(spark, target, CUSTOMERS, ["id"]),
                                 seed)
    counts[PRODUCTS], counts[ORDERS] = run_together([
        lambda: layout.save_laid_out(spark, PRODUCTS, products, target, buckets, database)[1],
        lambda: layout.save_laid_out(spark, ORDERS, orders, target, buckets, database)[1],
    ])
    lines = gen.generate_order_items(scan_table(spark, target, ORDERS, ["id"]),
                                     scan_table(spark, target, PRODUCTS, ["id", "price"]), seed)
    _, counts[ORDER_ITEMS] = layout.save_laid_out(spark, ORDER_ITEMS, lines, target, buckets, database)
    timings["generate_load_layout"] = time.perf_counter() - started

    t = time.perf_counter()
    orphans = integrity.check_foreign_keys(load_shop(spark, target)).count()
    if orphans:
        raise integrity.IntegrityError(f"{orphans} orphan rows after loading")
    timings["verify"] = time.perf_counter() - t

    t = time.perf_counter()
    plain = layout.register(spark, target, [t for t in SHOP_TABLES if t not in layout.LAYOUT_TABLES], database)
    layout.analyze(spark, plain + [f"{database}.{t}" for t in layout.LAYOUT_TABLES])
    timings["statistics"] = time.perf_counter() - t
    timings["total"] = time.perf_counter() - started

    order = [ORDER_STATUSES, CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS]
    result = _rows_df(spark, [(tb, counts[tb]) for tb in order], "table_name string, row_count bigint")
    return result, timings


# Row counts of a generated database at scale 1.
SCALE_ONE = {CUSTOMERS: 150_000, PRODUCTS: 8_000, ORDERS: 700_000}


def literal_lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """The fixed lookups built from their literal lists; the id is the list position from 1."""
    from ordermill.functions.vocab import CATEGORY_NAMES

    return {ORDER_STATUSES: spark.createDataFrame(list(enumerate(STATUS_NAMES, start=1)), SCHEMAS[ORDER_STATUSES]),
            CATEGORIES: spark.createDataFrame(list(enumerate(CATEGORY_NAMES, start=1)), SCHEMAS[CATEGORIES])}


def generate_shop_dataset(spark: SparkSession, target: str, scale: float = 1.0, seed: int = gen.SEED,
                          partitions: int | None = None, buckets: int | None = None, database: str = SEEDED,
                          lookups: dict[str, DataFrame] | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Generate a complete database of ``scale`` times the standard size into ``target``.

    Ids are dense ranges from ``spark.range``, already split into ascending
    contiguous partitions, so customers, products and orders need no shuffle, order
    lines are numbered without one, and their product prices are recomputed from
    the products' own draws instead of joined. Parents are written before the tables
    that refer to them, the growing ones in their access layout; then foreign
    keys are checked on the written tables and statistics computed. ``lookups`` gives the
    order statuses and categories, by default the fixed lists.
    """
    timings: dict[str, float] = {}
    started = time.perf_counter()
    n = {t: max(math.floor(Decimal(str(scale)) * c + Decimal("0.5")), 1) for t, c in SCALE_ONE.items()}  # rounded half up
    # About a million orders (three million lines) per generating task, whatever the scale.
    parts = partitions or max(spark.sparkContext.defaultParallelism, -(-n[ORDERS] // 1_000_000))
    buckets = buckets or layout.bucket_count(spark, 3 * n[ORDERS])
    lookups = lookups or literal_lookups(spark)
    ids = {t: spark.range(1, c + 1, numPartitions=parts) for t, c in n.items()}
    orders = gen.generate_orders(ids[ORDERS], None, seed, customer_count=n[CUSTOMERS])
    lines = gen.generate_dense_order_items(ids[ORDERS].select(F.col("id").alias("order_id")), n[PRODUCTS], seed)
    writes = {
        ORDER_STATUSES: lambda: snapshot.write_counted(lookups[ORDER_STATUSES], table_path(target, ORDER_STATUSES)),
        CATEGORIES: lambda: snapshot.write_counted(lookups[CATEGORIES], table_path(target, CATEGORIES)),
        CUSTOMERS: lambda: snapshot.write_counted(gen.generate_customers(ids[CUSTOMERS], seed),
                                                  table_path(target, CUSTOMERS)),
        PRODUCTS: lambda: layout.save_laid_out(spark, PRODUCTS, gen.generate_products(ids[PRODUCTS], seed),
                                               target, buckets, database)[1],
        ORDERS: lambda: layout.save_laid_out(spark, ORDERS, orders, target, buckets, database)[1],
        ORDER_ITEMS: lambda: layout.save_laid_out(spark, ORDER_ITEMS, lines, target, buckets, database)[1],
    }
    counts = {}
    for level in ([ORDER_STATUSES, CATEGORIES, CUSTOMERS], [PRODUCTS, ORDERS], [ORDER_ITEMS]):
        counts |= dict(zip(level, run_together([writes[t] for t in level])))
    timings["generate_load_layout"] = time.perf_counter() - started

    t = time.perf_counter()
    orphans = integrity.check_foreign_keys(load_shop(spark, target)).count()
    if orphans:
        raise integrity.IntegrityError(f"{orphans} orphan rows after loading")
    timings["verify"] = time.perf_counter() - t
    t = time.perf_counter()
    plain = layout.register(spark, target, [t for t in SHOP_TABLES if t not in layout.LAYOUT_TABLES], database)
    layout.analyze(spark, plain + [f"{database}.{t}" for t in layout.LAYOUT_TABLES])
    timings["statistics"] = time.perf_counter() - t
    timings["total"] = time.perf_counter() - started
    order = [ORDER_STATUSES, CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS]
    return _rows_df(spark, [(tb, counts[tb]) for tb in order], "table_name string, row_count bigint"), timings


def _report(spark: SparkSession, target: str, result: DataFrame, timings: dict[str, float]) -> None:
    """Log the row counts and the seconds of each phase, and store them beside the tables."""
    report = {"row_counts": {r.table_name: r.row_count for r in result.collect()},
              "seconds": {k: round(v, 3) for k, v in timings.items()}}
    fs.write_text(spark, f"{target}/_load_report.json", json.dumps(report, indent=2))
    LOG.info("seeded %s: %s", target, json.dumps(report))


def seed_new_shop(spark: SparkSession, root: str, target: str | None = None, scale: float = 1.0, seed: int = gen.SEED) -> DataFrame:
    """Seed a whole shop of any size when there are only the two lookups under ``root``.

    Returns the rows of each table, parents first, named without the shop's prefix.
    """
    lookups = load_shop(spark, root, [ORDER_STATUSES, CATEGORIES])
    check_statuses(lookups[ORDER_STATUSES])
    target = target or fresh_dir(spark, "new-shop")
    result, timings = generate_shop_dataset(spark, target, scale, seed, lookups=lookups)
    _report(spark, target, result, timings)
    return _rows_df(spark, [(r.table_name.removeprefix("shop_"), r.row_count) for r in result.collect()], "table_name string, row_count bigint")


def seed_shop_dataset(spark: SparkSession, root: str, target: str | None = None,
                      seed: int = gen.SEED) -> DataFrame:
    """Seed a synthetic database keyed by the stored tables' ids.

    Row counts and the seconds of each phase are logged and stored beside the
    tables in ``_load_report.json``.
    """
    inputs = load_shop(spark, root, [ORDER_STATUSES, CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS])
    target = target or fresh_dir(spark, "seeded")
    result, timings = seed_dataset(spark, inputs, target, seed)
    _report(spark, target, result, timings)
    return result
