"""Declared rules of the shop database, checked as set-based Spark jobs.

Parquet tables enforce no keys, so every rule is a query that returns its
violations, and deletes return new DataFrames instead of changing stored ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import deal_by_key, fits_broadcast, hot_keys, skew_join
from ordermill.schema import (CATEGORIES, CUSTOMERS, DEFAULT_COUNTRY, FOREIGN_KEYS, ORDER_ITEMS,
                              ORDER_STATUSES, ORDERS, PRODUCTS, SCHEMAS, SHOP_TABLES, unique_checks)

Db = dict[str, DataFrame]


class IntegrityError(RuntimeError):
    """Raised when a load breaks a declared rule."""


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicates(db: Db, table: str, column: str) -> DataFrame:
    """Non-null values of one column stored in more than one row, with their row count.

    Grouped in the column's own type (ids as longs) with map-side partial counts, so
    even a value held by a large share of rows is counted before the shuffle; only
    the duplicates are turned into text.
    """
    return (db[table].where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "row_count"))


def check_unique(db: Db) -> DataFrame:
    """Values stored in more than one row of a column declared unique, with their row count."""
    return _stack([_duplicates(db, t, c) for t, c in unique_checks()])


def check_not_null(db: Db, tables: list[str] = SHOP_TABLES) -> DataFrame:
    """Nulls in every required column, one row per table and column, zeros included."""
    parts = []
    for table in tables:
        cols = [f.name for f in SCHEMAS[table].fields]
        counts = db[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.unpivot([], cols, "column_name", "null_count")
                     .select(F.lit(table).alias("table_name"), "column_name", "null_count"))
    return _stack(parts)


def apply_defaults(df: DataFrame, column: str = "country", default: str = DEFAULT_COUNTRY) -> DataFrame:
    """Fill a declared default only when the column is absent; present nulls stay."""
    if column in df.columns:
        return df
    return df.withColumn(column, F.lit(default))


# Parents that are fixed-size lookups, broadcast whole; the rest can be large.
LOOKUP_PARENTS = {CATEGORIES, ORDER_STATUSES}
# Keys on which one value can hold a large share of the child rows.
HOT_KEYS = {"customer_id", "product_id"}


def match_parent(child: DataFrame, parent_ids: DataFrame, key: str, parent: str, how: str,
                 scan: DataFrame | None = None) -> DataFrame:
    """Join child rows to the parent ids on ``key``, choosing the strategy by the parent's kind.

    Lookups are broadcast; hot keys (customers, products) are salted; other keys
    use Spark's own size-based choice. ``scan`` names the stored table that ``child`` was
    worked out from, where hot keys are sought.
    """
    if parent in LOOKUP_PARENTS:
        return child.join(F.broadcast(parent_ids), key, how)
    if key in HOT_KEYS:
        return skew_join(child, parent_ids, key, how, scan=scan)
    return child.join(parent_ids, key, how)


def _orphans(db: Db, child: str, key: str, parent: str, columns: list[str]) -> DataFrame:
    # An anti join needs no distinct parent ids: a repeated id still matches.
    parent_ids = db[parent].select(F.col("id").alias(key))
    rows = db[child].select(*columns).where(F.col(key).isNotNull())
    return match_parent(rows, parent_ids, key, parent, "left_anti")


def check_foreign_keys(db: Db) -> DataFrame:
    """Child rows whose non-null key matches no parent id, across the declared keys."""
    parts = []
    for child, key, parent in FOREIGN_KEYS:
        orphans = _orphans(db, child, key, parent, ["id", key])
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.col("id").alias("row_id"),
                                    F.lit(key).alias("fk_column"), F.lit(parent).alias("parent_table")))
    return _stack(parts)


def violation_counts(db: Db) -> DataFrame:
    """Per rule, table and column: the number of violations, zeros included.

    unique: distinct non-null values stored in more than one row; not_null: rows
    with a null; foreign_key: child rows with a non-null key matching no parent.
    """
    unique = _stack([_duplicates(db, t, c).agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit("unique").alias("rule"), F.lit(t).alias("table_name"),
                             F.lit(c).alias("column_name"), "violations")
                     for t, c in unique_checks()])
    not_null = check_not_null(db).select(F.lit("not_null").alias("rule"), "table_name", "column_name",
                                         F.col("null_count").alias("violations"))
    fk_parts = []
    for child, key, parent in FOREIGN_KEYS:
        orphans = _orphans(db, child, key, parent, [key])
        fk_parts.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                        .select(F.lit("foreign_key").alias("rule"), F.lit(child).alias("table_name"),
                                F.lit(key).alias("column_name"), "violations"))
    return _stack([unique, not_null] + fk_parts)


def enforce(counts: DataFrame) -> list[tuple[str, str, str, int]]:
    """Collect the (small, fixed-size) per-rule counts and fail if any is above zero.

    Every count is gathered before deciding, and all are named in the error.
    """
    rows = [(r.rule, r.table_name, r.column_name, int(r.violations)) for r in counts.collect()]
    broken = [r for r in rows if r[3] > 0]
    if broken:
        detail = "; ".join(f"{rule} {table}.{col}: {n}" for rule, table, col, n in broken)
        raise IntegrityError(f"{len(broken)} rule(s) violated: {detail}")
    return rows


# -- deletes -------------------------------------------------------------------------

def cascade_delete(db: Db, condition: Callable[[DataFrame], Column] | None = None) -> tuple[DataFrame, Db]:
    """Delete the customers matching ``condition`` with their orders and those orders' lines.

    Returns the removed rows as (table_name, row_id), repeats included, and the
    remaining customers, orders and lines. Orders of ids missing from the customer
    table are kept; other tables are untouched.
    """
    cond = condition or (lambda df: F.col("id") % 7 == 0)
    customers, orders, items = db[CUSTOMERS], db[ORDERS], db[ORDER_ITEMS]
    doomed_ids = customers.where(cond(customers)).select(F.col("id").alias("customer_id"))
    hot = [] if fits_broadcast(doomed_ids) else hot_keys(orders, "customer_id")
    removed_orders = skew_join(orders, doomed_ids, "customer_id", "left_semi", hot=hot)
    items, removed_order_ids = deal_by_key(items, (items, "order_id"), (removed_orders.select(F.col("id").alias("order_id")), "order_id"))
    removed_lines = items.join(removed_order_ids, "order_id", "left_semi")
    removed = _stack([
        customers.where(cond(customers)).select(F.lit(CUSTOMERS).alias("table_name"), F.col("id").alias("row_id")),
        removed_orders.select(F.lit(ORDERS).alias("table_name"), F.col("id").alias("row_id")),
        removed_lines.select(F.lit(ORDER_ITEMS).alias("table_name"), F.col("id").alias("row_id")),
    ])
    remaining = dict(db)
    remaining[CUSTOMERS] = customers.where(~F.coalesce(cond(customers), F.lit(False)))
    remaining[ORDERS] = skew_join(orders, doomed_ids, "customer_id", "left_anti", hot=hot)
    remaining[ORDER_ITEMS] = items.join(removed_order_ids, "order_id", "left_anti")
    return removed, remaining


def cascade_delete_orders(db: Db, condition: Callable[[DataFrame], Column]) -> tuple[DataFrame, Db]:
    """Delete the orders matching ``condition`` with their lines; customers are untouched.

    An order is chosen by its id: if any of its stored rows matches, all of them go.
    """
    orders, items = deal_by_key(db[ORDER_ITEMS], (db[ORDERS], "id"), (db[ORDER_ITEMS], "order_id"))
    chosen = orders.where(condition(orders)).select("id").distinct()
    removed_orders = orders.join(chosen, "id", "left_semi")
    removed_ids = chosen.withColumnRenamed("id", "order_id")
    removed_lines = items.join(removed_ids, "order_id", "left_semi")
    removed = _stack([
        removed_orders.select(F.lit(ORDERS).alias("table_name"), F.col("id").alias("row_id")),
        removed_lines.select(F.lit(ORDER_ITEMS).alias("table_name"), F.col("id").alias("row_id")),
    ])
    remaining = dict(db)
    remaining[ORDERS] = orders.join(chosen, "id", "left_anti")
    remaining[ORDER_ITEMS] = items.join(removed_ids, "order_id", "left_anti")
    return removed, remaining


# Children that block deleting a parent row: parent table -> (child table, key column).
RESTRICTING_CHILDREN = {
    PRODUCTS: (ORDER_ITEMS, "product_id"),
    CATEGORIES: (PRODUCTS, "category_id"),
    ORDER_STATUSES: (ORDERS, "status_id"),
}


def delete_blockers(db: Db, parent: str = PRODUCTS,
                    condition: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Child rows that refer to a parent row targeted for deletion, repeats included."""
    cond = condition or (lambda df: F.col("id") % 7 == 0)
    child, key = RESTRICTING_CHILDREN[parent]
    targets = db[parent].where(cond(db[parent])).select(F.col("id").alias(key)).distinct()
    return (match_parent(db[child], targets, key, parent, "inner")
            .select(F.lit(parent).alias("parent_table"), F.col(key).alias("parent_id"),
                    F.lit(child).alias("child_table"), F.col("id").alias("child_id")))


def restricted_delete(db: Db, parent: str = PRODUCTS,
                      condition: Callable[[DataFrame], Column] | None = None) -> tuple[DataFrame, Db, bool]:
    """Delete targeted parent rows only when no child row refers to them.

    Returns the blockers, the resulting database and whether the delete happened.
    Deciding needs one small action: whether any blocker exists.
    """
    cond = condition or (lambda df: F.col("id") % 7 == 0)
    blockers = delete_blockers(db, parent, cond)
    if not blockers.isEmpty():
        return blockers, dict(db), False
    remaining = dict(db)
    remaining[parent] = db[parent].where(~F.coalesce(cond(db[parent]), F.lit(False)))
    return blockers, remaining, True
