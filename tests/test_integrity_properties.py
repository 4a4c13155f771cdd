"""Integrity jobs on random small databases against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.operators import integrity
from ordermill.plans import storage
from ordermill.schema import (CATEGORIES, CUSTOMERS, FOREIGN_KEYS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS,
                              SCHEMAS, SHOP_TABLES, STATUS_NAMES, unique_checks)
from tests.fixtures import as_db

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
WHEN = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
small_id = st.one_of(st.none(), st.integers(1, 6))


@st.composite
def databases(draw):
    """Random made-up shop tables with repeated rows, repeated keys, nulls and dangling keys."""
    def rows(make, n):
        base = [make(i) for i in range(n)]
        repeats = draw(st.lists(st.sampled_from(base), max_size=2)) if base else []
        return base + repeats

    cats = rows(lambda i: (draw(st.integers(1, 4)), draw(st.sampled_from(["A", "B", "C", None]))),
                draw(st.integers(1, 4)))
    customers = rows(lambda i: (draw(st.integers(1, 6)), "N", draw(st.sampled_from(["a@x", "b@x", "c@x", None])),
                                "T", draw(st.sampled_from(["Estonia", None])), WHEN), draw(st.integers(1, 6)))
    products = rows(lambda i: (draw(st.integers(1, 6)), "P", draw(small_id), Decimal("1.50")), draw(st.integers(1, 6)))
    orders = rows(lambda i: (draw(st.integers(1, 8)), draw(small_id), draw(st.integers(0, 6)), dt.date(2024, 1, 1)),
                  draw(st.integers(1, 8)))
    items = rows(lambda i: (draw(st.integers(1, 12)), draw(st.integers(1, 9)), draw(small_id),
                            draw(st.sampled_from([1, 2, None])), Decimal("2.00")), draw(st.integers(1, 12)))
    return {CATEGORIES: cats, ORDER_STATUSES: list(enumerate(STATUS_NAMES, start=1)), CUSTOMERS: customers,
            PRODUCTS: products, ORDERS: orders, ORDER_ITEMS: items}


def col_index(table, column):
    return SCHEMAS[table].fieldNames().index(column)


def python_orphans(data):
    out = []
    for child, key, parent in FOREIGN_KEYS:
        ids = {r[0] for r in data[parent]}
        k = col_index(child, key)
        out += [(child, r[0], key, parent) for r in data[child] if r[k] is not None and r[k] not in ids]
    return sorted(out, key=str)


def python_gate(data):
    counts = {}
    for table, column in unique_checks():
        k = col_index(table, column)
        c = Counter(r[k] for r in data[table] if r[k] is not None)
        counts[("unique", table, column)] = sum(1 for n in c.values() if n > 1)
    for table in SHOP_TABLES:
        for i, name in enumerate(SCHEMAS[table].fieldNames()):
            counts[("not_null", table, name)] = sum(1 for r in data[table] if r[i] is None)
    for child, key, parent in FOREIGN_KEYS:
        counts[("foreign_key", child, key)] = sum(1 for o in python_orphans(data) if o[0] == child and o[2] == key)
    return counts


def python_validate(data):
    summary, kept_ids = {}, {}
    for table in SHOP_TABLES:
        copies = Counter(data[table])
        distinct = list(copies)
        cols = SCHEMAS[table].fieldNames()
        shared = {}
        for t, column in unique_checks():
            if t == table:
                k = cols.index(column)
                c = Counter(r[k] for r in distinct if r[k] is not None)
                shared[k] = {v for v, n in c.items() if n > 1}
        kept = []
        for r in distinct:
            bad = any(v is None for v in r) or any(r[k] in vals for k, vals in shared.items())
            for child, key, parent in FOREIGN_KEYS:
                if child == table and r[cols.index(key)] is not None and r[cols.index(key)] not in kept_ids[parent]:
                    bad = True
            if not bad:
                kept.append(r)
        kept_ids[table] = {r[0] for r in kept}
        summary[table] = (len(kept), len(distinct) - len(kept), sum(n - 1 for n in copies.values()))
    return summary


@SLOW
@given(databases())
def test_orphans_and_gate_match_python(spark, data):
    db = as_db(spark, data)
    got = sorted([tuple(r) for r in integrity.check_foreign_keys(db).collect()], key=str)
    assert got == python_orphans(data)
    gate = {(r.rule, r.table_name, r.column_name): r.violations for r in integrity.violation_counts(db).collect()}
    assert gate == python_gate(data)


@SLOW
@given(databases())
def test_cascade_delete_matches_python(spark, data):
    removed, remaining = integrity.cascade_delete(as_db(spark, data), lambda df: F.col("id") % 2 == 0)
    doomed = {r[0] for r in data[CUSTOMERS] if r[0] % 2 == 0}
    gone_orders = [r for r in data[ORDERS] if r[1] in doomed]
    gone_ids = {r[0] for r in gone_orders}
    want = ([(CUSTOMERS, r[0]) for r in data[CUSTOMERS] if r[0] in doomed] + [(ORDERS, r[0]) for r in gone_orders]
            + [(ORDER_ITEMS, r[0]) for r in data[ORDER_ITEMS] if r[1] in gone_ids])
    assert sorted(tuple(r) for r in removed.collect()) == sorted(want)
    assert remaining[ORDER_ITEMS].count() == len(data[ORDER_ITEMS]) - sum(1 for t, _ in want if t == ORDER_ITEMS)


@SLOW
@given(databases())
def test_validation_matches_python(spark, data):
    import tempfile

    folder = tempfile.mkdtemp(prefix="ordermill-validate-")
    got = {r.table_name: (r.kept_rows, r.quarantined_rows, r.repeats_dropped)
           for r in storage.validate_tables(spark, as_db(spark, data), f"{folder}/clean", f"{folder}/bad").collect()}
    assert got == python_validate(data)
