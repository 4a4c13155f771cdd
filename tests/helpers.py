"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

from ordermill.schema import CUSTOMER_FEED, SHOP_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per stored table, stored as one file or a folder of parts."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SHOP_TABLES + [CUSTOMER_FEED]:
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return repr(v)
    return str(v)


def canonical(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_value(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=lambda r: tuple((x is None, x or "") for x in r))


def spark_rows(df):
    table = df.toArrow()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def duck_rows(con, sql: str):
    table = con.sql(sql).to_arrow_table()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]
