"""A small hand-made shop database whose report results are worked out by hand.

The names, emails and towns are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import (CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, ORDERS, PRODUCTS,
                              SCHEMAS, STATUS_NAMES)
from ordermill.sources.writers import write_tables

CREATED = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def golden_rows() -> dict[str, list[tuple]]:
    d = dt.date.fromisoformat
    return {
        CATEGORIES: [(1, "Alpha"), (2, "Beta"), (3, "Unused")],
        ORDER_STATUSES: [(i, n) for i, n in enumerate(STATUS_NAMES, start=1)],
        CUSTOMERS: [(1, "Ann", "ann@example.com", "Tallinn", "Estonia", CREATED),
                    (2, "Bo", "bo@example.com", "Pärnu", "Estonia", CREATED),
                    (3, "Cy", "cy@example.com", "Oslo", "Norway", CREATED),
                    (4, "Di", "di@example.com", "Riga", "Latvia", CREATED)],
        PRODUCTS: [(1, "Lamp", 1, Decimal("10.00")), (2, "Lamp", 1, Decimal("20.00")),
                   (3, "Book", 2, Decimal("5.00")), (4, "Unsold", 2, Decimal("1.00"))],
        ORDERS: [(1, 1, 4, d("2023-12-31")), (2, 1, 5, d("2024-01-20")), (3, 2, 1, d("2024-01-31")),
                 (4, 3, 2, d("2024-02-01")), (5, 1, 3, d("2024-02-29")), (6, 3, 1, d("2024-01-31")),
                 (7, 3, 4, d("2024-02-10"))],
        ORDER_ITEMS: [(1, 1, 1, 2, Decimal("9.50")), (2, 1, 3, 1, Decimal("5.00")),
                      (3, 2, 2, 3, Decimal("20.00")), (4, 3, 1, 1, Decimal("10.00")),
                      (5, 3, 1, 1, Decimal("10.00")), (6, 4, 3, 1, Decimal("1.00")),
                      (7, 5, 2, 1, Decimal("20.00")), (8, 7, 3, 1, Decimal("1.01"))],
    }


def as_db(spark: SparkSession, rows: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()}


def stored(spark: SparkSession, rows: dict[str, list[tuple]], folder: str) -> str:
    """Write the tables as Parquet under ``folder`` and return it."""
    write_tables(as_db(spark, rows), folder)
    return folder
