"""Scans of the stored shop tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schema import SCHEMAS, SHOP_TABLES


CATALOG = "catalog:"  # a root "catalog:shop" names the tables of the catalog database shop


def table_path(root: str, table: str) -> str:
    """Location of one stored table under a database folder."""
    if root.startswith(CATALOG):
        raise ValueError(f"{root} is a catalog database, not a folder")
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_path(root: str, table: str) -> str:
    """A path pattern a file stream can watch for a table, stored as one file or a folder."""
    return f"{root.rstrip('/')}/{table}.parquet*"


def scan_table(spark: SparkSession, root: str, table: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read a stored table with its declared schema, whole or by selected columns.

    Where ``root`` names a catalog database, the planner also learns the table's buckets and
    recorded statistics (``sources.layout``).

    The schema is given, never inferred, and columns come back in declared order
    even from a folder partitioned by one of them; folder-derived columns that are
    not part of the table are dropped. The column selection is pushed into the
    Parquet scan, so unselected columns are not read.
    """
    schema = SCHEMAS[table]
    if root.startswith(CATALOG):
        df = spark.table(f"{root.removeprefix(CATALOG)}.{table}")
    else:
        df = spark.read.schema(schema).parquet(table_path(root, table))
    return df.select(*(schema.fieldNames() if columns is None else columns))


def conform_table(df: DataFrame, table: str, defaults: dict[str, object] | None = None) -> DataFrame:
    """Put rows into a table's declared columns and types.

    Present columns are converted with ``try_cast`` (a value that does not convert
    becomes null for the not-null check to report, never an error); an absent
    column takes its declared default when ``defaults`` names one, else null.
    Extra columns are dropped.
    """
    defaults = defaults or {}
    out = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            out.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*out)


def load_shop(spark: SparkSession, root: str,
              tables: Iterable[str] = SHOP_TABLES) -> dict[str, DataFrame]:
    """The shop database as a dict of lazily scanned DataFrames."""
    return {t: scan_table(spark, root, t) for t in tables}
