"""Writing shop tables as Parquet folders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ordermill.sources.tables import table_path


def write_tables(db: dict[str, DataFrame], root: str, tables: Iterable[str] | None = None,
                 mode: str = "overwrite") -> None:
    """Write tables to ``root``, one ``<table>.parquet`` folder each, in the given order.

    ``overwrite`` replaces an earlier copy, including a partial one left by a
    stopped run, so a rerun never doubles rows.
    """
    for table in tables if tables is not None else db:
        db[table].write.mode(mode).parquet(table_path(root, table))
