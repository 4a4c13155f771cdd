"""Helpers shared by the text operators: reading, storing and naming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared working folder and read it back.

    This cuts the lineage: later jobs read the files, which survive lost executors.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(seed: int, *keys: Column) -> Column:
    """A repeatable number from 0 up to, not including, 1 for each row key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, or with underscores added until no column in ``taken`` has it, case aside."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name
