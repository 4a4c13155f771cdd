"""Intermediate tables of a job, in a folder of its own under the shared working folder."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import fresh_dir
from ordermill.sources import fs


class Scratch:
    """Stores intermediate results, which cuts their lineage and gives the planner their true size.

    Executors can be lost at any time; what was stored stays. ``close`` removes the folder
    once no result is read from it any more.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark, self.folder, self.names = spark, fresh_dir(spark, label), count(1)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self.folder}/{next(self.names)}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        fs.delete_tree(self.spark, self.folder)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()
