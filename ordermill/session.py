"""Spark session defaults and the shared working folder of write jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time, adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting, broadcast switching).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.cbo.enabled": "true",  # plan with the row counts recorded in the catalog
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Suggested settings for very large inputs (tens of terabytes, hundreds of executors):
# many initial shuffle partitions that adaptive execution coalesces to ~256 MB each,
# 512 MB scan splits, skew splitting above 512 MB, and the broadcast threshold kept
# modest because Parquet sizes understate in-memory sizes.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.fileCompressionFactor": "3.0",
}


def build_session(master: str | None = None, app_name: str = "ordermill",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and written tables.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can reach.
    Only when the session names none (a local run or a test) is a fresh local folder
    made and registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not re.match(r"local(\[|$)", conf.get("spark.master", "")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="ordermill-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the working folder, unique per call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
