"""Clean a text corpus for training, stage by stage.

Each stage takes (spark, docs, root), where ``root`` holds the other tables, and returns
the documents it keeps. Its result is stored and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.common import read_table, stored
from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.mixing import mix_documents
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.repeated_lines import drop_repeated_lines
from ordermill.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return drop_toxic(docs, read_table(spark, root, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without runs of lines that an earlier one holds; those left without a word go."""
    kept = drop_repeated_lines(docs)
    emptied = (kept[kept.columns[-1]] > 0) & ~kept["text"].rlike(r"[^\x20\x09-\x0D]")
    return kept.where(~emptied | kept["text"].isNull()).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


STAGES = [("toxicity", toxicity), ("line_dedup", line_dedup), ("near_dedup", near_dedup),
          ("decontamination", decontamination), ("mixing", mixing)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents stored under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
