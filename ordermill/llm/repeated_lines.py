"""Delete runs of lines that occur earlier in the corpus, by winnowing over line hashes.

From each line on, a window covers the lines needed for a minimum number of words; another
reaches back from each line in the same way. The smallest line hash of a window is its
fingerprint. Equal windows have equal fingerprints, so only windows whose fingerprint also
occurs at another place can repeat. These are compared whole, forwards and backwards from
their place, with the first place that holds the same lines, and later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.common import WORD, free_name, read_table, stored

_LINE = "\r\n|\r|\n"
_ENDS = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"


def _windows(lines: DataFrame, words: int) -> DataFrame:
    """Windows of at least ``words`` words: document key, first and last line, fingerprint and hash."""
    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("before").rangeBetween(0, words - 1)
    by_end = Window.partitionBy("doc_id", "text_hash").orderBy("after").rangeBetween(1 - words, 0)
    spans = [F.struct(F.min("line").over(w).alias("first"), F.max("line").over(w).alias("last"),
                      F.min("hash").over(w).alias("mark"), F.xxhash64(F.collect_list("hash").over(w)).alias("run"),
                      F.sum("words").over(w).alias("words")) for w in (by_start, by_end)]
    return (lines.select("doc_id", "text_hash", F.array(*spans).alias("spans"))
            .select("doc_id", "text_hash", F.explode(F.array_distinct("spans")).alias("w"))
            .select("doc_id", "text_hash", "w.*").where(F.col("words") >= words).drop("words"))


def repeated_line_spans(docs: DataFrame, words: int = 50) -> DataFrame:
    """Runs of lines that occur earlier: columns doc_id, text_hash, first, last (line numbers from 0).

    ``docs`` has doc_id and text. A run counts when it has at least ``words`` words and the
    same lines, white space at their ends aside, stand at an earlier place: in a document
    that comes first by doc_id, or further up in the same one. Lines without words are
    passed over. Spans may overlap. Where a run overlaps its own first place, as in a line
    repeated many times, that place stays whole.
    """
    size = F.regexp_count("line", F.lit(WORD)).cast("long")
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", _LINE)).alias("at", "line"))
             .select("doc_id", "text_hash", F.col("at").alias("line"), size.alias("words"), F.xxhash64(F.regexp_replace("line", _ENDS, "")).alias("hash"))
             .where("words > 0").distinct())
    total = F.sum("words").over(Window.partitionBy("doc_id", "text_hash").orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("after", total).withColumn("before", F.col("after") - F.col("words"))
    windows = stored(_windows(lines, words), "windows")
    place = F.struct("doc_id", "text_hash", "first")
    marks = windows.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("mark")
    shared = windows.join(marks, "mark", "left_semi")
    origins = shared.groupBy("mark", "run").agg(F.min(F.struct("doc_id", "text_hash", "first", "last")).alias("origin"), F.max(place).alias("latest"))
    origins = origins.where(F.struct("origin.doc_id", "origin.text_hash", "origin.first") != F.col("latest")).drop("latest")
    same = F.struct("doc_id", "text_hash") == F.struct("origin.doc_id", "origin.text_hash")
    first = F.when(same, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return (shared.join(origins, ["mark", "run"])
            .where(place != F.struct("origin.doc_id", "origin.text_hash", "origin.first"))
            .select("doc_id", "text_hash", first.alias("first"), "last").where("first <= last").distinct())


def drop_repeated_lines(docs: DataFrame, words: int = 50) -> DataFrame:
    """``docs`` with later repeats of runs of lines taken out of ``text``.

    All columns stay, and ``lines_removed`` is added last, with an underscore where the name is taken. Texts that lose nothing stay as they
    are, byte for byte; null and empty texts too. A text that repeats as a whole becomes
    empty. Rows that repeat under one doc_id count as one and are treated alike.
    """
    spans = repeated_line_spans(docs, words)
    drops = (spans.select("doc_id", "text_hash", F.explode(F.sequence("first", "last")).alias("line"))
             .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash")).agg(F.collect_set("line").alias("drop")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("words"))
    lines = F.split("words", _LINE)
    kept = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drop")), lambda i: F.get(F.col("lines"), i)), "\n")
    joined = rows.join(drops, F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("words") == F.col("of_hash")), "left")
    text = F.when(F.col("drop").isNull(), F.col("words")).otherwise(kept).alias("text")
    return (joined.withColumn("lines", F.when(F.col("drop").isNotNull(), lines))
            .select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
                    F.coalesce(F.size("drop"), F.lit(0)).alias(free_name("lines_removed", docs.columns))))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its later repeats of lines."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
