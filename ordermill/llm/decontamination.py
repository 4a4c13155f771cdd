"""Find benchmark passages in training texts by spaced-seed hashing.

A spaced seed is a fixed mask over neighbouring words: words under a 1 are hashed, words
under a 0 are ignored. A changed word under a 0 leaves the hash as it is, so passages with
substitutions still meet. Around each meeting point the passage is laid over the text word
by word, and the best stretch decides.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import read_table, stored

SEEDS = ("1101100101", "111000111")  # six hashed words each
SHORTEST = min(map(len, SEEDS))
WITHIN = 3  # words that an item needs to be sought within longer texts
BLOCK = 1_000_000  # benchmark hashes that are broadcast at once
DOCUMENT = ["doc_id", "text_hash"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _seed_hashes(df: DataFrame, keys: list[str], seeds: tuple[str, ...] = SEEDS) -> DataFrame:
    """The hash of every seed at every place of ``words``: the keys, place and seed.

    Each place becomes a row with the words that follow it, so hashing runs on plain columns.
    """
    reach = range(max(map(len, seeds)))
    shifted = F.arrays_zip(*[F.slice("words", i + 1, F.greatest(F.size("words") - i, F.lit(0))).alias(f"w{i}") for i in reach])
    places = df.where(F.size("words") >= min(map(len, seeds))).select(*keys, F.posexplode(shifted).alias("place", "w"))
    hashes = [F.when(F.col(f"w.w{len(s) - 1}").isNotNull(), F.xxhash64(F.lit(s), *[f"w.w{j}" for j, c in enumerate(s) if c == "1"]))
              for s in seeds]
    return places.select(*keys, "place", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def _best_stretch(text: Column, passage: Column) -> Column:
    """The highest sum over a stretch of aligned words: 1 for an equal word, -1 for a changed one."""
    signs = F.zip_with(text, passage, lambda a, b: F.when(a == b, 1).otherwise(-1))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(acc: Column, sign: Column) -> Column:
        now = F.greatest(F.lit(0), acc["now"] + sign)
        return F.struct(now.alias("now"), F.greatest(acc["best"], now).alias("best"))

    return F.aggregate(signs, start, step, lambda acc: acc["best"])


def find_passages(docs: DataFrame, benchmark: DataFrame, least: int = 12) -> DataFrame:
    """Benchmark passages in documents: columns doc_id, text_hash, item_id, overlap, at.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. A row says that the text holds the item, laid with its first word over word
    ``at``, with ``overlap`` more equal words than changed ones in the best stretch. It
    needs at least ``least``, or all words of a shorter item. Items too short for a seed
    (9 words) are looked up by all their words, and those of one or two words, which any text may
    hold by chance, match only a text that has no other words. Case and punctuation do not count. Each document and item
    has one row, for the best place. Null and empty texts hold nothing.
    """
    items = stored(benchmark.select("item_id", _words(F.col("text")).alias("words")).distinct(), "passages")
    hashed = items.withColumn("item", F.xxhash64("words"))
    length = F.size("words").alias("length")
    short = tuple("1" * n for n, in items.select(length).where(F.col("length").between(1, SHORTEST - 1)).distinct().collect())
    seeds = stored(reduce(DataFrame.union, [_seed_hashes(hashed.where(F.size("words") == len(s)), ["item_id", "item"], (s,)) for s in short],
                          _seed_hashes(hashed, ["item_id", "item"])), "seeds")
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    blocks = max(1, ceil(seeds.count() / BLOCK))
    whole = [_seed_hashes(words.where(F.size("words") == len(s)), DOCUMENT, (s,)) for s in short if len(s) < WITHIN]
    placed = reduce(DataFrame.union, whole, _seed_hashes(words, DOCUMENT, SEEDS + tuple(s for s in short if len(s) >= WITHIN)))
    hits = []
    for block in range(blocks):
        part = seeds.where(F.pmod("seed", F.lit(blocks)) == block).withColumnRenamed("place", "item_place")
        hits.append(placed.join(F.broadcast(part), "seed")
                    .select(*DOCUMENT, "item_id", "item", (F.col("place") - F.col("item_place")).alias("at")).distinct())
    laid = stored(reduce(DataFrame.union, hits).distinct(), "hits")
    passages = items.select(F.col("item_id").alias("_item_id"), F.xxhash64("words").alias("_item"), F.col("words").alias("passage"))
    texts = words.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "words")
    under = F.slice("passage", 1 - F.least("at", F.lit(0)), F.size("passage"))
    over = F.slice("words", F.greatest("at", F.lit(0)) + 1, F.size(under))
    best = F.max(F.struct("overlap", (-F.col("at")).alias("back"))).alias("best")
    return (laid.join(passages, F.col("item_id").eqNullSafe(F.col("_item_id")) & (F.col("item") == F.col("_item")))
            .join(texts, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")))
            .select(*DOCUMENT, "item_id", "at", F.size("passage").alias("length"), _best_stretch(over, under).alias("overlap"))
            .where(F.col("overlap") >= F.least(F.lit(least), F.col("length"))).groupBy(*DOCUMENT, "item_id").agg(best)
            .select(*DOCUMENT, "item_id", F.col("best.overlap").alias("overlap"), (-F.col("best.back")).alias("at")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = find_passages(docs, benchmark).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("row.text") == F.col("_hash")), "left_anti").select("row.*")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "overlap", "at")
