"""Mix document sources to target weights by pivotal dependent rounding.

A source that shall give 1.4 times its words needs every document once and 40% of its
documents a second time. Rounding each document on its own would miss the target by
chance. Pivotal rounding keeps the sum: two fractional probabilities meet, mass moves at
random from one to the other until one of them is 0 or 1, and the other goes on.

Meeting the documents of a block in order of size makes a chain. After i documents the
unit that goes on holds the fractional part of the sum of i probabilities, whoever it is,
so window functions give every step at once. Blocks hold a bounded number of documents
whatever the size of a source; what goes on from each block meets in blocks of the next
level, up to one unit for each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.common import WORD, free_name, read_table, stored, uniform

ONE = 1 << 40  # a probability of 1, in whole steps, so that sums are exact
BLOCK = 4096  # documents that meet in one block, about


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Target size for each source: columns source, source_size, rows, target.

    ``sizes`` has source and size. Sources in code point order, null last, take the
    ``weights`` in turn and share the sum of all sizes. None gets more than
    ``max_copies`` times its size; the excess goes to the others by weight.

    With sources in order of the level at which they reach their limit, the level common
    to all others is the highest of "what is left over the weights that are left".
    The windows run over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
            .withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", turn.cast("double"))
            .withColumn("cap", F.col("source_size").cast("double") * max_copies)
            .withColumn("left", F.sum("source_size").over(everything) + F.col("cap")
                        - F.sum("cap").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("open", F.sum("weight").over(everything) + F.col("weight")
                        - F.sum("weight").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything))
            .select("source", "source_size", "rows", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _meet(units: DataFrame, level: int, seed: int) -> DataFrame:
    """One level of the tree: sets ``extra`` where a unit is settled, else its new ``mass``."""
    blocks = F.ceil(F.col("rows") / F.lit(float(BLOCK) ** level))
    block = F.pmod(F.xxhash64(F.lit(seed + level), "tie"), blocks)
    by_size = Window.partitionBy("source", "block").orderBy("size", "tie")
    back = Window.partitionBy("source", "block").orderBy(F.col("step").desc())
    held, comes = F.col("held"), F.col("mass")
    draw = uniform(seed - level, F.col("tie"), F.col("step"))
    return (units.withColumn("block", block)
            .withColumn("step", F.row_number().over(by_size))
            .withColumn("total", F.sum("mass").over(by_size.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("held", F.pmod(F.col("total") - comes, F.lit(ONE)))
            .withColumn("full", held + comes >= ONE)
            # The newcomer goes on in place of the unit held so far.
            .withColumn("swap", (F.col("step") == 1) | F.when(
                F.col("full"), draw * (2 * ONE - held - comes) < ONE - comes).otherwise(draw * (held + comes) >= held))
            # A unit that went on is settled where the next one takes its place.
            .withColumn("later", F.last(F.when(F.col("swap"), F.col("full")), ignorenulls=True)
                        .over(back.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("extra", F.when(F.col("swap"), F.col("later")).otherwise(F.col("full")).cast("int"))
            .withColumn("mass", F.pmod(F.max("total").over(Window.partitionBy("source", "block")), F.lit(ONE)))
            .select(*units.columns, "extra"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3,
                seed: int = 11) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has doc_id, source and text; other columns are ignored. Returns a row for
    each row of ``docs``: doc_id, text_hash, source, size (words), source_size, target
    (words wanted from its source) and copies, from 0 to ``max_copies``. The copies of a
    source add up to its target, with at most one document over or under.

    A null text has size 0. Null sources form one source. Rows that repeat count one by
    one. An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size")), "sizes")
    sources = stored(source_targets(sizes, weights, max_copies), "sources")
    rows = sources.agg(F.max("rows")).first()[0] or 0
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shares = sources.withColumn("share", share).withColumnRenamed("source", "_source")
    units = (sizes.join(shares, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("whole", F.floor("share").cast("int"))
             .withColumn("mass", F.least(F.lit(ONE - 1), F.round((F.col("share") - F.col("whole")) * ONE).cast("long")))
             .withColumn("tie", F.xxhash64(F.lit(seed), "doc_id", "text_hash")))
    settled, level = [], 0
    while level == 0 or rows > BLOCK ** level:
        level += 1
        met = stored(_meet(units, level, seed), "mix")
        settled.append(met.where(F.col("extra").isNotNull()))
        units = met.where(F.col("extra").isNull()).drop("extra")
    last = (uniform(seed, F.col("tie")) * ONE < F.col("mass")).cast("int")
    result = units.withColumn("extra", last)
    for part in settled:
        result = result.unionByName(part)
    return result.select("doc_id", "text_hash", "source", "size", "source_size", "target",
                         (F.col("whole") + F.col("extra")).alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each as often as ``mix_sources`` says, numbered in ``copy`` from 1.

    Rows that share doc_id, source and text give their copies to one of them.
    """
    keys = ["_doc", "_source", "_hash"]
    mixed = (mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"))
             .agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0"))
    whole = docs.select(F.struct(*docs.columns).alias("_whole"), F.col("doc_id").alias("_d"), F.col("source").alias("_s"), F.xxhash64("text").alias("_h"))
    same = F.col("_d").eqNullSafe(F.col("_doc")) & F.col("_s").eqNullSafe(F.col("_source")) & (F.col("_h") == F.col("_hash"))
    return (whole.join(mixed, same).dropDuplicates(keys)
            .select("_whole.*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias(free_name("copy", docs.columns))))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the words that the mix takes from it, repeats counted."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")
