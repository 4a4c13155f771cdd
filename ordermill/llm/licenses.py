"""Find licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, the copyright line and
spellings such as "licence" and "license". The canonical form removes these differences, so
equal digests mean the same licence, and one hash join finds all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import read_table, stored
from ordermill.llm.license_texts import KNOWN_TEXTS

# Spellings that licence texts use for the same word.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "initialise": "initialize",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "modelled": "modeled",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "organisations": "organizations",
    "recognised": "recognized",
    "sub license": "sublicense",
    "sub licence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "https": "http",
}

# A line that names a holder or year, such as "Copyright (c) 2021 Jo Doe".
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright (?:\(c\)|©|<|\[|\p{N})|\(c\) |©)[^\n]*$"


def _plain(text: Column) -> Column:
    """Lower-case words and line breaks, each with single spaces around it."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), r"\r\n?", "\n"), COPYRIGHT_LINE, "")
    return F.concat(F.lit(" "), F.regexp_replace(F.replace(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\n]+", " "),
                                                           F.lit("\n"), F.lit(" \n ")), "  +", " "), F.lit(" "))


def _respell(text: Column) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
                  EQUIVALENT_SPELLINGS.items(), text)


def _words(plain: Column) -> Column:
    """The canonical form of a whole text: lower-case words with single spaces between them."""
    return F.trim(_respell(F.regexp_replace(F.replace(plain, F.lit("\n"), F.lit(" ")), "  +", " ")))


def _digest(words: Column) -> Column:
    """SHA-256 of canonical words; null when no word is left."""
    return F.sha2(F.nullif(words, F.lit("")), 256)


def _line_digests(plain: Column) -> Column:
    """The digests of a text's lines, each once."""
    lines = F.transform(F.split(_respell(plain), "\n"), F.trim)
    return F.array_distinct(F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.unhex(F.sha2(line, 256))))


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form of a whole text; null when it has no word."""
    return _digest(_words(_plain(text)))


def known_digests(known: DataFrame) -> DataFrame:
    """License and digest for each known text (columns license, text); one row for each digest.

    Where licences share a text, the first name in alphabetical order stands.
    """
    return (known.select("license", canonical_digest(F.col("text")).alias("digest"))
            .where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("license").alias("license")))


def packaged_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with the library."""
    return spark.createDataFrame(KNOWN_TEXTS, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The licence that each whole text is, and the notices among its lines.

    ``docs`` has doc_id and text; other columns are ignored. ``known`` has license and
    text and may be of any size; by default the packaged licences. Returns a row for each
    row of ``docs``: doc_id, digest (of the canonical text), license (null when the text
    is no known licence) and notices (sorted licence names, whole lines that are known
    texts; empty when none). Texts that are null, empty or without a word have a null
    digest and no licence. Rows that repeat are answered alike.
    """
    known = known_digests(known if known is not None else packaged_licenses(docs.sparkSession))
    plain = docs.select("doc_id", _plain(F.col("text")).alias("plain"))
    scanned = stored(plain.select("doc_id", _digest(_words(F.col("plain"))).alias("digest"),
                                  _line_digests(F.col("plain")).alias("lines"))
                     .withColumn("row", F.xxhash64("doc_id", "digest")), "digests")
    found = (scanned.select("row", F.explode("lines").alias("line"))
             .join(known.select(F.unhex("digest").alias("line"), "license"), "line")
             .groupBy("row").agg(F.sort_array(F.collect_set("license")).alias("notices")))
    return (scanned.join(known, "digest", "left").join(found, "row", "left")
            .select("doc_id", "digest", "license",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence and licence notices of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
