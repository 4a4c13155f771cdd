"""Quality rules over documents, kept in a ledger of failure bits.

Every rule is evaluated once for each document. The ledger stores what was measured and one
bit for each rule that failed. A policy is a set of rules, so applying another version of it,
or asking what a rule changes, takes bit operations on the ledger and no look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm.common import read_table, stored
from ordermill.llm.hashing import U, mixed, pieces, run_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_small", "n_bare_words")

# Each rule and when a document fails it. The position is its bit; add new rules at the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: F.col("n_repeat_words") * 100 > F.col("n_words") * 50,
    "symbols": lambda: F.col("n_symbols") * 10 > F.col("n_words"),
    "repeated_lines": lambda: F.col("n_dup_lines") * 2 > F.col("n_lines"),
    "short_words": lambda: F.col("word_chars") < F.col("n_words") * 3,
    "long_words": lambda: F.col("word_chars") > F.col("n_words") * 12,
    "capitals": lambda: F.col("n_capitals") > F.col("n_small"),
    "bare_words": lambda: F.col("n_bare_words") * 5 > F.col("n_words"),
}
BASE = ("few_words", "repeated_words")
POLICIES = {1: BASE, 2: (*BASE, "symbols", "repeated_lines", "short_words", "long_words"), 3: tuple(RULES)}

_BYTES = np.arange(256)
_GAP = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SMALL = (_BYTES >= 97) & (_BYTES <= 122)
_FIRST = (_BYTES & 0xC0) != 0x80  # of the bytes of a character
_LETTER = _CAPITAL | _SMALL | (_BYTES >= 128)


def _times(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each entry occurs with the same owner."""
    _, entry, counts = np.unique(mixed(hashes + mixed(owner.astype(np.uint64))), return_inverse=True, return_counts=True)
    return counts[entry]


def measured(texts: list[bytes]) -> np.ndarray:
    """What the rules need to know of each text: one row each, columns as in MEASURES.

    Words are runs of bytes other than the space and the bytes 9 to 13. A repeated word
    stands in a window of three words that the text holds twice or more.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])[:-1]))

    def total(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64)

    def count(owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, minlength=len(texts))

    gap = _GAP[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap)).astype(np.int8)))
    first, end = edges[::2], edges[1::2]
    owner = np.searchsorted(starts, first, "right") - 1
    letters = np.concatenate(([0], np.cumsum(_LETTER[data], dtype=np.int64)))

    words = run_hashes(data, first, end)
    threes = np.flatnonzero(owner[:-2] == owner[2:])
    again = threes[_times(owner[threes], mixed(mixed(words[threes]) + words[threes + 1]) * U(3) + words[threes + 2]) > 1]
    repeated = np.zeros(len(words), dtype=bool)
    for step in range(3):
        repeated[again + step] = True

    line_end = np.flatnonzero(data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    # Lines with a word: some word starts in them.
    worded = np.searchsorted(first, line_end) > np.searchsorted(first, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_owner = np.searchsorted(starts, line_start, "right") - 1
    lines = mixed(run_hashes(data, line_start, line_end) + mixed(line_owner.astype(np.uint64)))
    distinct = line_owner[np.unique(lines, return_index=True)[1]]

    return np.stack([count(owner), total(_FIRST[data] & ~gap), total(_SYMBOL[data]), count(line_owner), count(line_owner) - count(distinct),
                     count(owner[repeated]), total(_CAPITAL[data]), total(_SMALL[data]), count(owner[letters[end] == letters[first]])], axis=1)


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(text: pd.Series) -> pd.DataFrame:
    """The measures of texts given as UTF-8 bytes; a null counts as empty."""
    parts = [measured(group) for _, group in pieces(text.where(text.notna(), b""))]
    return pd.DataFrame(np.concatenate(parts), columns=list(MEASURES))


def bits(rules: Iterable[str]) -> int:
    """The mask of a set of rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """What was measured of each document and which rules it fails: doc_id, the measures, failed.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row for each row,
    repeats included. A null text counts as empty and fails ``few_words`` only. An empty
    table gives an empty ledger.
    """
    found = docs.select("doc_id", measures(F.col("text").cast("binary")).alias("m")).select("doc_id", "m.*")
    failed = [F.when(fails(), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    return found.withColumn("failed", reduce(Column.bitwiseOR, failed).cast("long"))


def passes(rules: Iterable[str]) -> Column:
    """Whether a ledger row fails none of ``rules``."""
    return F.col("failed").bitwiseAND(F.lit(bits(rules))) == 0


def ablations(ledger: DataFrame, policies: dict[int, tuple[str, ...]] | None = None) -> DataFrame:
    """What each rule does in each policy: version, rule, documents, kept, failed, only.

    ``kept`` are the documents the whole policy keeps, ``failed`` those that fail the rule,
    and ``only`` those that it alone rejects, which would stay without it. Rows of the
    ledger are first counted by their bits, so what follows is as small as the number of
    combinations that occur.
    """
    wanted = [(version, rule, bits([rule]), bits(rules)) for version, rules in (policies or POLICIES).items() for rule in rules]
    each = F.array(*[F.struct(F.lit(v).alias("version"), F.lit(r).alias("rule"), F.lit(b).alias("bit"), F.lit(m).alias("mask")) for v, r, b, m in wanted])
    within = F.col("failed").bitwiseAND(F.col("mask"))

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("rows")).select("failed", "rows", F.inline(each))
            .groupBy("version", "rule").agg(F.sum("rows").alias("documents"), count(within == 0).alias("kept"),
                                            count(within.bitwiseAND(F.col("bit")) != 0).alias("failed"), count(within == F.col("bit")).alias("only")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of the latest policy."""
    ledger = stored(rule_ledger(read_table(spark, root, "documents")), "ledger")
    return ledger.withColumn("base_failed", ~passes(BASE)).withColumn("kept", passes(POLICIES[max(POLICIES)]))
