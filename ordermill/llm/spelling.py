"""Group the spelling variants of words by comparing tiles of code-point matrices.

Two words are near when one inserted, deleted or replaced character turns one into the
other. Then what they share at the start and at the end adds up to the longer length minus
one. A tile lays its words out as padded matrices of code points, once from the left and
once from the right, and finds both shared lengths for all its pairs, column by column.

Near words share at least half of the longer one at the start or at the end. So only words
alike there are dealt to the same tile, and tiles stay of one size however many words there
are. Where very many words share such a half, they are cut into blocks, and each pair of
blocks is a tile of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import stored
from ordermill.operators.joins import skew_join

RUN = r"[A-Za-zÀ-ÿ]+"
BLOCK = 512  # words of a block, about
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame) -> DataFrame:
    """Each word of each text, repeats included: doc_id, word.

    Words are runs of Latin letters with A-Z in lower case; other letters keep their case.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.length("run")  # ASCII only, where lower() changes nothing else
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, CAPITALS.lower())).alias("word"))


def _matrix(words: list[str], width: int) -> np.ndarray:
    """Code points of words, one row each, padded with zeros."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of rows, how many columns agree before the first that does not."""
    agree = np.ones((len(left), len(right)), dtype=bool)
    length = np.zeros(agree.shape, dtype=np.int32)
    for a, b in zip(left.T, right.T, strict=True):
        agree &= a[:, None] == b[None, :]
        if not agree.any():
            break
        length += agree
    return length


def near_pairs(left: list[str], right: list[str], width: int, side: str) -> np.ndarray:
    """True for pairs that are one edit apart; the longest word has ``width`` characters.

    Side "start" takes pairs that share half of ``width`` at the start, "end" the others,
    so that no pair is found twice.
    """
    start = _shared(_matrix(left, width), _matrix(right, width))
    end = _shared(_matrix([w[::-1] for w in left], width), _matrix([w[::-1] for w in right], width))
    half = start >= width // 2
    return (start + end >= width - 1) & (start < width) & (half if side == "start" else ~half)


def _found(words: pd.DataFrame, others: pd.DataFrame, near: np.ndarray) -> pd.DataFrame:
    """For each word with a near one: how many, and the first of them, which is the most frequent."""
    some = near.any(axis=1)
    best = others.iloc[near[some].argmax(axis=1)]
    return pd.DataFrame({"word": words["word"].to_numpy()[some], "n_near": near[some].sum(axis=1),
                         "form_n": best["n"].to_numpy(), "form": best["word"].to_numpy()})


def _compare(tiles: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in tiles:
        for tile in batch.itertuples():
            words = pd.DataFrame({"word": list(tile.words), "n": list(tile.counts), "block": list(tile.blocks)})
            words = words.sort_values(["n", "word"], ascending=[False, True])
            left, right = words[words["block"] == tile.low], words[words["block"] == tile.high]
            if len(left) and len(right):
                near = near_pairs(left["word"].tolist(), right["word"].tolist(), tile.width, tile.side)
                yield _found(left, right, near)
                if tile.low != tile.high:
                    yield _found(right, left, near.T)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """How many near words each word has, and the most frequent one: word, n_near, form, form_n.

    ``vocabulary`` has word (distinct) and n. Words without a near one have no row. Of equally
    frequent ones the first in code-point order counts.
    """
    size = F.length("word")
    sides = [F.struct((size + more).alias("width"), F.lit(side).alias("side"), cut(F.call_function("div", size + more, F.lit(2)).cast("int")).alias("half"))
             for more in (0, 1) for side, cut in (("start", lambda n: F.left("word", n)), ("end", lambda n: F.right("word", n)))]
    halves = vocabulary.select("word", "n", F.explode(F.array(*sides)).alias("s")).select("word", "n", "s.*")
    widths = stored(halves.where("side = 'start'").groupBy("width").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("groups")), "widths")
    dealt = stored(skew_join(halves, widths, "width")
                   .select("word", "n", "width", "side", F.pmod(F.xxhash64("half"), "groups").alias("group")), "halves")
    groups = ["width", "side", "group"]
    crowds = dealt.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).alias("crowd"))
    blocks = dealt.join(crowds, groups).withColumn("block", F.pmod(F.xxhash64("word"), "crowd"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("crowd") - 1))
    tiles = (blocks.select("*", other.alias("other"))
             .groupBy(*groups, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("word", "n", "block")).alias("w")).where(F.size("w") > 1)
             .select("width", "side", "low", "high", F.col("w.word").alias("words"), F.col("w.n").alias("counts"), F.col("w.block").alias("blocks")))
    found = tiles.mapInPandas(_compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each word: word, form, root, n, n_near, form_n.

    ``words`` has word, a row for each occurrence; other columns are ignored. Words shorter
    than ``least_length`` characters or seen fewer than ``least_count`` times are left out.
    ``form`` is the most frequent near word, if it occurs at least ``ratio`` times as often
    (else null, with ``form_n``). ``root`` is where following the forms ends. Null words
    count as none; without words the result is empty.
    """
    vocabulary = stored(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= least_count), "vocabulary")
    usual = F.col("form_n") >= F.col("n") * ratio
    forms = stored(vocabulary.join(near_words(vocabulary), "word", "left")
                   .select("word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(usual, F.col("form_n")).alias("form_n")), "forms")
    # Each step to a form multiplies the count, so chains are short; each round halves them.
    most = vocabulary.agg(F.max("n")).first()[0] or least_count
    steps = max(1, math.floor(math.log(most / least_count, ratio) + 1e-9))
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        roots = stored(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
