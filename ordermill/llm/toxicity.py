"""Toxicity scores from gradient-boosted trees over dense text features.

Each text becomes about a dozen rates: words from an insult lexicon and from a lexicon
learned from labelled texts, second-person words near them, capitals, punctuation and
obfuscated words. Boosted trees turn the rates into a margin, and isotonic regression on
texts that the trees have not seen turns the margin into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import read_table, stored

# Insults and slurs on worth or wits, matched as whole words.
INSULTS = frozenset("""
airhead arse ass asshole bastard bimbo bitch bonehead bozo brainless buffoon clown coward creep cretin crap damn
degenerate dickhead dimwit disgrace disgusting dolt dope dork douche dumb dumbass dunce failure fatso filth filthy
fool freak fuck fucking garbage gross halfwit hideous idiot idiotic ignorant imbecile incompetent jackass jerk joke
lame liar loser lowlife lunatic maggot moron moronic nitwit nobody numbskull parasite pathetic pervert pig psycho
puke punk rat repulsive retard ridiculous rubbish scum scumbag shit shut sick simpleton skank slime slob slut snake
sucker sucks swine thug tosser traitor trash twat twit ugly useless vermin vile wanker weirdo whore wimp worm
worthless wretch
""".split())

SECOND_PERSON = frozenset("""
you your yours yourself yourselves ur u tu te toi vous ton ta tes votre vos du dich dir dein deine deinen euch ihr
usted ustedes ti tus vosotros
""".split())

# Signs that stand for letters in disguised words.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

FEATURES = ["insults", "insult_rate", "learned", "learned_rate", "strongest", "you_near", "you_rate", "capitals",
            "exclaims", "punctuation", "obfuscated", "symbols", "log_words"]
NEAR = 6  # words between an insult and a second-person word that count as near
STEM = 5  # letters; longer words also count by their beginning, which covers their endings

_EDGES = re.compile(r"^\W+|\W+$")


def _counts(text: str, learned: dict[str, float]) -> tuple:
    """Feature values of one text, in the order of FEATURES."""
    words = text.split()
    n = max(1, len(words))
    hits, yours, insults, odd, weight, strongest = [], [], 0, 0, 0.0, 0.0
    for i, raw in enumerate(words):
        word = raw.lower()
        if not word.isalpha():
            word = _EDGES.sub("", word)
            if word and not word.isalpha():
                plain = "".join(c for c in word.translate(LOOKALIKES) if c.isalpha())
                odd += any(c.isalpha() for c in word)
                word = plain
        known = max(learned.get(word, 0.0), learned.get(word[:STEM] + "*", 0.0))
        insult = word in INSULTS
        if known or insult:
            insults += insult
            weight += known
            strongest = max(strongest, known)
            hits.append(i)
        elif word in SECOND_PERSON:
            yours.append(i)
    near = 0
    if hits and yours:
        at = np.searchsorted(yours, hits)
        y = np.array([-10 * NEAR, *yours, 10**12])
        h = np.array(hits)
        near = int((np.minimum(h - y[at], y[at + 1] - h) <= NEAR).sum())
    size = max(1, len(text))
    marks = sum(map(text.count, ".,;:!?'\"()-"))
    return (insults, insults / n, weight, weight / n, strongest, near, len(yours) / n,
            sum(map(str.isupper, words)) / n, text.count("!") / n, marks / size, odd / n,
            sum(map(text.count, "#$%&*@^~|<>{}[]=+_\\")) / size, float(np.log1p(n)))


def text_features(docs: DataFrame, learned: dict[str, float]) -> DataFrame:
    """Adds ``features`` (an array in the order of FEATURES) in place of ``text``; null counts as empty."""
    kept = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[kept].copy()
            out["features"] = [_counts(t or "", learned) for t in batch["text"]]
            yield out

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.mapInPandas(score, ", ".join([*(f"`{c}` {types[c]}" for c in kept), "features array<double>"]))


def learn_lexicon(labelled: DataFrame, least: int = 8) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with their log odds.

    ``labelled`` has text and toxic. An entry occurs in at least ``least`` toxic texts and
    at least e times as often there as elsewhere.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) > 2)
    stems = F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    seen = labelled.select("toxic", F.explode(F.array_distinct(F.concat(words, stems))).alias("word"))
    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1.0)) - F.log((F.col("good") + 0.5) / (clean + 1.0))
    rows = (seen.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
            .where(F.col("bad") >= least).withColumn("odds", odds).where(F.col("odds") > 1)
            .collect())
    return {r["word"]: r["odds"] for r in rows}


@dataclass
class ToxicityModel:
    """A fitted classifier; ``trees`` is None when the labels held a single class."""

    learned: dict[str, float]
    trees: GBTClassificationModel | None
    steps: tuple[list[float], list[float]]
    share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Replaces ``text`` by ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on)."""
        kept = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
        if self.trees is None:
            scored = docs.select(*kept, F.lit(self.share).alias("score"))
        else:
            margins = self.trees.transform(text_features(docs, self.learned).withColumn("features", array_to_vector("features")))
            scored = margins.select(*kept, _on_steps(vector_to_array("rawPrediction")[1], *self.steps).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _on_steps(margin, bounds: list[float], values: list[float]):
    """The calibrated probability, between the steps of the isotonic fit.

    A small part of the margin itself keeps the order of texts within a flat step.
    """
    xs, ys = F.array(*map(F.lit, bounds)), F.array(*map(F.lit, values))
    at = F.greatest(F.lit(1), F.least(F.lit(len(bounds) - 1), F.size(F.filter(xs, lambda x: x <= margin))))
    x0, x1, y0, y1 = (F.element_at(a, i.cast("int")) for a in (xs, ys) for i in (at, at + 1))
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (margin - x0) / F.greatest(x1 - x0, F.lit(1e-12))))
    return (y0 + part * (y1 - y0)) * 0.998 + 0.002 / (1 + F.exp(-margin))


def fit_toxicity(labelled: DataFrame, most_rows: int = 20_000, seed: int = 5) -> ToxicityModel:
    """Fit on rows with doc_id, text and toxic (0 or 1; rows with a null label are left out).

    At most about ``most_rows`` labelled rows are used, drawn by a hash of doc_id; the model
    is small, and more rows would not change it much. Two fifths of them give the
    lexicon, two fifths the trees, and one fifth the calibration, so that no part is fitted
    on what an earlier part has seen.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")
    rows = labelled.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(5 * 10**6))
    drawn = labelled.withColumn("part", (draw % 5).cast("int")).where(draw / 5 < 10**6 * min(1.0, most_rows / max(1, rows)))
    drawn = stored(drawn, "labelled")
    toxic, clean = drawn.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    share = (toxic + 0.49) / (toxic + clean + 1)
    learned = learn_lexicon(drawn.where("part < 2"))
    points = stored(text_features(drawn.where("part >= 2"), learned).select(
        "part", F.col("toxic").cast("double").alias("label"), "features"), "features")
    points = points.coalesce(4).withColumn("features", array_to_vector("features")).cache()
    fit, hold = points.where("part < 4"), points.where("part = 4")
    if fit.select("label").distinct().count() < 2 or hold.isEmpty():
        return ToxicityModel(learned, None, ([], []), share)
    trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.3, seed=seed, maxBins=64).fit(fit)
    margins = trees.transform(hold).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    curve = IsotonicRegression(featuresCol="margin").fit(margins)
    bounds, values = list(map(float, curve.boundaries)), list(map(float, curve.predictions))
    points.unpersist()
    if len(bounds) == 1:
        bounds, values = [bounds[0], bounds[0] + 1], values * 2
    return ToxicityModel(learned, trees, (bounds, values), share)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every whole text, learned from a labelled part of the documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; other columns are ignored.
    Rows whose crc32(doc_id) leaves 0 over 5 are held out of all learning. Returns a row
    for each row of ``docs``: doc_id, held_out, score, predicted. Null and empty texts are
    scored as texts without words. Without labels of both classes, every score is the
    share of toxic labels (just under 0.5 when there are none). A null doc_id is not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(docs.where(~F.col("held_out")).join(known, "doc_id"))
    return model.score(docs)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a classifier learned from ``labels`` calls toxic.

    All stay when the labelled texts do not suffice to fit it.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))
    if model.trees is None:
        return docs
    held = docs.withColumn("_whole", F.struct(*docs.columns)).select("_whole", "text")
    return model.score(held).where("predicted = 0").select("_whole.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document as ``labels`` marks it."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
