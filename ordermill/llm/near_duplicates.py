"""Near-duplicate documents by weighted MinHash over word shingles (DartMinHash).

A text is a weighted set: its five-word shingles with their counts. Every unit of weight
throws darts at random times, the same ones wherever the shingle occurs, and each dart
belongs to one of the coordinates of the signature. The earliest dart of a coordinate
stays. Two texts share it with a probability equal to their weighted Jaccard similarity.
A text only needs the darts thrown up to a time at which about k log k of them have
fallen, so the cost hardly depends on the signature's size.

Texts that agree on a band of coordinates are candidates. Each is compared with the leaders
of its bands, then with those others that no chain of similar texts connects it to yet.
Similarities are computed from the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.common import read_table, stored
from ordermill.llm.components import components
from ordermill.llm.hashing import U, mixed, pieces, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 3  # a pair at similarity 0.8 misses every band once in 100,000 times
RARE = 64  # texts that a rare shingle is in at most
PARITIES = 16  # 64-bit numbers that hold the parities of a text


def shingle_hashes(texts: list[bytes], width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every shingle; a shorter text is one shingle, a text without words none."""
    owner, words = word_hashes(texts)
    n = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(n) - n
    # Short texts are filled up with words of value 1, so that every text has a shingle.
    short = np.flatnonzero((n > 0) & (n < width))
    if len(short):
        at = np.repeat((first + n)[short], width - n[short])
        words, owner = np.insert(words, at, U(1)), np.insert(owner, at, np.repeat(short, width - n[short]))
    if len(words) < width:
        return owner[:0], words[:0]
    last = len(words) - width + 1
    hashes = np.zeros(last, dtype=np.uint64)
    for i in range(width):
        hashes = mixed(hashes + words[i:last + i] + U(i + 1))
    whole = owner[:last] == owner[width - 1:]
    return owner[:last][whole], hashes[whole]


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates for weighted sets; a row of zeros for a set without weight.

    Element i belongs to set owner[i] and has weight[i] > 0. Equal coordinates of two sets
    estimate the sum of smaller weights over the sum of larger ones.
    """
    # One cell for each unit of weight; the last may be partly filled.
    cells = np.ceil(weight).astype(np.int64)
    level = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    cell_owner, cell_weight = np.repeat(owner, cells), np.minimum(1.0, np.repeat(weight, cells) - level)
    cell = mixed(np.repeat(element, cells) + level.astype(np.uint64) * U(0xD1B54A32D192ED03))
    total = np.bincount(owner, weights=weight, minlength=sets)
    best, winner = np.full(sets * size, np.inf), np.zeros(sets * size, dtype=np.uint64)
    darts = size * (np.log(size) + 2)
    open_sets = total > 0
    while open_sets.any():
        until = np.where(open_sets, darts / np.maximum(total, 1e-300), 0.0)
        own = open_sets[cell_owner]
        c, o, w = cell[own], cell_owner[own], cell_weight[own]
        time, throw = np.zeros(len(c)), 0
        while len(c):
            throw += 1
            draw = mixed(c + U(throw * 0xA0761D6478BD642F % 2**64))
            time = time - np.log(((draw >> U(11)).astype(np.float64) + 0.5) / 2.0**53)
            go = time < until[o]
            c, o, w, time, draw = c[go], o[go], w[go], time[go], draw[go]
            dart = mixed(draw + U(1))
            lands = w >= 1 - 1e-12
            if not lands.all():
                lands |= (mixed(dart + U(2)) >> U(11)).astype(np.float64) / 2.0**53 < w
            at = o * size + (dart % U(size)).astype(np.int64)
            at, when, what = at[lands], time[lands], dart[lands]
            np.minimum.at(best, at, when)
            won = best[at] == when
            winner[at[won]] = what[won]
        open_sets &= np.isinf(best).reshape(sets, size).any(axis=1)
        darts *= 2
    return winner.reshape(sets, size)


def _signatures(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles and signature of each text."""
    owner, shingles = shingle_hashes(texts)
    _, at, count = np.unique(mixed(shingles) + owner.astype(np.uint64) * U(0x9E3779B97F4A7C15), return_index=True, return_counts=True)
    return np.bincount(owner, minlength=len(texts)), dart_signatures(owner[at], shingles[at], count.astype(float), len(texts), size)


def _band_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles and band hashes of each text."""
    shingles, signature = _signatures(texts, BANDS * ROWS)
    bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
    for i in range(ROWS):
        bands = mixed(bands + signature[:, i::ROWS] + U(1) + np.arange(BANDS, dtype=np.uint64))
    return shingles, bands.view(np.int64)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in pieces(t.lower().encode() for t in batch["text"]):
            part = batch.iloc[first:first + len(texts)][["doc_id", "digest"]].copy()
            part["shingles"], bands = _band_hashes(texts)
            part["bands"] = list(bands)
            yield part


def _numbered(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The owner of each shingle, a hash of owner, shingle and which repeat of it that is, and one without the owner."""
    owner, shingles = shingle_hashes([t.lower().encode() for t in texts])
    keys = mixed(shingles + mixed(owner.astype(np.uint64)))
    order = np.argsort(keys)
    keys, owner, shingles = keys[order], owner[order], shingles[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    repeat = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    repeat = mixed(repeat.astype(np.uint64))
    return owner, keys + repeat, mixed(shingles + repeat)


def weighted_jaccard(left: list[str], right: list[str]) -> np.ndarray:
    """Similarity of each text of ``left`` to that at the same place of ``right``, as multisets of shingles."""
    (owner, keys, _), (other, others, _) = _numbered(left), _numbered(right)
    n = len(left)
    shared = np.bincount(owner[np.isin(keys, others)], minlength=n)
    either = np.bincount(owner, minlength=n) + np.bincount(other, minlength=n) - shared
    return np.where(either > 0, shared / np.maximum(either, 1), 1.0)


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in pieces((x + y).encode() for x, y in zip(batch["text"], batch["leader_text"], strict=True)):
            part = batch.iloc[first:first + len(texts)]
            found = part[["digest", "leader"]][weighted_jaccard(list(part["text"]), list(part["leader_text"])) >= SIMILARITY]
            yield found.rename(columns={"digest": "a", "leader": "b"})


def _shingle_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in pieces(t.encode() for t in batch["text"]):
            owner, _, keys = _numbered(list(batch["text"].iloc[first:first + len(texts)]))
            yield pd.DataFrame({"node": batch["node"].to_numpy()[first + owner], "key": keys.view(np.int64)})


def _parities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles dealt out to a fixed number of bits by their hash; each bit tells whether it got an odd number of them."""
    for batch in batches:
        for first, texts in pieces(t.encode() for t in batch["text"]):
            part = batch.iloc[first:first + len(texts)]
            owner, _, keys = _numbered(list(part["text"]))
            bits = np.zeros((len(part), 64 * PARITIES), dtype=np.uint8)
            np.bitwise_xor.at(bits, (owner, (keys % U(64 * PARITIES)).astype(np.int64)), 1)
            yield pd.DataFrame({"digest": part["digest"].to_numpy(), "parities": list(np.packbits(bits, axis=1).view(np.int64))})


def _divided(rows: DataFrame) -> DataFrame:
    """Rows of those buckets that hold texts of more than one component."""
    buckets = rows.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").select("bucket")
    return rows.join(buckets, "bucket")


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """Sets of texts (nodes, sorted) with the number of shingles that just these hold, for sets of up to RARE texts."""
    keys = texts.select(F.xxhash64("digest").alias("node"), "text").mapInPandas(_shingle_keys, "node long, key long")
    # One text more than RARE is enough to tell a common shingle, so no shingle gathers all its texts.
    place = F.row_number().over(Window.partitionBy("key").orderBy("node"))
    holders = keys.withColumn("place", place).where(F.col("place") <= RARE + 1).groupBy("key").agg(F.array_sort(F.collect_list("node")).alias("nodes"))
    return holders.where(F.size("nodes") <= RARE).groupBy("nodes").agg(F.count(F.lit(1)).alias("n"))


def _overlap(shared: Column) -> Column:
    """Whether two texts that share this many shingles, or fewer, can be similar."""
    return shared * (1 + 1 / SIMILARITY) >= F.col("shingles") + F.col("leader_shingles") - 1e-6


def _alike_parities() -> Column:
    """Whether two texts can be similar by their parities. Of the shingles that only one of them has, each changes one bit."""
    differ = F.expr(" + ".join(f"bit_count(parities[{i}] ^ leader_parities[{i}])" for i in range(PARITIES)))
    return differ * (1 + SIMILARITY) <= (F.col("shingles") + F.col("leader_shingles")) * (1 - SIMILARITY) + 1e-6


def _candidates(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (digest, leader) of texts of different components that can still be similar.

    ``rows`` has bucket, digest, shingles and root. Shingles are rare, held by at most RARE
    of these texts, or common. Pairs that share rare ones are found from these, and stay if
    the rare ones they share and the common ones they could share suffice. All others must
    be similar by common shingles alone. Edits of one original that have each changed much
    have too few of these, so they do not meet, however many they are. Of edits that have
    changed less, those whose parities differ too much are no pair either.
    """
    texts = texts.join(rows.select("digest").distinct(), "digest")
    classes = stored(_rare_shingles(texts), "classes")
    rows = rows.join(texts.select("digest", "text").mapInPandas(_parities, "digest string, parities array<bigint>"), "digest")
    rare = classes.select(F.explode("nodes").alias("node"), "n").groupBy("node").agg(F.sum("n").alias("rare"))
    rows = rows.withColumn("node", F.xxhash64("digest")).join(rare, "node", "left")
    rows = stored(rows.withColumn("common", F.col("shingles") - F.coalesce("rare", F.lit(0))).drop("rare"), "buckets")
    partner = [F.col(c).alias(f"leader_{c}") for c in ("node", "root", "shingles", "common", "parities")] + [F.col("digest").alias("leader")]
    other = F.col("root") != F.col("leader_root")
    both_common = F.least("common", "leader_common")

    members = rows.select("node", "digest", "root", "shingles", "common", "parities").distinct()
    pairs = (classes.where(F.size("nodes") > 1).select("n", "nodes", F.posexplode("nodes").alias("place", "node"))
             .select("n", "node", F.explode(F.expr("slice(nodes, place + 2, size(nodes))")).alias("leader_node"))
             .groupBy("node", "leader_node").agg(F.sum("n").alias("n")))
    by_rare = (pairs.join(members, "node").join(members.select(*partner), "leader_node")
               .where(other & _overlap(F.col("n") + both_common) & _alike_parities()).select("digest", "leader"))

    # A text similar by common shingles alone has at least SIMILARITY of its own among them.
    rows = _divided(rows.where(F.col("common") >= SIMILARITY * F.col("shingles") - 1e-6))
    largest = (rows.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("bucket").agg(F.max_by("root", F.struct("size", "root")).alias("largest")))
    rows = rows.join(largest, "bucket").withColumn("outside", F.col("root") != F.col("largest")).drop("largest")
    once = ~F.col("leader_outside") | (F.col("digest") > F.col("leader"))
    by_common = (rows.where("outside").join(rows.select("bucket", *partner, F.col("outside").alias("leader_outside")), "bucket")
                 .where(other & once & _overlap(both_common) & _alike_parities()).select("digest", "leader"))
    return by_rare.union(by_common)


def _links(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of text digests (a, b) that are similar and connect all texts that similar pairs connect.

    ``nodes`` has digest, shingles and bands. First the texts of a bucket are compared with
    its leader, the text with the most company over all its buckets: among edits of one
    original that is the original or the one nearest to it. Most large groups are connected
    then. A linked text can still be what connects another to the group, so it stays; only
    pairs that are connected already need no comparison. Of the texts in buckets that still
    hold several components, those that share enough shingles are compared next.
    """
    buckets = nodes.select("digest", "shingles", F.posexplode("bands").alias("band", "value"))
    buckets = buckets.select("digest", "shingles", F.xxhash64("band", "value").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = stored(buckets.join(sizes, "bucket"), "buckets")
    company = buckets.groupBy("digest").agg(F.sum("size").alias("company"))
    texts = stored(texts.join(company.select("digest"), "digest", "left_semi").dropDuplicates(["digest"]), "texts")
    others = texts.select(F.col("digest").alias("leader"), F.col("text").alias("leader_text"))

    def alike(met: DataFrame) -> DataFrame:
        pairs = stored(met.select(F.greatest("digest", "leader").alias("digest"), F.least("digest", "leader").alias("leader")).distinct(), "pairs")
        return stored(pairs.join(texts, "digest").join(others, "leader").mapInPandas(_similar, "a string, b string"), "alike")

    near = F.least("shingles", "leader_shingles") >= SIMILARITY * F.greatest("shingles", "leader_shingles")
    leaders = stored(buckets.join(company, "digest").groupBy("bucket").agg(F.max_by(F.struct("digest", "shingles"), F.struct("company", "digest")).alias("top"))
                     .select("bucket", F.col("top.digest").alias("leader"), F.col("top.shingles").alias("leader_shingles")), "leaders")
    links = alike(buckets.join(leaders, "bucket").where((F.col("digest") != F.col("leader")) & near))

    # Each leader has met its whole bucket.
    rows = (buckets.drop("size").join(leaders.select("bucket", F.col("leader").alias("digest")), ["bucket", "digest"], "left_anti")
            .join(components(links).withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest")))
    return links.union(alike(_candidates(stored(_divided(rows), "buckets"), texts)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row for each row of
    ``docs``: doc_id, digest (of the text), group_id (the smallest doc_id of the group),
    and keep, true for one text of each group. Texts are linked when the weighted Jaccard
    similarity of their five-word shingles, in lower case, is at least 0.8; groups are the
    connected texts. Exact copies always share a group. Texts without words, null ones
    included, are nobody's duplicates: they have a null digest, their own doc_id as
    group_id, and are kept. Texts of fewer than five words are one shingle.
    """
    digest = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.md5("text"))
    docs = docs.select("doc_id", "text", digest.alias("digest"))
    worded = docs.where("digest is not null")
    signed = stored(worded.mapInPandas(_signed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest string, shingles long, bands array<bigint>"), "signed")
    nodes = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands")), "nodes")
    links = _links(nodes.drop("doc_id"), worded.select("digest", "text"))
    names = nodes.select("digest", "doc_id")
    linked = components(links).withColumnRenamed("node", "digest")
    names = stored(names.join(linked, "digest", "left").withColumn("root", F.coalesce("root", "digest")), "names")
    groups = names.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first"))
    groups = names.join(groups, "root").select("digest", F.col("first.doc_id").alias("group_id"), (F.col("digest") == F.col("first.digest")).alias("stays"))
    return (docs.select("doc_id", "digest").join(groups, "digest", "left")
            .select("doc_id", "digest", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
                    F.coalesce("stays", F.lit(True)).alias("keep")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest doc_id."""
    found = near_duplicate_groups(docs)
    # Of rows that share the text that stays, the one with the smallest doc_id stays.
    stay = found.where("keep and digest is not null").groupBy("digest").agg(F.min("doc_id").alias("_id"))
    text = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.md5("text"))
    whole = docs.select(F.struct(*docs.columns).alias("_whole"), text.alias("_digest"), F.col("doc_id").alias("_doc"))
    blank = whole.where("_digest is null").select("_whole.*")
    stays = (F.col("_digest") == F.col("digest")) & F.col("_doc").eqNullSafe(F.col("_id"))
    kept = (whole.where("_digest is not null").join(stay, stays).dropDuplicates(["_digest"]).select("_whole.*"))
    return kept.unionByName(blank)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
