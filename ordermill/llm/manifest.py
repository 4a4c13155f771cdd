"""A Merkle manifest of a corpus, and proofs that a document belongs to it.

Documents of one language are the leaves of a tree, in order of doc_id; the roots of these
trees are the leaves of one more tree. Every node is labelled with the interval of leaf
ranks it covers. Intervals are nested, so containment finds what lies above and beside a
node without pointers: the ancestors of a leaf are the nodes whose interval holds its rank,
and its siblings are what remains of an ancestor's interval besides the child that holds it.

Levels are taken in bands. Within a band, nodes that share an ancestor at its top form a
bucket of bounded size, whatever the size of a tree, so one common language is dealt over
all tasks. The tree grows band by band from the leaves up, and proofs are attached band by
band from the roots down.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import stored
from ordermill.operators.joins import skew_join
from ordermill.operators.keys import assign_ids

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BUCKET = 1024  # leaves of a bucket, at most
NODE = "tree string, level int, first long, last long, size long, digest string, label string, received string"
WAY = "tree string, first long, digest string, label string, received string, before array<string>, after array<string>"


def encoded(value: Column) -> Column:
    """A value whose end is known: byte count, colon, text; a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, in hex; rows that differ in any value differ."""
    return F.sha2(F.concat(*[encoded(v) for v in values]).cast("binary"), 256)


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _band(fan_out: int) -> int:
    """Levels of a band: as many as keep a bucket within its size."""
    levels = 1
    while fan_out ** (levels + 1) <= BUCKET:
        levels += 1
    return levels


def _raise(group: pd.DataFrame, fan_out: int, levels: int) -> pd.DataFrame:
    """The nodes above those of one bucket, up to the band's top or the root of the tree."""
    group = group.sort_values("first")
    tree, size, level = group["tree"].iloc[0], group["size"].iloc[0], int(group["level"].iloc[0])
    nodes, found = list(zip(group["first"], group["last"], group["digest"], strict=True)), []
    for above in range(level + 1, level + levels + 1):
        if size <= fan_out ** (above - 1):  # one node is left: the root
            break
        runs = [nodes[i:i + fan_out] for i in range(0, len(nodes), fan_out)]
        nodes = [(run[0][0], run[-1][1], _joined([n[2] for n in run])) for run in runs]
        found += [(tree, above, *n[:2], size, n[2]) for n in nodes]
    return pd.DataFrame(found, columns=["tree", "level", "first", "last", "size", "digest"]).assign(label=None, received=None)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` as leaves: with first, the rank within their tree from 0, and size, the tree's leaves."""
    placed = assign_ids(rows, ["tree", *order], "place")
    trees = stored(placed.groupBy("tree").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size")), "trees")
    return stored(skew_join(placed, trees, "tree").withColumn("first", F.col("place") - F.col("start")).drop("place", "start"), "leaves")


def grow(leaves: DataFrame, fan_out: int = 2) -> DataFrame:
    """All nodes of the trees over ``leaves``: tree, level, first, last, size, digest, label, received.

    ``leaves`` comes from ``ranked`` and has tree, digest, label and received; the last two
    stay with the leaves and are null in other nodes. ``fan_out`` consecutive nodes make one
    of the next level; the last of a level may have fewer. The root is the node that covers
    all ranks; in a tree of one leaf it is that leaf.
    """
    levels = _band(fan_out)
    base = leaves.select("tree", F.lit(0).alias("level"), "first", F.col("first").alias("last"), "size", "digest", "label", "received")
    nodes, level = base, 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > fan_out ** level:
        bucket = F.floor(F.col("first") / F.lit(fan_out ** (level + levels))).alias("bucket")
        raised = stored(base.where(F.col("size") > fan_out ** level).groupBy("tree", bucket)
                        .applyInPandas(lambda group: _raise(group, fan_out, levels), NODE), "nodes")
        nodes, level = nodes.unionByName(raised), level + levels
        base = raised.where(F.col("level") == level)
    return nodes


def _attach(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Siblings on the way up from the lowest nodes of a bucket, those above the bucket included.

    ``before`` and ``after`` hold, level by level, the joined digests of the siblings left
    and right of the way.
    """
    by_level = [part.sort_values("first") for _, part in nodes.groupby("level")]
    ranks = by_level[0]["first"].to_numpy()
    before, after = [[] for _ in ranks], [[] for _ in ranks]
    for below, parents in zip(by_level, by_level[1:], strict=False):
        firsts, digests = below["first"].to_numpy(), below["digest"].tolist()
        own = np.searchsorted(firsts, ranks, "right") - 1
        parent = np.searchsorted(parents["first"].to_numpy(), ranks, "right") - 1
        # The children of a node are those whose interval lies within its own.
        start = np.searchsorted(firsts, parents["first"].to_numpy()[parent])
        end = np.searchsorted(firsts, parents["last"].to_numpy()[parent], "right")
        for i, (s, o, e) in enumerate(zip(start.tolist(), own.tolist(), end.tolist(), strict=True)):
            before[i].append("".join(digests[s:o]))
            after[i].append("".join(digests[o + 1:e]))
    more_before, more_after = list(above["before"].iloc[0]), list(above["after"].iloc[0])
    return by_level[0][["tree", "first", "digest", "label", "received"]].assign(
        before=[b + more_before for b in before], after=[a + more_after for a in after])


def climb(nodes: DataFrame, roots: DataFrame, fan_out: int = 2) -> DataFrame:
    """The way from each leaf to the top: tree, first, digest, label, received, before, after.

    ``nodes`` comes from ``grow``. ``roots`` has tree, before and after: the way from a
    tree's root further up, with empty arrays where that root is the top.
    """
    levels = _band(fan_out)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    low = 0
    while largest > fan_out ** (low + levels):
        low += levels
    ends = nodes.where("level = 0 and first = 0").select("tree", "size").join(roots, "tree")
    ways = None
    while low >= 0:
        top = F.lit(fan_out ** (low + levels))
        tall = F.col("size") > (fan_out ** low if low else 0)  # trees that reach into this band
        above = ends.where(tall & (F.col("size") <= top)).select("tree", F.lit(0).cast("long").alias("bucket"), "before", "after")
        if ways is not None:
            above = above.unionByName(ways.select("tree", F.floor(F.col("first") / top).alias("bucket"), "before", "after"))
        above = above.select(F.col("tree").alias("in_tree"), F.col("bucket").alias("in_bucket"), "before", "after")
        buckets = (nodes.where(tall & F.col("level").between(low, low + levels))
                   .withColumn("bucket", F.floor(F.col("first") / top)))
        ways = buckets.groupBy("tree", "bucket").cogroup(above.groupBy("in_tree", "in_bucket")).applyInPandas(_attach, WAY)
        if low:
            ways = stored(ways, "ways")
        low -= levels
    return ways


def _covers_all(nodes: DataFrame) -> DataFrame:
    return nodes.where("first = 0 and last = size - 1")


def document_proofs(docs: DataFrame, fan_out: int = 2) -> DataFrame:
    """Each document's leaf, the roots above it, and the siblings that prove it belongs there.

    ``docs`` has doc_id, source, lang, n_chars and text; other columns are ignored, except
    for ``copy``: a struct of the same five fields as another place holds the row, null
    where it is the same. Returns doc_id, leaf, subroot (of its language), root, received
    (the digest of the copy), before and after: for each level from the leaf up, the joined
    digests of the siblings left and right of the way.

    Nulls have an encoding of their own. Documents without a language form a tree, which
    comes first. Rows that share a doc_id are leaves of their own, in order of digest. An
    empty table gives an empty result.
    """
    digest = row_digest(*[F.col(f) for f in FIELDS])
    received = digest
    if "copy" in docs.columns:
        received = F.when(F.col("copy").isNull(), digest).otherwise(row_digest(*[F.col("copy")[f] for f in FIELDS]))
    # These names sort like the languages, null first.
    tree = F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("-"))
    rows = stored(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.col("doc_id").cast("string").alias("label"),
                              digest.alias("digest"), received.alias("received")), "digests")
    nodes = grow(ranked(rows, ["doc_id", "digest"]), fan_out)
    subroots = stored(_covers_all(nodes).select(F.lit("").alias("tree"), F.col("tree").alias("label"), "digest", F.lit("").alias("received")), "subroots")
    upper = stored(grow(ranked(subroots, ["label"]), fan_out), "upper")
    none = F.array().cast("array<string>")
    top = _covers_all(upper).select("tree", none.alias("before"), none.alias("after"))
    roots = stored(climb(upper, top, fan_out).select(F.col("label").alias("tree"), F.col("digest").alias("subroot"), "before", "after"), "roots")
    root = _covers_all(upper).select("digest").first()
    ways = climb(nodes, roots.drop("subroot"), fan_out)
    return (skew_join(ways, roots.select("tree", "subroot"), "tree", scan=nodes)
            .select(F.col("label").cast("long").alias("doc_id"), F.col("digest").alias("leaf"), "subroot",
                    F.lit(root[0] if root else None).cast("string").alias("root"), "received", "before", "after"))


def verified_documents(docs: DataFrame, fan_out: int = 2) -> DataFrame:
    """Whether each document's copy still leads to the root of the manifest.

    Takes what ``document_proofs`` takes. Returns doc_id, leaf, subroot, root, proof_sha256
    (of all siblings, level by level from the leaf up and left to right), folded_root (what
    the copy and the siblings lead to) and verified.
    """
    proofs = document_proofs(docs, fan_out)
    siblings = F.zip_with("before", "after", lambda b, a: F.concat(b, a))
    folded = F.aggregate(F.zip_with("before", "after", lambda b, a: F.struct(b.alias("b"), a.alias("a"))), F.col("received"),
                         lambda own, s: F.sha2(F.concat(s["b"], own, s["a"]).cast("binary"), 256))
    return (proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, "").cast("binary"), 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
