"""Manifests against trees built step by step in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ordermill.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string, digest string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climbed(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings left and right, level by level."""
    ways, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            start = at[i] // fan_out * fan_out
            way.append(("".join(nodes[start:at[i]]), "".join(nodes[at[i] + 1:start + fan_out])))
            at[i] //= fan_out
        nodes = [sha(*nodes[i:i + fan_out]) for i in range(0, len(nodes), fan_out)]
    return nodes[0], ways


def expected(rows: list[tuple], fan_out: int) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted(((r[0], leaf(r)) for r in rows if r[2] == lang), key=lambda p: (p[0] is not None, p)) for lang in langs]
    trees = [climbed([digest for _, digest in group], fan_out) for group in groups]
    root, upper = climbed([subroot for subroot, _ in trees], fan_out)
    return [(doc_id, digest, subroot, root, sha(*[b + a for b, a in way + up]))
            for group, (subroot, ways), up in zip(groups, trees, upper, strict=True)
            for (doc_id, digest), way in zip(group, ways, strict=True)]


@pytest.mark.parametrize(("fan_out", "bucket"), [(2, 8), (3, 9), (2, 1024)])
def test_proofs_equal_a_tree_built_step_by_step(spark, monkeypatch, fan_out, bucket):
    monkeypatch.setattr(manifest, "BUCKET", bucket)  # small buckets need several bands
    rows = [(i * 7 % 101, "s", ("en", None, "de", "en", "é", "en", "en")[i % 7], i if i % 5 else None, "text" * (i % 4)) for i in range(101)]
    rows += [(200, None, "", None, None), (7, "again", "en", 1, ""), (7, "again", "en", 1, ""), (None, None, None, None, None)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    found = manifest.verified_documents(docs, fan_out).collect()

    def order(row):
        return str(row)

    assert sorted([tuple(r)[:5] for r in found], key=order) == sorted(expected(rows, fan_out), key=order)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_altered_copies_are_found(spark):
    docs = spark.createDataFrame([(i, "s", "en", i, f"text {i}", "x", "y") for i in range(20)], DOCS)
    fields = {f: F.col(f) for f in manifest.FIELDS} | {"text": F.concat("text", F.lit("!"))}
    copies = docs.withColumn("copy", F.when(F.col("doc_id") % 3 == 0, F.struct(*[c.alias(f) for f, c in fields.items()])))
    assert {r.doc_id for r in manifest.verified_documents(copies).where("not verified").collect()} == set(range(0, 20, 3))


def test_small_tables(spark):
    one = [(1, "s", "en", 4, "text")]
    row = manifest.verified_documents(spark.createDataFrame([(*one[0], "x", "y")], DOCS)).first()
    assert row.leaf == row.subroot == row.root == leaf(one[0]) and row.proof_sha256 == sha() and row.verified
    assert manifest.verified_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_values_cannot_run_into_each_other(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)]
    digests = spark.createDataFrame(rows, "a string, b string").select(manifest.row_digest(F.col("a"), F.col("b"))).collect()
    assert len(set(digests)) == len(rows)
