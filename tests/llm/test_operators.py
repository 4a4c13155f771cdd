"""Text operators against brute force, round trips and held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ordermill.llm import (
    decontamination,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    nearest,
    repeated_lines,
    repeated_passages,
    toxicity,
    web_archives,
)

DOCS = "doc_id long, text string, source string, digest string, leader string"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


def table(spark, texts: list, source=None):
    """Documents with columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, source, "x", "y") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "One two three four five.", "x" * 100_000, words(3000, 1), words(3000, 1)]


def test_odd_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, words(40, 9)), (2, None), (None, "")], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1), (3, 0), (4, None)], "doc_id long, toxic int")
    operators = [near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates, mixing.mix_sources,
                 lambda d: toxicity.drop_toxic(d, labels), repeated_lines.drop_repeated_lines,
                 lambda d: language_model.score_texts(d, d["doc_id"] == 1), repeated_passages.delete_repeated_passages, licenses.scan_licenses]
    for run in operators:
        kept = run(table(spark, ODD)).count()
        assert 0 < kept <= len(ODD)
        assert run(table(spark, [])).count() == 0
    assert decontamination.find_passages(table(spark, ODD), benchmark).count() == 0
    assert decontamination.drop_contaminated(table(spark, ODD), benchmark).count() == len(ODD)


def test_near_duplicates_share_a_group(spark):
    base = words(200, 3).split()
    edited = base.copy()
    edited[50] = "changed"
    texts = [" ".join(base), words(200, 4), " ".join(edited), " ".join(base), words(200, 5)]
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    assert groups == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4}
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(table(spark, texts)).collect()) == [0, 1, 4]


def test_edits_far_from_their_original_still_find_their_own_copies(spark):
    base = words(200, 6).split()
    edits = []
    for i in range(12):
        edit = base.copy()
        for at in random.Random(i).sample(range(0, 200, 6), 10):
            edit[at] = f"edit{i}"
        edits.append(edit)
    again = edits[3].copy()
    again[100] = "again"
    texts = [" ".join(t) for t in [base, *edits, again]]
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    assert groups == {**{i: i for i in range(13)}, 13: 4}


def test_groups_of_edited_edits_equal_all_pairs(spark):
    draw = random.Random(8)
    texts = [words(200, 8).split()]
    for i in range(250):
        edit = (draw.choice(texts) if i % 2 else texts[0]).copy()
        for at in draw.sample(range(200), draw.randint(1, 8)):
            edit[at] = f"edit{i}"
        texts.append(edit)
    shingles = [{tuple(t[i:i + 5]) for i in range(196)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if group[i] != group[j] and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(table(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_edits_of_one_original_meet_only_where_they_can_be_similar(spark):
    rng, texts = random.Random(5), []
    for i in range(120):
        words = [f"w{at}" for at in range(150)]
        for at in rng.sample(range(5, 145), 3):
            words[at] = f"edit{i}-{at}"
        texts.append(" ".join(words))
    texts += [t.replace("w0 ", "first ") for t in texts[:10]]
    rows = spark.createDataFrame([(1, str(i), 146, str(i)) for i in range(len(texts))], "bucket long, digest string, shingles long, root string")
    found = near_duplicates._candidates(rows, spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "digest string, text string"))
    found = {tuple(sorted(map(int, r))) for r in found.collect()}
    pairs = [(i, j) for j in range(len(texts)) for i in range(j)]
    alike = near_duplicates.weighted_jaccard([texts[i] for i, _ in pairs], [texts[j] for _, j in pairs]) >= near_duplicates.SIMILARITY
    similar = {p for p, near in zip(pairs, alike, strict=True) if near}
    assert len(similar) >= 10 and similar <= found and len(found) < 3 * len(similar)


def test_similarity_equals_brute_force():
    draw = random.Random(1)
    left, right = ([" ".join(draw.choice("ab") for _ in range(draw.randint(0, 30))) for _ in range(200)] for _ in range(2))

    def shingles(text):
        w = text.split()
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    for x, y, found in zip(left, right, near_duplicates.weighted_jaccard(left, right), strict=True):
        a, b = shingles(x), shingles(y)
        assert found == pytest.approx((a & b).total() / (a | b).total() if a | b else 1)


def test_mix_meets_targets(spark):
    docs = table(spark, [words(20 + i % 30, i) for i in range(300)], "a").union(table(spark, [words(40, i) for i in range(300, 400)], None))
    rows = mixing.mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    for source, share in (("a", 1 / 3), (None, 2 / 3)):
        part = [r for r in rows if r["source"] == source]
        assert part[0]["target"] == pytest.approx(total * share)
        assert sum(r["size"] * r["copies"] for r in part) == pytest.approx(total * share, abs=100)
        assert max(r["copies"] for r in part) <= 3
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()), key=repr)


def test_passages_with_changed_words_are_found(spark):
    item = words(40, 9).split()
    held = item.copy()
    held[20] = "other"
    texts = [words(100, 1) + " " + " ".join(held).upper() + ", " + words(100, 2), words(300, 3), " ".join(item[5:30])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.overlap, r.at) for r in decontamination.find_passages(table(spark, texts), benchmark).collect()}
    assert found == {0: (7, 38, 100), 2: (7, 25, -5)}


def test_short_passages_and_rows_without_an_id_are_found(spark):
    item = words(40, 9)
    docs = spark.createDataFrame([(None, item), (1, "Well, four short words here!"), (2, "four words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, item), (8, "four short words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.overlap, r.at) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(None, None, 40, 0), (1, 8, 3, 1)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [2]


def test_later_runs_of_lines_go(spark):
    run = [words(30, i) for i in range(3)]
    texts = ["\n".join([words(5, 10), *run, words(5, 11)]), "\n".join([words(5, 12), *run, words(5, 13)]), run[0]]
    kept = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "\n".join([words(5, 12), words(5, 13)]), 2: run[0]}


def test_longest_matches_equal_brute_force():
    draw = random.Random(2)

    def common(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

    for _ in range(100):
        texts = [bytes(draw.choice(b"ab") for _ in range(draw.randint(1, 25))) for _ in range(draw.randint(1, 6))]
        suffixes = [t[i:] for t in texts for i in range(len(t))]
        best, _ = repeated_passages.longest_matches(texts)
        assert best.tolist() == [max((common(s, x) for j, x in enumerate(suffixes) if j != i), default=0) for i, s in enumerate(suffixes)]


@pytest.mark.parametrize("crowded", [2, 1000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    shared, width = words(60, 1), 100
    texts = [words(30, i) + shared[i:] + "é" * i + words(30, i + 50) for i in range(6)] + [shared[:99], "ab" * 150, None]
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + width] for t in data for i in range(len(t) - width + 1))
    for row in repeated_passages.delete_repeated_passages(table(spark, texts), width).collect():
        text = data[row.doc_id]
        gone = {j for i in range(len(text) - width + 1) if counts[text[i:i + width]] > 1 for j in range(i, i + width)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert {j for s in row.spans for j in range(s["first"], s["end"])} == gone


def test_known_words_are_likelier(spark):
    texts = ["the cat sat on the mat"] * 30 + ["the cat sat", "xq zv kj"]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, docs["doc_id"] >= 30).collect()}
    assert rows[0].n_tokens == 7 and rows[0].train_tokens == 210 and rows[31].n_known == 1
    assert rows[30].base_score == pytest.approx(math.log10(61 / 217) + 2 * math.log10(31 / 217) + math.log10(31 / 217))
    assert rows[31].score < rows[30].score < 0


def test_shorter_contexts_and_the_preceding_word_count(spark):
    texts = ["red fox blue owl"] * 20 + ["blue owl red fox"] * 20 + ["red fox", "red owl", "qe", "qz"]
    docs = table(spark, texts)
    score = {texts[r.doc_id]: r.score for r in language_model.score_texts(docs, docs["doc_id"] >= 40).collect()}
    assert score["red fox"] > score["red owl"] + 0.5
    assert score["qe"] > score["qz"] + 0.5  # no training text has a q, but many have an e


def test_scores_do_not_depend_on_how_texts_are_dealt(spark, monkeypatch):
    docs = table(spark, [*ODD, *(words(50, i) for i in range(20))])
    whole = {r.doc_id: r for r in language_model.score_texts(docs, docs["doc_id"] % 3 == 0).collect()}
    monkeypatch.setattr(language_model, "PART", 2000)
    monkeypatch.setattr(language_model, "DEAL", 10_000)
    for row in language_model.score_texts(docs, docs["doc_id"] % 3 == 0).collect():
        assert row[:5] == whole[row.doc_id][:5] and row[5:] == pytest.approx(whole[row.doc_id][5:])


def test_each_key_finds_its_answer():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**64, 30_000, dtype=np.uint64)
    counts = language_model._Counts()
    counts.add(keys, np.zeros(len(keys), dtype=bool))
    rows = pd.concat(counts.dealt(0, True, 7))
    asked = [language_model._unpack(k, np.uint64) for k in rows["keys"]]
    answers = pa.table({"words": [True] * len(rows), "keys": list(rows["keys"]),
                        "answers": [language_model._pack((k >> np.uint64(1)).astype(np.int64)) for k in asked]})
    wanted = rng.choice(keys, 50_000)
    assert (language_model._lookup(answers, True, np.int64)(wanted) == (wanted >> np.uint64(1)).astype(np.int64)).all()
    assert len(language_model._lookup(answers, False, np.int64)(wanted[:0])) == 0


def test_scoring_stores_little_more_than_the_texts(spark, monkeypatch, tmp_path):
    def kept(df, label):
        df.write.parquet(f"{tmp_path}/{label}")
        return spark.read.schema(df.schema).parquet(f"{tmp_path}/{label}")

    monkeypatch.setattr(language_model, "stored", kept)
    texts = [words(3000, i) for i in range(40)]
    docs = table(spark, texts)
    assert language_model.score_texts(docs, docs["doc_id"] % 3 == 0).count() == 40
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < 4 * sum(map(len, texts))


def test_nearest_equal_brute_force(spark):
    draw = random.Random(4)
    vectors = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(300)] + [(300, None), (301, [0.0] * 8), (302, [math.nan] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest_neighbours(df, df.where("vec_id % 50 = 0"), 5).collect()}
    for q in range(0, 300, 50):
        near = sorted((math.dist(vectors[q][1], v), i) for i, v in vectors[:300] if i != q)[:5]
        for rank, (score, i) in enumerate(near, 1):
            assert found[q, rank] == (i, pytest.approx(score, rel=1e-12))
    assert len(found) == 30


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "<p>é</p>" * 50), (2, None, None), (3, "http://b\r\nX: y", "<p>é</p>" * 50), (4, "http://c", "short"), (5, "http://d", "short")]
    rows = {r.page_id: r for r in web_archives.read_archives(web_archives.write_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert rows[page].payload_digest == hashlib.sha256(payload).hexdigest() and rows[page].payload_bytes == len(payload)
        assert rows[page].refers_to == (1 if page == 3 else None)
        assert rows[page].payload is None if page == 3 else bytes(rows[page].payload) == payload


def test_licence_texts_are_known_in_other_dress(spark):
    from ordermill.llm.license_texts import KNOWN_TEXTS

    name, text = KNOWN_TEXTS[0]
    dressed = "Copyright (c) 2020 Jo Doe\n\n" + text.upper().replace("\n", "\r\n  ")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(table(spark, [dressed, words(50, 1)])).collect()}
    assert found == {0: name, 1: None}


def test_long_licences_are_known_whole_and_without_their_appendix(spark):
    from ordermill.llm.license_texts import KNOWN_TEXTS

    whole = {name: text for name, text in sorted(KNOWN_TEXTS, key=lambda known: len(known[1])) if len(text) > 5000}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(whole)
    names = sorted(whole)
    texts = [whole[n].replace("\n", "\r\n ") for n in names] + [whole["Apache-2.0"].split("APPENDIX")[0]]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert found == dict(enumerate([*names, "Apache-2.0"]))
