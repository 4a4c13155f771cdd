"""Spelling variants against all pairs compared in plain Python. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ordermill.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(words: list[str]) -> list[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


@pytest.mark.parametrize("block", [8, 512])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # small blocks split the words that share a half
    draw = random.Random(2)
    stems = ["".join(draw.choice("abé") for _ in range(draw.randint(5, 9))) for _ in range(150)] + ["prefix" + "".join(draw.choice("abcd") for _ in range(3)) for _ in range(90)]
    words = [w for w in stems for _ in range(draw.choice([3, 5, 6, 30, 200]))] + [None] * 9 + [""] * 9 + ["z" * 5000] * 5 + ["z" * 4999] * 25
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string"))
    assert sorted(tuple(r) for r in found.collect()) == expected([w for w in words if w])


def test_forms_are_followed_to_the_last(spark):
    words = ["aaaaaa"] * 5 + ["aaaaab"] * 25 + ["aaaabb"] * 125 + ["aaabbb"] * 625
    found = {r.word: (r.form, r.root) for r in spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {"aaaaaa": ("aaaaab", "aaabbb"), "aaaaab": ("aaaabb", "aaabbb"), "aaaabb": ("aaabbb", "aaabbb"), "aaabbb": (None, "aaabbb")}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't STOP Écoute-MOI 3x"), (2, None), (3, ""), (None, "Õun")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.text_words(docs).collect()] == [
        (1, "don"), (1, "t"), (1, "stop"), (1, "Écoute"), (1, "moi"), (1, "x"), (None, "Õun")]
    assert spelling.spelling_variants(spelling.text_words(docs.limit(0))).count() == 0
