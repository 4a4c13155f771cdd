"""Measures and policies of the quality rules against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from ordermill.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    threes = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(threes)
    repeated = {i + step for i, t in enumerate(threes) if often[t] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_capitals": len(re.findall("[A-Z]", text)),
            "n_small": len(re.findall("[a-z]", text)), "n_bare_words": sum(not re.search(r"[A-Za-z\x80-\U0010FFFF]", w) for w in words)}


def made_texts() -> list[str | None]:
    draw = random.Random(5)
    pieces = ["a", "b", "Aé", "ß", " ", " ", "\n", "\t", "\r", "|", "#", " ", "12", "語", "ab c\n"]
    return [None, "", " \n\n", "x", "a a a a", "one two\none two\n one two\none two\r", "\n".join(["same line here"] * 30), "y" * 200_000] + [
        "".join(draw.choice(pieces) for _ in range(draw.randint(0, 120))) for _ in range(300)]


def test_measures_equal_plain_python(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, failed int")
    found = {r.doc_id: r for r in rules.rule_ledger(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert {m: found[i][m] for m in rules.MEASURES} == counted(text)


def test_policies_and_ablations_follow_from_the_bits(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, good, "short", None, good.upper(), " ".join(f"w{i}#" for i in range(60)), " ".join(["again"] * 60)]
    ledger = rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {v: {r.doc_id for r in ledger.where(rules.passes(p)).collect()} for v, p in rules.POLICIES.items()}
    assert kept == {1: {0, 1, 4, 5}, 2: {0, 1, 4}, 3: {0, 1}}
    for row in rules.ablations(ledger).collect():
        policy = rules.POLICIES[row.version]
        without = ledger.where(rules.passes([r for r in policy if r != row.rule])).count()
        assert (row.documents, row.kept, row.only) == (len(texts), len(kept[row.version]), without - len(kept[row.version]))
        assert row["failed"] == ledger.where(~rules.passes([row.rule])).count()


def test_empty_table(spark):
    ledger = rules.rule_ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert ledger.count() == 0 and rules.ablations(ledger).count() == 0
