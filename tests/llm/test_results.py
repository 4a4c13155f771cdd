"""Results of text operators in cases that are easily missed. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from ordermill.llm import decontamination, repeated_lines, toxicity, web_archives
from tests.llm.test_operators import words


def test_archives_keep_large_ids(spark):
    first = 2**60 + 1
    pages = spark.createDataFrame([(first, "u", "x" * 200), (first + 2, "u", "x" * 200), (5, None, None)], "page_id long, url string, html string")
    found = {r.page_id: (r.record_type, r.refers_to) for r in web_archives.read_archives(web_archives.write_pages(pages)).collect()}
    assert found == {first: ("response", None), first + 2: ("revisit", first), 5: ("response", None)}


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    found = toxicity.score_documents(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len(found) == 2 and all(r.predicted == 0 and r.score < 0.5 for r in found)


def test_the_first_run_of_a_repeated_line_stays(spark):
    line = "one two three four five"
    run = "\n".join(words(9, i) for i in range(7))
    texts = ["\n".join([line] * 20), run, "\n".join(t + " \t" for t in run.split("\n")) + "\nnew"]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, lines_removed int, _doc int")
    found = {r[0]: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert found[0].text == "\n".join([line] * 10) and found[1].text == run and found[2].text == "new"
    assert [found[i].lines_removed_ for i in range(3)] == [10, 0, 7] and found[0].lines_removed == 0


def test_very_short_items_match_only_whole_texts(spark):
    docs = spark.createDataFrame([(1, "The end of it all"), (2, "the!"), (3, "See: one two three four five, six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The"), (2, "one two three four five"), (3, "three four")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items).collect()} == {(2, 1), (3, 2)}


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    names = ["lines_removed", "copy", "_doc", "_hash", "_whole", "_digest", "digest", "bucket"]
    rows = [(i, words(30, i), "en", f"s{i % 2}", 9, *names) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, rows[3][1])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns[:len(docs.columns)] == docs.columns, name
        found = kept.collect()
        assert all(tuple(r)[5:len(docs.columns)] == tuple(names) for r in found), name
        assert {r.doc_id for r in found} >= {0, 1, 2} if name != "mixing" else found
        if name == "decontamination":
            assert {r.doc_id for r in found} == set(range(12)) - {3}
