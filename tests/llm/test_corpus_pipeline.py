"""Corpus stages on rows whose doc_id is null or repeated; all texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"
PASSAGE = " ".join(f"word{i}" for i in range(30))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)


def test_one_of_each_class_stays(spark):
    docs = _docs(spark, [(None, PASSAGE), (None, PASSAGE), (5, PASSAGE), (5, PASSAGE), (5, "something else is written here"), (None, "and here another text")])
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([PASSAGE, "something else is written here", "and here another text"])
    assert [r.doc_id for r in kept if r.text == PASSAGE] == [5]


def test_passages_are_cut_once_from_every_row(spark):
    docs = _docs(spark, [(1, PASSAGE), (7, "first " + PASSAGE), (7, "second " + PASSAGE), (None, "third " + PASSAGE)])
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert len(kept) == 4 and sum(PASSAGE in r.text for r in kept) == 1


def test_benchmark_text_goes_and_clean_rows_stay(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, [(None, "x " + PASSAGE), (None, "clean"), (3, PASSAGE), (3, "also clean")])
    kept = corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["also clean", "clean"]


def test_columns_named_like_results_are_kept(spark):
    rows = [(i, "the house would stand there", "en", 7.5, "mine") for i in range(6)] + [(9, "123", "en", 7.5, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert len(kept) == 6 and {(r.score, r.lang_pred) for r in kept} == {(7.5, "mine")}
