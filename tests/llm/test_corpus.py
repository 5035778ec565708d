"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_when_none_has_a_language(spark):
    texts = ["A clean text", "été", None, "", "12 345"]
    docs = spark.createDataFrame([(i, text, None, "web", 0) for i, text in enumerate(texts)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(0, None), (1, None)]


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, "another"), (4, "first"), (4, "second")]
    docs = spark.createDataFrame([(*row, "en", "web", 0) for row in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [rows[0], *rows[3:]]


def test_languages_are_predicted_once(spark):
    texts = ["The cat sat on the mat", "Le chat est sur la table", None, "123"]
    docs = spark.createDataFrame([(i, text, "en" if i == 0 else "fr" if i == 1 else None, "web", 0)
                                  for i, text in enumerate(texts)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_credentials_are_masked_and_lengths_follow(spark):
    """The credential is made up."""
    docs = spark.createDataFrame([(1, "token=abcdefghijkl ok", "en", "web", 21), (2, None, "en", "web", 0)], DOCS)
    kept = corpus_pipeline.mask_credentials(spark, docs, "")
    assert [tuple(r)[:2] + (r.n_chars,) for r in kept.orderBy("doc_id").collect()] == [
        (1, "[credential] ok", 15), (2, None, None)]
