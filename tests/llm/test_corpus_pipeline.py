"""Stages of the corpus pipeline on documents made up for the test."""

import corpus_pipeline


def test_documents_without_any_lang_stay(spark):
    rows = [(1, "Some clean text.", None), (2, "Noch ein Text.", None), (3, "123 !", None), (4, None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
