"""The corpus pipeline on made-up documents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, nothing


def test_stages_keep_the_document_columns(spark):
    docs, _ = documents(spark)
    docs = docs.select("doc_id", "text", F.when(F.col("doc_id") % 2 == 0, "en").alias("lang"), "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").checkpoint()
        assert kept.columns == docs.columns and kept.count() > 0
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()


def test_mixing_takes_rows_with_null_and_repeated_ids_like_others(spark):
    rows = [(i, f"four words of {n}", "en", "a", 15) for n, i in enumerate([None, None, 1, 1, 1, 2, 3, 4, 5, 6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    times = Counter(tuple(r) for r in corpus_pipeline.mix_by_source(spark, docs, "").collect())
    assert set(times) == set(rows) and sorted(times.values()) == [1] * 5 + [2] * 5


def test_stages_of_an_empty_table(spark):
    docs = nothing(spark).select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []
