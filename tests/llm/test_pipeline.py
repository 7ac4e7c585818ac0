"""The corpus pipeline end to end, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, documents, odd_texts, sf0001):
    ordinary = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = documents((10_000 + i, t) for i, t in enumerate(odd_texts)).withColumnRenamed("spans", "n_chars")
    docs = ordinary.unionByName(odd.withColumn("n_chars", odd["n_chars"].cast("long")))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("text like '%AKIA%'").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert pieces.select("doc_id").distinct().count() == before


def test_stages_accept_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
