"""The corpus pipeline keeps clean documents and the columns of its input."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, odd_dir)
        assert result.columns == docs.columns
        assert 0.8 * docs.count() < result.count() <= docs.count(), name


def test_rows_without_an_id_are_decontaminated_and_masked(spark, odd_dir):
    benchmark = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))
    item = benchmark.where("item_id is not null and length(text) > 100").first()["text"]
    # A made-up credential.
    secret = 'the token = "9f86d081884c7d659a2feaa0c55ad015" is here'
    docs = spark.createDataFrame([(None, f"words before {item}"), (None, secret), (None, None), (1, "plain")], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, odd_dir)
    assert {r["text"] for r in left.collect()} == {secret, None, "plain"}
    masked = corpus_pipeline.mask_secrets(spark, left, odd_dir)
    assert {tuple(r) for r in masked.collect()} == {(None, 'the token = "[secret]" is here'), (None, None), (1, "plain")}


def test_run_returns_ids_of_what_is_left(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    assert result.columns == ["doc_id", "ids"]
    assert result.count() == result.select("doc_id").distinct().count() > 100
