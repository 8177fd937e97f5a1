"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask secrets, encode.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents that go
on; the last returns their token ids. ``run`` writes each stage's result to the
shared checkpoint folder and reads it again, so a lost executor costs one
stage at most and no plan spans two of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.context import cut_lineage, scratch_dir, table_path
from custlens.llm import decontaminate, near_duplicates, quality, secret_scan, sentencepiece_bpe

#: Documents scoring lower are taken for junk.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from ``labels``.

    Rows with a null text cannot be judged and stay. Empty texts get the
    score that a text has before its first word, and so pass as good.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    weights = quality.train_quality_model(quality.quality_sample(docs, labels, F.lit(True)))
    return docs.where(F.col("text").isNull() | (quality.quality_score(spark, F.col("text"), weights) >= LEAST_QUALITY))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if it is repeated.

    Sets of five-word shingles with a similarity of 0.8 or more count as
    near duplicates. Rows without an id stay. Of different texts under one id
    the first in code-point order is kept.
    """
    marked = cut_lineage(
        near_duplicates.near_duplicate_components(docs)
        .where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("copies"))
        .where("not kept or copies > 1")
    )
    repeated = near_duplicates.broadcast_ids(marked.where("kept").select("doc_id"))
    others = docs.join(near_duplicates.broadcast_ids(marked.select("doc_id")), "doc_id", "left_anti")
    first = F.min_by(F.struct(*docs.columns), F.struct("text"))
    once = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first.alias("row")).select("row.*")
    return others.unionByName(once).select(*docs.columns)


#: Joins rows to their findings; no column of documents has this name.
ROW_KEY = "_corpus_row_key"


def _row_key() -> Column:
    """What ties a row to its findings: its id, or its text if it has no id, since equal texts have equal findings."""
    return F.coalesce(F.col("doc_id").cast("long"), F.when(F.col("text").isNotNull(), F.xxhash64("text")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    keyed = docs.withColumn(ROW_KEY, _row_key())
    found = decontaminate.contained_items(keyed, items, id_column=ROW_KEY)
    leaks = cut_lineage(found.select(F.col("doc_id").alias(ROW_KEY)).distinct())
    return keyed.join(near_duplicates.broadcast_ids(leaks), ROW_KEY, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with a mark in the place of every secret."""
    keyed = docs.withColumn(ROW_KEY, _row_key())
    secrets = secret_scan.scan_secrets(keyed, id_column=ROW_KEY)
    return secret_scan.mask_secrets(keyed, secrets, id_column=ROW_KEY).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_bpe.encode_pieces(docs, model_file).select("doc_id", "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
