"""Quality scores: logistic regression on hashed word n-grams, trained with FTRL updates.

A text is a sparse vector over hashed words and word pairs (runs of
punctuation count as words), each weighted by its share of the text. Training
runs in parallel: shards of the sample follow the regularised leader on their
own, and a shuffle averages their weights. A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.context import table_path
from custlens.llm.tokens import WORDS_AND_SYMBOLS, hashed_words, mix

#: Hashed features; the weights take 2 MB.
BUCKETS = 1 << 18
#: Shares of a text are small numbers; this brings a typical one near 1.
SCALE = 20.0
#: Learn from about this many labelled documents, drawn by a hash of their ids.
SAMPLE_DOCUMENTS = 8_000
SHARDS = 8
EPOCHS = 8
#: Learning rate, its damping, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.05, 0.01


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of rows: the first row, the features of all n-grams, each row's bounds in them.

    Every word yields two entries, itself and the pair with the word before
    it; the first word of a text pairs with nothing. A word that repeats the
    one before it is the same pair whatever the word is.
    """
    for first, words, bounds in hashed_words(column, WORDS_AND_SYMBOLS):
        pairs = words.copy()
        pairs[1:] += words[:-1] * np.uint64(3)
        pairs[1:][words[1:] == words[:-1]] = 1
        starts = bounds[:-1][bounds[:-1] < bounds[1:]]
        pairs[starts] = words[starts]
        grams = np.column_stack([words, mix(pairs)]).ravel()
        yield first, (grams % np.uint64(BUCKETS)).astype(np.int64), bounds * 2


def sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (shard, place, label, text) into (shard, place, label, features, shares)."""
    for batch in batches:
        features, shares = [], []
        for _, grams, bounds in _features(batch.column("text")):
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                found, counts = np.unique(grams[a:b], return_counts=True)
                features.append(found.astype(np.int32))
                shares.append((counts * (SCALE / max(1, b - a))).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("shard"),
                batch.column("place"),
                batch.column("label"),
                pa.array(features, pa.list_(pa.int32())),
                pa.array(shares, pa.list_(pa.float32())),
            ],
            ["shard", "place", "label", "features", "shares"],
        )


def _follow_leader(shard: pd.DataFrame) -> pd.DataFrame:
    """FTRL-proximal over one shard; the last feature is the intercept.

    The updates depend on the order of the rows, and a shuffle delivers them in
    any order, so they are put in place first: a retried task fits the same weights.
    """
    shard = shard.sort_values("place")
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    examples = [
        (np.append(f, BUCKETS), np.append(s, 1.0), y)
        for f, s, y in zip(shard["features"], shard["shares"], shard["label"])
    ]
    rng = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            at, x, y = examples[k]
            w = weights(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    w = weights(z, n)
    used = np.flatnonzero(w)
    return pd.DataFrame({"feature": used, "weight": w[used]})


def train_quality_model(labelled: DataFrame) -> np.ndarray:
    """Fit the weights on rows (doc_id, text, label 0/1).

    The caller bounds the sample (see ``quality_sample``). Returns the dense
    weights with the intercept last: 2 MB, whatever the sample. Without any
    labelled row all weights are 0 and every score is 0.5.
    """
    shards = labelled.select(
        F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(SHARDS)).alias("shard"),
        F.xxhash64("doc_id", "text").alias("place"),
        F.col("label").cast("int"),
        "text",
    ).mapInArrow(sparse_vectors, "shard long, place long, label int, features array<int>, shares array<float>")
    fitted = (
        shards.groupBy("shard")
        .applyInPandas(_follow_leader, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / SHARDS).alias("weight"))
        .toPandas()
    )
    weights = np.zeros(BUCKETS + 1)
    weights[fitted["feature"].to_numpy(np.int64)] = fitted["weight"]
    return weights


def quality_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """About ``limit`` documents with their labels, among the ids that ``learn_from`` allows.

    A document labelled twice with different values is left out, as are null
    labels and null texts.
    """
    usable = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & learn_from)
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
        .where("label = other")
    )
    share = min(1.0, limit / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    # The broadcast side has about `limit` rows of two numbers.
    return (
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "label")), "doc_id")
    )


def quality_score(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """Probability that a whole text is of good quality.

    Null and empty texts have no n-grams, so their score is the intercept's.
    """
    shared = spark.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        scores = np.zeros(len(texts))
        for first, grams, bounds in _features(texts):
            sums = np.concatenate(([0.0], np.cumsum(w[grams])))[bounds]
            margin = np.diff(sums) * SCALE / np.maximum(1, np.diff(bounds)) + w[-1]
            scores[first : first + len(margin)] = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
        return pa.array(scores)

    return F.arrow_udf(score, "double")(text)


def score_quality(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the ``score`` of each document; see ``quality_score``."""
    score = quality_score(docs.sparkSession, F.col(text_column), weights)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), score.alias("score"))


def held_out_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training never sees; true without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def quality_scores_job(spark, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a model fitted on ``labels`` outside the held-out fifth."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = held_out_fold(5, 0)
    weights = train_quality_model(quality_sample(docs, labels, ~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
