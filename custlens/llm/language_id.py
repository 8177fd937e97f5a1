"""Language identification with bit-sliced Bloom filters over byte n-grams.

Each slot of the filter is a bit mask with one bit per language, so that one
lookup returns all languages whose texts use an n-gram. A text gets, per
language, the share of its n-grams that the language knows, less what the
filter's false positives add; the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.context import table_path
from custlens.llm.quality import held_out_fold
from custlens.llm.tokens import mix, row_slices, text_bytes

GRAM_BYTES = (3, 4)
#: A language keeps this many of its most frequent n-grams, so the model's size is fixed per language.
GRAMS_PER_LANGUAGE = 40_000
#: An n-gram belongs to a language if it is at least this share as frequent there as where it is most frequent.
LEAST_SHARE = 0.25
#: Learn from about this many documents of each language, drawn by a hash of their ids.
SAMPLE_PER_LANGUAGE = 3_000
HASHES = 3
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``slots``: a mask of 64 languages per word and slot, most common language first."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


_LETTERS = np.full(256, ord(" "), np.uint8)
for _byte in range(256):
    if _byte >= 128 or chr(_byte).isalpha():
        _LETTERS[_byte] = _byte


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of rows: first and last row, the n-grams of their letters, each n-gram's row.

    Texts are lower-cased; every run of other characters is one space, also
    at both ends, so that even a single letter makes an n-gram.
    """
    column = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(space, column, space, nothing))
    for first, last in row_slices(offsets):
        own = _LETTERS[data[offsets[first] : offsets[last]]]
        rows = np.repeat(np.arange(first, last, dtype=np.int32), np.diff(offsets[first : last + 1]))
        keep = np.ones(len(own), bool)
        keep[1:] = (own[1:] != 32) | (own[:-1] != 32) | (rows[1:] != rows[:-1])
        own, rows = own[keep].astype(np.uint64), rows[keep]
        grams, owners = [], []
        for size in GRAM_BYTES:
            n = max(0, len(own) - size + 1)
            gram = np.full(n, size, np.uint64)
            for k in range(size):
                gram = (gram << np.uint64(8)) | own[k : k + n]
            whole = rows[:n] == rows[size - 1 : size - 1 + n]
            grams.append(gram[whole])
            owners.append(rows[:n][whole])
        yield first, last, np.concatenate(grams), np.concatenate(owners)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each (lang, gram) in a batch."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes = np.asarray(langs.indices)
        for _, _, grams, owners in _grams(batch.column("text")):
            for code in np.unique(codes[owners]).tolist():
                found, counts = np.unique(grams[codes[owners] == code], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([langs.dictionary[code].as_py()] * len(found), pa.string()),
                        pa.array(found.view(np.int64)),
                        pa.array(counts),
                    ],
                    ["lang", "gram", "n"],
                )


def _slots_of(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    h = mix(grams)
    for _ in range(HASHES):
        yield (h % np.uint64(size)).astype(np.int64)
        h = mix(h)


def language_sample(docs: DataFrame, learn_from: Column, limit: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """About ``limit`` documents of each language (lang, text), among the ids that ``learn_from`` allows."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & learn_from)
    sizes = usable.groupBy("lang").agg(F.count("*").alias("texts"))  # one row per language
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    return usable.join(F.broadcast(sizes), "lang").where(draw * F.col("texts") < limit).select("lang", "text")


def train_language_model(texts: DataFrame) -> LanguageModel:
    """Fit the filters on rows (lang, text); the caller bounds the sample.

    Only the chosen n-grams come to the driver: a fixed number per language.
    """
    counts = texts.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("rate"), "gram")
    most = Window.partitionBy("gram")
    chosen: pd.DataFrame = (
        rates.withColumn("most", F.max("rate").over(most))
        .where(F.col("rate") >= LEAST_SHARE * F.col("most"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= GRAMS_PER_LANGUAGE)
        .select("lang", "gram", "total")
        .toPandas()
    )
    languages = chosen.groupby("lang")["total"].first().sort_values(ascending=False, kind="stable").index.tolist()
    size = 1 << max(10, int(4 * HASHES * GRAMS_PER_LANGUAGE).bit_length())
    slots = np.zeros(((len(languages) + 63) // 64, size), np.uint64)
    false_positives = np.zeros(len(languages))
    for k, lang in enumerate(languages):
        word, bit = k // 64, np.uint64(1 << (k % 64))
        grams = chosen.loc[chosen["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)
        for at in _slots_of(grams, size):
            slots[word, at] |= bit
        false_positives[k] = np.mean((slots[word] & bit) > 0) ** HASHES
    if len(languages) <= 8:
        slots = slots.astype(np.uint8)  # one byte a slot stays in the CPU's cache
    return LanguageModel(languages, slots, false_positives)


def identify_language(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The most likely language of each whole text: ``doc_id``, ``lang_pred``, ``score``.

    The score is the share of the text's n-grams that the language knows,
    corrected for false positives. Ties go to the language with more
    training text. Null texts and texts without a letter are ``und`` with
    score 0, as is everything if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for batch in batches:
            best = np.full(batch.num_rows, len(m.languages))
            scores = np.zeros(batch.num_rows)
            for first, last, grams, owners in _grams(batch.column("text")) if m.languages else ():
                masks = None
                for at in _slots_of(grams, m.slots.shape[1]):
                    masks = m.slots[:, at] if masks is None else masks & m.slots[:, at]
                totals = np.bincount(owners - first, minlength=last - first)
                shares = np.empty((len(m.languages), last - first))
                for k, wrong in enumerate(m.false_positives):
                    known = (masks[k // 64] >> masks.dtype.type(k % 64)) & masks.dtype.type(1)
                    hits = np.bincount(owners - first, weights=known, minlength=last - first)
                    shares[k] = (hits / np.maximum(1, totals) - wrong) / (1 - wrong)
                best[first:last] = shares.argmax(axis=0)
                scores[first:last] = np.clip(shares.max(axis=0), 0, 1)
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            silent = ~np.asarray(letters.to_numpy(zero_copy_only=False), bool)
            best[silent], scores[silent] = len(m.languages), 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double"
    )


def languages_job(spark, data_dir: str) -> DataFrame:
    """Identify the language of all ``documents``, having learnt from three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = held_out_fold(4, 2)
    model = train_language_model(language_sample(docs, ~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
