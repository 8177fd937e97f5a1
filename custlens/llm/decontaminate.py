"""Benchmark decontamination: short test items found inside documents of any length.

MinHash compares sets as wholes, and a short item is a tiny part of a long
document. So items are partitioned by size, and for each size class documents
are cut into overlapping windows that are only a few times larger than an
item: a window around a contained item shares enough of it that one of many
MinHash values agrees. The shortest items are looked up by their shingles
themselves. Candidates are then compared exactly, by the share of the item's
shingles that occur in the whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.context import table_path
from custlens.llm.tokens import PLAIN_WORDS, hashed_words, mix, shingle_sets

WORDS = 5
CONTAINMENT = 0.8
#: Hash functions per window. A window holds at most four times the shingles
#: of its smallest item, so a contained item agrees in one value with a chance
#: of 0.19 or more, and in none of them less than once in 10^5 times.
HASHES = 56
#: Items with fewer shingles are too small a part of any window and are looked up shingle by shingle.
LEAST_HASHED = 5
#: Items whose shingles are sent to the tasks at a time (about 24 MB); more items take more passes.
SHINGLES_PER_PASS = 1_000_000

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).reshape(2, -1)


@dataclass
class ItemIndex:
    """Items of one pass: their shingles, those of the shortest items, and the MinHash values of each size class."""

    item_ids: list[int]
    shingles: list[np.ndarray]
    #: sorted shingles of the shortest items and the item of each
    short: tuple[np.ndarray, np.ndarray]
    #: size -> sorted MinHash values and the item of each
    classes: dict[int, tuple[np.ndarray, np.ndarray]]


def _minhash(shingles: np.ndarray, k: int) -> np.ndarray:
    return (shingles ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1))


def _sorted_keys(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values, kind="stable")
    return values[order], owners[order]


def _owners(keys: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each place in ``wanted`` whose value is a key, with every item that has this key."""
    values, owners = keys
    if not len(values):
        return
    low = np.searchsorted(values, wanted, "left")
    for at in np.flatnonzero(values[np.minimum(low, len(values) - 1)] == wanted).tolist():
        high = np.searchsorted(values, wanted[at], "right")
        for item in owners[low[at] : high].tolist():
            yield at, item


def build_index(items: list[tuple[int, np.ndarray]]) -> ItemIndex:
    """Partition items by the power of two that their number of shingles reaches, and the shortest by shingle."""
    classes = defaultdict(list)
    short = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for at, (_, shingles) in enumerate(items):
        if len(shingles) < LEAST_HASHED:
            short.append((shingles, np.full(len(shingles), at)))
        else:
            classes[1 << max(3, int(len(shingles) - 1).bit_length())].append(at)
    keys = {}
    for size, members in classes.items():
        values = np.array([[_minhash(items[at][1], k).min() for k in range(HASHES)] for at in members], np.uint64)
        keys[size] = _sorted_keys(values.ravel(), np.repeat(members, HASHES))
    shortest = _sorted_keys(*(np.concatenate(x) for x in zip(*short)))
    return ItemIndex([i for i, _ in items], [s for _, s in items], shortest, keys)


def _candidates(shingles: np.ndarray, bounds: np.ndarray, index: ItemIndex) -> set[tuple[int, int]]:
    """Pairs (row, item) of which a window and the item agree in a MinHash value, or share a shingle of a short item.

    ``shingles`` are those of many texts in order, ``bounds`` each text's
    range in them. Windows of twice the class's size start every ``size``
    shingles, so an item of that size lies within one of them.
    """
    found = {(int(np.searchsorted(bounds, at, "right")) - 1, item) for at, item in _owners(index.short, shingles)}
    for size, keys in index.classes.items():
        lengths = np.diff(bounds)
        blocks = -(-lengths // size)
        rows = np.repeat(np.arange(len(lengths)), blocks)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = bounds[:-1][rows] + within * size
        if not len(starts):
            continue
        joined = np.flatnonzero(rows[1:] == rows[:-1])
        for k in range(HASHES):
            lowest = np.minimum.reduceat(_minhash(shingles, k), starts)
            windows = lowest.copy()
            windows[joined] = np.minimum(lowest[joined], lowest[joined + 1])
            found.update((int(rows[at]), item) for at, item in _owners(keys, windows))
    return found


def _ordered_shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same shingle hashes as ``shingle_sets``, in text order and with repeats."""
    weights = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    full = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        full += words[k : k + len(full)] * weights[k]
    lengths = np.maximum(0, np.diff(bounds) - WORDS + 1)
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - lengths), lengths)
    return mix(full[at]), np.concatenate(([0], ends))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    An item is contained if at least ``containment`` of its distinct
    five-word shingles occur in the document. Words are runs of letters and
    digits with A-Z lower-cased, so punctuation and spacing do not matter, and
    single characters in Chinese and Japanese.
    Items of fewer than five words, empty or null ones are too short to tell
    a leak from chance and match nothing; the same holds for such documents.
    Repeated items with the same id and text count once.

    Returns ``doc_id``, ``item_id`` and ``containment``.
    """
    found = None
    for index in _item_passes(items):
        matches = _scan(docs, index, id_column, text_column, containment)
        found = matches if found is None else found.unionByName(matches)
    if found is None:
        found = _scan(docs.limit(0), build_index([]), id_column, text_column, containment)
    return found


def _item_passes(items: DataFrame) -> Iterator[ItemIndex]:
    """Fetch the items' shingles in groups of bounded size."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), WORDS, PLAIN_WORDS)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(sets, pa.binary())], ["item_id", "shingles"])

    apart = F.regexp_replace("text", r"([\u3000-\u9FFF])", " $1 ")
    long_enough = F.size(F.split(F.trim(F.regexp_replace(apart, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")), " +"))
    sets = (
        items.where(F.col("item_id").isNotNull() & (long_enough >= WORDS))
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
        .mapInArrow(shingles, "item_id long, shingles binary")
    )
    group, size = [], 0
    for row in sets.toLocalIterator():
        group.append((row["item_id"], np.frombuffer(row["shingles"], np.uint64)))
        size += len(group[-1][1])
        if size >= SHINGLES_PER_PASS:
            yield build_index(group)
            group, size = [], 0
    if group:
        yield build_index(group)


def _scan(docs: DataFrame, index: ItemIndex, id_column: str, text_column: str, containment: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            ids = batch.column("doc_id")
            rows, items, shares = [], [], []
            for first, words, word_bounds in hashed_words(batch.column("text"), PLAIN_WORDS):
                shingles, bounds = _ordered_shingles(words, word_bounds)
                by_row = defaultdict(list)
                for row, item in _candidates(shingles, bounds, own):
                    by_row[row].append(item)
                for row, candidates in by_row.items():
                    text = np.unique(shingles[bounds[row] : bounds[row + 1]])
                    for item in candidates:
                        wanted = own.shingles[item]
                        share = float(np.isin(wanted, text, assume_unique=True).mean())
                        if share >= containment:
                            rows.append(first + row)
                            items.append(own.item_ids[item])
                            shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
                ["doc_id", "item_id", "containment"],
            )

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        scan, "doc_id long, item_id long, containment double"
    )


def contaminated_documents_job(spark, data_dir: str) -> DataFrame:
    """All ``benchmark`` items that ``documents`` contain, with the share of each item found."""
    return contained_items(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark"))
    )
