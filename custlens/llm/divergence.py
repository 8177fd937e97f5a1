"""Source divergence: how far the term frequencies of each source lie from those of the others.

The terms of a language are dealt into chunks. Inside a chunk, every source has
a segment tree over the chunk's terms, whose leaves are its counts. Equal
subtrees are one shared node, whichever source or place they stand in. Two
sources are compared by walking both trees at once: a pair of nodes that comes
up again is not walked again but carries how often it occurred, so only distinct
pairs of counts are ever priced.

Texts are reduced to counts inside the tasks. What is shuffled grows with the
terms and sources, not with the texts, and no task sees more than a block of
sources on a chunk of terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.context import saved_rows, table_path

#: A language keeps the terms found in this many of its documents.
MIN_DOCUMENTS = 30
#: Added to every count, so that no frequency is zero.
SMOOTHING = 5
#: Frequencies are whole numbers of this part.
UNITS = 1_000_000_000
TOP_TERMS = 50
#: Terms of a chunk, on average, and sources of a block, on average.
CHUNK_TERMS, BLOCK_SOURCES = 1024, 32
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 500_000

_TERM = re.compile(rb"[a-z\x80-\xff]+")
GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: occurrences ``n`` and the documents ``n_docs`` that hold the term.

    Terms are maximal runs of ASCII letters and non-ASCII characters with only
    A-Z lower-cased. Null values count as ''. A group without any term has one
    row with the null term. Repeated rows count each time.
    """

    def flush(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in groups.items():
            terms = [None, *(t.decode() for t in occurrences)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.string()),
                    pa.array([0, *occurrences.values()], pa.int64()),
                    pa.array([0, *(documents[t] for t in occurrences)], pa.int64()),
                ],
                ["lang", "source", "term", "n", "n_docs"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            langs, sources, texts = batch.columns
            for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts):
                occurrences, documents = groups[lang, source]
                # The lower() of bytes changes A-Z alone.
                found = Counter(_TERM.findall(text.as_py().encode().lower()))
                held -= len(occurrences)
                occurrences.update(found)
                documents.update(found.keys())
                held += len(occurrences)
                if held > HELD_COUNTS:
                    yield from flush(groups)
                    groups.clear()
                    held = 0
        yield from flush(groups)

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    return (
        rows.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
        .groupBy(*GROUP, "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )


def frequency(n: Column, total: Column) -> Column:
    """1 + the whole units of (n + SMOOTHING) / total; decimals keep it exact."""
    scaled = (n + SMOOTHING).cast("decimal(19,0)") * F.lit(UNITS).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, total.cast("decimal(19,0)"))


def frequencies(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``frequency`` for arrays: long division, three digits at a time, so that no product leaves 64 bits."""
    rest, units = n + SMOOTHING, np.zeros(np.broadcast(n, total).shape, np.int64)
    units, rest = units + rest // total, rest % total
    for _ in range(3):
        rest = rest * 1000
        units, rest = units * 1000 + rest // total, rest % total
    return 1 + units


ABSENT = -1


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Segment trees over the rows of ``counts``, with one node for all equal subtrees.

    Returns the root of each row, the count of each leaf node, and for every
    level from the leaves up the two children of each node. Rows are filled up
    to a power of two with leaves that stand for no term.
    """
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    padded = np.full((len(counts), width), ABSENT, np.int64)
    padded[:, : counts.shape[1]] = counts
    leaves, nodes = np.unique(padded, return_inverse=True)
    nodes, levels = nodes.reshape(padded.shape), []
    while nodes.shape[1] > 1:
        size = nodes.max() + 1
        children, parents = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append(np.column_stack([children // size, children % size]))
        nodes = parents.reshape(len(nodes), -1)
    return nodes[:, 0], leaves, levels


def tree_distances(trees: tuple, totals: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum of absolute frequency differences between the trees ``left[i]`` and ``right[i]`` of ``shared_trees``."""
    roots, leaves, levels = trees
    pair, a, b, times = np.arange(len(left)), roots[left], roots[right], np.ones(len(left), np.int64)
    for children in reversed(levels):
        size = int(children.max()) + 1
        pair, times = np.tile(pair, 2), np.tile(times, 2)
        met = (pair * size + children[a].T.ravel()) * size + children[b].T.ravel()
        met, which = np.unique(met, return_inverse=True)
        times = np.bincount(which, times, len(met)).astype(np.int64)
        met, b = np.divmod(met, size)
        pair, a = np.divmod(met, size)
    real = leaves[a] != ABSENT
    pair, a, b, times = pair[real], leaves[a[real]], leaves[b[real]], times[real]
    price = np.abs(frequencies(a, totals[left[pair]]) - frequencies(b, totals[right[pair]])) * times
    distances = np.zeros(len(left), np.int64)
    np.add.at(distances, pair, price)
    return distances


def _compare_chunk(table: pa.Table) -> pa.Table:
    """Distances on one chunk of terms between the sources of two blocks, or within one block."""
    # Pairs get the same order in every chunk.
    table = table.sort_by("source")
    rows = table.to_pydict()
    places = {t: k for k, t in enumerate(sorted({t for terms in rows["terms"] for t in terms}))}
    # Terms that none of these sources has are still priced, as zeros.
    counts = np.zeros((len(table), rows["chunk_terms"][0]), np.int64)
    for k, (terms, ns) in enumerate(zip(rows["terms"], rows["ns"])):
        counts[k, [places[t] for t in terms]] = ns
    block, totals = np.array(rows["block"]), np.array(rows["total"], np.int64)
    within = rows["low"][0] == rows["high"][0]
    trees = shared_trees(counts)
    lefts, rights, values = [], [], []
    for k in range(len(table)):
        # Every unordered pair once: later sources of the same block, or all of the higher block.
        others = np.arange(k + 1, len(table)) if within else np.flatnonzero(block > block[k])
        lefts.append(np.full(len(others), k))
        rights.append(others)
        values.append(tree_distances(trees, totals, lefts[-1], others))
    sources, left, right = table["source"], np.concatenate(lefts), np.concatenate(rights)
    return pa.table(
        {"lang": table["lang"].take(left), "a": sources.take(left), "b": sources.take(right), "value": np.concatenate(values)}
    )


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, two sources ``a`` and ``b`` and the sum ``value`` of their frequency differences; no row where it is over no terms.

    ``counts`` holds the kept terms (lang, source, term, n), ``groups`` every
    source with its ``total`` and its language's number of kept ``terms``.
    """
    chunk = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / CHUNK_TERMS))
    placed = counts.join(groups.select("lang", "terms").distinct(), "lang").withColumn("chunk", chunk)
    sizes = placed.groupBy("lang", "chunk").agg(F.count_distinct("term").cast("int").alias("chunk_terms"))
    held = placed.groupBy(*GROUP, "chunk").agg(F.collect_list(F.struct("term", "n")).alias("held"))
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("blocks"))
    sources = groups.select(*GROUP, "total").join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
    rows = (
        sources.join(sizes, "lang")
        .join(held, [*GROUP, "chunk"], "left")
        .select(
            *GROUP, "chunk", "total", "chunk_terms", "block",
            F.coalesce("held.term", F.array().cast("array<string>")).alias("terms"),
            F.coalesce("held.n", F.array().cast("array<long>")).alias("ns"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        )
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    return (
        rows.groupBy("lang", "chunk", "low", "high")
        .applyInArrow(_compare_chunk, "lang string, a string, b string, value long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank, for every source of every language, the other sources by distance and its most overused terms.

    ``docs`` has ``lang``, ``source`` and ``text``; null values count as ''.
    A language keeps the terms that ``min_documents`` of its documents hold.
    The frequency of a kept term is its smoothed share of all kept terms, in
    whole billionths. Part ``pair`` gives every other source of the language as
    ``item`` and the summed differences of all frequencies as ``value``, 0 in a
    language without kept terms. Part ``term`` gives the ``top_terms`` terms that
    the source uses more than its language, with the difference. ``rank`` starts
    at 1 for the largest value, ties by ``item``. Without documents there are no
    rows.
    """
    counts = saved_rows(term_counts(docs), "term_counts")
    kept_terms = (
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= min_documents)
        .drop("n_docs")
    )
    kept = saved_rows(counts.drop("n_docs").join(kept_terms, ["lang", "term"]), "kept_terms")
    languages = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_n")
    )
    own = kept.groupBy(*GROUP).agg(F.sum("n").alias("own"))
    none = F.lit(0).cast("long")
    groups = saved_rows(
        counts.select(*GROUP).distinct().join(own, GROUP, "left").join(languages, "lang", "left").select(
            *GROUP,
            F.coalesce("terms", none).alias("terms"),
            (F.coalesce("own", none) + SMOOTHING * F.coalesce("terms", none)).alias("total"),
            (F.coalesce("lang_n", none) + SMOOTHING * F.coalesce("terms", none)).alias("lang_total"),
        ),
        "term_groups",
    )

    distances = source_distances(kept.select(*GROUP, "term", "n"), groups.where("terms > 0"))
    mirrored = distances.unionByName(distances.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select(*GROUP)
        .join(others, "lang")
        .where("source != item")
        .join(mirrored.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value"), [*GROUP, "item"], "left")
        .select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", none).alias("value"))
    )
    surplus = frequency(F.col("n"), F.col("total")) - frequency(F.col("lang_n"), F.col("lang_total"))
    terms = (
        kept.join(groups.select(*GROUP, "total", "lang_total"), GROUP)
        .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), surplus.cast("long").alias("value"))
        .where("value > 0")
    )
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of ``documents``."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
