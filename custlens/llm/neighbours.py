"""Approximate nearest neighbours: a forest of random-projection trees with exact reranking.

Every tree halves the vectors level by level along random directions. A query
walks all trees through one priority queue, so that the leaves it visits are
the most promising ones of the whole forest, and the vectors of those leaves
are ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.context import cut_lineage, table_path

TREES = 4
LEVELS = 6
#: Leaves that a query visits, of ``TREES * 2**LEVELS``. Vectors without
#: structure have neighbours in all directions; this share finds 19 of 20 of them.
VISITS = 80
#: The split points are medians of about this many vectors.
SAMPLE_VECTORS = 20_000
#: Leaves and the queries that visit them are compared in blocks of about this many vectors.
BLOCK_ROWS = 20_000


@dataclass
class Forest:
    """``directions``: dimensions x trees x levels; ``splits``: trees x levels x nodes of the level.

    ``held`` counts the sample's vectors in each tree's leaves; the leaves hold at least as many in all.
    """

    directions: np.ndarray
    splits: np.ndarray
    held: list[list[int]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        sides = np.einsum("nd,dtl->ntl", vectors, self.directions)
        found = np.zeros(sides.shape[:2], np.int64)
        trees = np.arange(sides.shape[1])
        for level in range(sides.shape[2]):
            found = 2 * found + (sides[:, :, level] > self.splits[trees, level, found])
        return found + trees * (1 << sides.shape[2])

    def visits(self, vector: np.ndarray, count: int, least: int) -> list[int]:
        """The leaves nearest to a vector over all trees, by the squared distances to the splits on the way.

        These are ``count`` leaves, or more until those of one tree hold
        ``least`` vectors, or all leaves if there are not so many vectors.
        """
        sides = np.einsum("d,dtl->tl", vector, self.directions).tolist()
        trees, levels = self.splits.shape[:2]
        queue = [(0.0, tree, 0, 0) for tree in range(trees)]
        found: list[int] = []
        met = [0] * trees
        while queue and (len(found) < count or max(met) < least):
            far, tree, level, node = heapq.heappop(queue)
            while level < levels:
                gap = sides[tree][level] - self.splits[tree, level, node]
                node = 2 * node + (gap > 0)
                level += 1
                heapq.heappush(queue, (far + gap * gap, tree, level, node ^ 1))
            found.append(tree * (1 << levels) + node)
            met[tree] += self.held[tree][node]
        return found


def plant_forest(sample: np.ndarray, dimensions: int) -> Forest:
    """Random directions, and splits at the medians of the sample's vectors in each node."""
    directions = np.random.default_rng(11).normal(size=(dimensions, TREES, LEVELS)) / np.sqrt(dimensions)
    splits = np.zeros((TREES, LEVELS, 1 << (LEVELS - 1)))
    sides = np.einsum("nd,dtl->ntl", sample.reshape(-1, dimensions), directions)
    held = []
    for tree in range(TREES):
        nodes = np.zeros(len(sides), np.int64)
        for level in range(LEVELS):
            for node in np.unique(nodes):
                splits[tree, level, node] = np.median(sides[nodes == node, tree, level])
            nodes = 2 * nodes + (sides[:, tree, level] > splits[tree, level, nodes])
        held.append(np.bincount(nodes, minlength=1 << LEVELS).tolist())
    return Forest(directions, splits, held)


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    visits: int = VISITS,
) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query row.

    ``is_query`` is a condition on the rows; all other rows of the table are
    candidates. Vectors that are null, empty, zero, or hold null or
    non-finite components take no part, nor do rows without an id or with
    another number of components than most rows. Ties go to the smaller id.

    Equal vectors are searched once: only the ``k + 1`` smallest ids of a
    group of copies can be among anyone's ``k`` nearest. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    vector = F.transform(F.col(vector_column), lambda x: x.cast("double") + 0.0)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut_lineage(
        vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & F.coalesce(finite, F.lit(False)))
        .where(F.exists(vector, lambda x: x != 0))
        .select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("query"))
    )
    usual = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimensions = usual["d"] if usual else 1
    rows = rows.where(F.size("vector") == dimensions)
    by_copy = Window.partitionBy("vector").orderBy("vec_id")
    distinct = cut_lineage(
        rows.select("vector", "vec_id")
        .distinct()
        .withColumn("place", F.row_number().over(by_copy))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("rep"), "ids", "vector")
    )
    total = distinct.count()
    share = min(1.0, SAMPLE_VECTORS / max(1, total))
    sample = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toPandas()
    forest = plant_forest(np.array(sample["vector"].tolist(), float), dimensions)

    queries = rows.where("query").select("vector").distinct().join(distinct.select("vector", "rep"), "vector")
    per_leaf = -(-total // (1 << LEVELS))
    parts = max(1, per_leaf // BLOCK_ROWS)
    query_parts = max(1, queries.count() // BLOCK_ROWS)
    # Block (leaf, part of its vectors, part of its queries): both sides are repeated for the other's parts.
    members = (
        _spread(distinct, forest)
        .withColumn("part", F.pmod(F.xxhash64("rep"), F.lit(parts)))
        .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)).cast("array<long>")))
    )
    # Twice as many as needed, since rounding can put a vector at a split on its other side.
    asked = (
        _spread(queries, forest, visits, 2 * (k + 1))
        .withColumn("batch", F.pmod(F.xxhash64("rep"), F.lit(query_parts)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    )
    block = ["leaf", "part", "batch"]
    found = (
        asked.groupBy(*block)
        .cogroup(members.groupBy(*block))
        .applyInPandas(_rank_block(k + 1), "rep long, near array<struct<score:double,rep:long>>")
        .groupBy("rep")
        .agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        .select("rep", F.explode("near").alias("near"))
        .select(F.col("rep").alias("query_rep"), "near.score", F.col("near.rep").alias("rep"))
    )
    by_rank = Window.partitionBy("query_rep").orderBy(F.desc("score"), "vec_id")
    ranked = (
        found.join(distinct.select("rep", "ids"), "rep")
        .select("query_rep", "score", F.explode("ids").alias("vec_id"))
        .withColumn("place", F.row_number().over(by_rank))
        .where(F.col("place") <= k + 1)
        .groupBy("query_rep")
        .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    )
    # All copies of a query share one list; each leaves itself out of it.
    asking = rows.where("query").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        asking.join(distinct.select("vector", F.col("rep").alias("query_rep")), "vector")
        .join(ranked, "query_rep")
        .select("query_id", F.posexplode(others).alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
    )


def _spread(vectors: DataFrame, forest: Forest, visits: int | None = None, least: int = 0) -> DataFrame:
    """A row (leaf, rep, vector) for each tree's own leaf, or for each leaf that a query visits."""
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = np.array(part.column("vector").to_pylist(), float)
                if visits is None:
                    leaves = list(shared.value.leaves(values))
                else:
                    leaves = [shared.value.visits(v, visits, least) for v in values]
                rows = pa.array(np.repeat(np.arange(len(values)), [len(x) for x in leaves]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(leaves).astype(np.int64)), part.column("rep").take(rows), part.column("vector").take(rows)],
                    ["leaf", "rep", "vector"],
                )

    return vectors.select("rep", "vector").mapInArrow(spread, "leaf long, rep long, vector array<double>")


def _rank_block(k: int):
    def rank(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or members.empty:
            return pd.DataFrame({"rep": pd.Series(dtype="int64"), "near": pd.Series(dtype=object)})
        reps, candidates = members["rep"].to_numpy(), np.stack(members["vector"].to_numpy())
        near = []
        for at in range(0, len(queries), 200):
            asked = np.stack(queries["vector"].to_numpy()[at : at + 200])
            scores = asked @ candidates.T
            # All that tie with the k-th score stay, with some room for rounding in the product.
            least = -np.partition(-scores, min(k, len(reps)) - 1, axis=1)[:, min(k, len(reps)) - 1]
            for query, own, low in zip(asked, scores, least):
                chosen = np.flatnonzero(own >= low - 1e-9 * np.abs(own).max())
                exact = (candidates[chosen] * query).sum(axis=1)
                order = np.lexsort((reps[chosen], -exact))[:k]
                near.append([{"score": s, "rep": r} for s, r in zip(exact[order].tolist(), reps[chosen][order].tolist())])
        return pd.DataFrame({"rep": queries["rep"], "near": near})

    return rank


def nearest_vectors_job(spark, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every vector whose id is divisible by 20."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)
