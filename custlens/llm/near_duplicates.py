"""Near-duplicate documents: a Hamming join over MinHash signatures, confirmed on full shingle sets.

Each distinct shingle set gets a signature of 16-bit MinHash values. Two
signatures that differ in at most ``MAX_DIFFERING`` values must, by the
pigeonhole principle, have a chunk in which at most one value differs; every
chunk is therefore written once for each value it may leave out, and equal
keys bring all such pairs together.

No step lists all pairs of a group. Copies are folded into one row first.
Shingles that no other candidate holds bound the similarity that a document
can reach with anyone, which settles most candidates without a comparison;
the rest are compared with the leaders of their buckets, and what is
still apart after that only with others that share its rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.context import cut_lineage, table_path
from custlens.llm.components import connected_components
from custlens.llm.tokens import WORDS, mix, shingle_sets

#: Values in a signature. At a similarity of 0.8, 12.8 of them differ on
#: average with a standard deviation of 3.2; fewer than one pair in 10^5
#: differs in more than ``MAX_DIFFERING``, and more similar pairs never do.
SIGNATURE_VALUES = 64
MAX_DIFFERING = 28
#: One differing value is allowed in a chunk, so half as many chunks suffice.
CHUNKS = MAX_DIFFERING // 2 + 1
#: Ids up to this many (16 MB) are broadcast to the texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_SEEDS = mix(np.arange(1, 2 * SIGNATURE_VALUES + 1, dtype=np.uint64)).reshape(2, -1)


def near_duplicate_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are alike.

    Two documents are linked if the intersection of their sets is at least
    ``percent`` percent of the union (80 or more; the signatures are laid
    out for that). Words are separated by white space and A-Z are
    lower-cased. A text with fewer words is a single shingle. Texts that are
    null, empty or blank have no shingles and are linked with nothing. Rows
    that share an id are one document; a row without an id stands alone.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether the document is the one that its component keeps).
    """
    if percent < 80:
        raise ValueError("signatures are laid out for a similarity of 80 percent or more")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    profiles = cut_lineage(rows.mapInArrow(_profiler(words), _PROFILE))
    set_key = ["n_shingles", "key_a", "key_b"]
    classes = cut_lineage(
        profiles.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*set_key, "signature")
        .agg(F.min("doc_id").alias("rep"))
    )
    members = cut_lineage(_bucket_members(classes, percent))
    sets = _candidate_sets(rows, members, words, percent)
    links = _links(members.join(sets.select("rep", "usable"), "rep"), sets, percent)
    # Rows that share an id tie the classes of their texts together.
    shared_ids = (
        profiles.where("n_shingles > 0")
        .groupBy("doc_id")
        .agg(F.min(F.struct(*set_key)).alias("low"), F.max(F.struct(*set_key)).alias("high"))
        .where("low != high")
        .select("doc_id")
    )
    tied = (
        profiles.join(shared_ids, "doc_id", "left_semi")
        .join(classes.drop("signature"), set_key)
        .select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    )
    components = connected_components(links.unionByName(tied), "a", "b")
    class_components = classes.join(components, F.col("rep") == F.col("node"), "left").select(
        *set_key, F.coalesce("component", "rep").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return profiles.join(class_components, set_key, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


_PROFILE = "doc_id long, n_shingles long, key_a long, key_b long, signature binary"


def _profiler(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys_a, keys_b, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words, WORDS):
                sizes.append(len(shingles))
                keys_a.append(int(shingles.sum(dtype=np.uint64)))
                keys_b.append(int(mix(shingles).sum(dtype=np.uint64)))
                signatures.append(_signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(keys_a, np.uint64).view(np.int64)),
                    pa.array(np.array(keys_b, np.uint64).view(np.int64)),
                    pa.array(signatures, pa.binary()),
                ],
                ["doc_id", "n_shingles", "key_a", "key_b", "signature"],
            )

    return profile


def _signature(shingles: np.ndarray) -> bytes:
    lowest = np.full(SIGNATURE_VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        block = shingles[at : at + 4096, None]
        lowest = np.minimum(lowest, ((block ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))).min(axis=0))
    return (mix(lowest) >> np.uint64(48)).astype(np.uint16).tobytes()


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every chunk and every value that it may leave out, a key of the other values."""
    cuts = np.linspace(0, SIGNATURE_VALUES, CHUNKS + 1).astype(int).tolist()
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        values = values.reshape(-1, SIGNATURE_VALUES).astype(np.uint64)
        for start, end in pairwise(cuts):
            for omitted in range(start, end):
                key = np.full(len(values), omitted, np.uint64)
                for k in range(start, end):
                    if k != omitted:
                        key = mix((key << np.uint64(1)) + key + values[:, k] + np.uint64(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column("rep"), batch.column("n_shingles")],
                    ["key", "rep", "n"],
                )


def _bucket_members(classes: DataFrame, percent: int) -> DataFrame:
    """Rows (key, rep, n) of the keys that at least two classes of comparable size share."""
    keys = classes.select("rep", "n_shingles", "signature").mapInArrow(_chunk_keys, "key long, rep long, n long")
    shared = (
        keys.groupBy("key")
        .agg(F.count("*").alias("classes"), F.min("n").alias("least"), F.max("n").alias("most"))
        .where(f"classes > 2 or classes = 2 and 100 * least >= {percent} * most")
    )
    return keys.join(shared.select("key"), "key", "left_semi")


def _candidate_sets(rows: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Shingle sets of the candidates that can still be similar to another one.

    ``usable`` counts the shingles that another candidate holds too. The
    intersection with any other set is no larger, so a candidate is out if
    that is less than ``percent`` percent of its own size. Each distinct set
    of an id stands here once; ``version`` tells those of one id apart.
    """
    candidates = cut_lineage(members.select("rep").distinct())
    wanted = broadcast_ids(candidates)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words, WORDS))
            bounds = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))],
                ["rep", "shingles"],
            )

    def sets_of(chosen: DataFrame) -> DataFrame:
        return chosen.mapInArrow(shingles, "rep long, shingles array<long>")

    chosen = rows.join(wanted, F.col("doc_id") == F.col("rep"), "left_semi")
    repeated = cut_lineage(chosen.groupBy("doc_id").agg(F.count("*").alias("copies")).where("copies > 1").select("doc_id"))
    if repeated.isEmpty():
        sets = sets_of(chosen).withColumn("version", F.lit(1))
    else:
        # Only the sets of repeated ids are shuffled to fold their copies.
        several = broadcast_ids(repeated)
        by_set = Window.partitionBy("rep").orderBy(F.xxhash64("shingles"))
        folded = sets_of(chosen.join(several, "doc_id", "left_semi")).distinct().withColumn("version", F.row_number().over(by_set))
        sets = sets_of(chosen.join(several, "doc_id", "left_anti")).withColumn("version", F.lit(1)).unionByName(folded)
    sets = cut_lineage(sets)
    own = (
        sets.select("rep", "version", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("rep").alias("rep"), F.min("version").alias("version"))
        .where("holders = 1")
        .groupBy("rep", "version")
        .agg(F.count("*").alias("own"))
    )
    return cut_lineage(
        sets.join(own, ["rep", "version"], "left")
        .withColumn("usable", F.size("shingles") - F.coalesce("own", F.lit(0)))
        .where(f"100 * usable >= {percent} * size(shingles)")
        .select("rep", "version", "usable", "shingles")
    )


def broadcast_ids(ids: DataFrame) -> DataFrame:
    """Have a saved table of ids broadcast if it is small, so that a join with it does not shuffle texts."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough confirmed links (a, b) to connect all candidates that links connect.

    Every member of a bucket is compared with one leader that the key picks,
    so that a document meets many others over its keys. What is left in
    buckets of several components is compared by its rarest shingles.
    """
    members = cut_lineage(members)
    links = cut_lineage(_confirmed(_stars(members, percent), sets, percent))
    still_open = _open_buckets(members, links, percent).select("rep", "component").distinct()
    return links.unionByName(_confirmed(_prefix_pairs(sets.join(still_open, "rep"), percent), sets, percent))


def _stars(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each member with the leader of its bucket, if they can be similar at all."""
    leaders = members.groupBy("key").agg(F.max(F.struct(F.xxhash64("key", "rep"), "rep", "n", "usable")).alias("top"))
    # |A & B| <= min(usable), and similarity p means |A & B| * (1 + p) >= p * (|A| + |B|).
    possible = f"{100 + percent} * least(x.usable, y.usable) >= {percent} * (x.n + y.n)"
    return (
        members.alias("x")
        .join(leaders.select("key", "top.rep", "top.n", "top.usable").alias("y"), "key")
        .where(f"x.rep != y.rep and {possible}")
        .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b"))
        .distinct()
    )


def _open_buckets(members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Members of buckets that hold several components, with their component."""
    known = connected_components(links, "a", "b")
    labelled = cut_lineage(
        members.join(known, F.col("rep") == F.col("node"), "left").select(
            "key", "rep", "n", "usable", F.coalesce("component", "rep").alias("component")
        )
    )
    several = (
        labelled.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("usable").alias("best"), F.min("n").alias("least"))
        .where("low != high")
    )
    return labelled.join(several, "key").where(f"{100 + percent} * least(usable, best) >= {percent} * (n + least)")


def _prefix_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share one of their rarest shingles.

    Sets that must have k shingles in common share one among the first
    |A| - k + 1 and |B| - k + 1 of any common order. With rare shingles
    first, versions of a text meet only over the edits that they share.
    """
    size = F.size("shingles")
    longest = size - F.ceil(size * percent / 100) + 1
    shingles = sets.select("rep", "version", "component", size.alias("n"), longest.alias("longest"), F.explode("shingles").alias("shingle"))
    holders = shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    order = Window.partitionBy("rep", "version").orderBy("holders", "shingle")
    # Shingles of one holder come first in the order and meet nothing.
    prefix = (
        shingles.join(holders, "shingle", "left")
        .withColumn("holders", F.coalesce("holders", F.lit(1)))
        .withColumn("place", F.row_number().over(order))
        .where("place <= longest and holders > 1")
        .select("shingle", "rep", "component", "n", "place")
    )
    prefix = cut_lineage(prefix)
    common = f"ceil({percent} * (x.n + y.n) / {100 + percent})"
    return (
        prefix.alias("x")
        .join(prefix.alias("y"), "shingle")
        .where(f"x.component < y.component and x.place <= x.n - {common} + 1 and y.place <= y.n - {common} + 1")
        .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are as similar as asked."""
    both = pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("rep").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        both.withColumn("common", common)
        .where(f"100 * common >= {percent} * (size(of_a) + size(of_b) - common)")
        .select("a", "b")
    )


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Components of ``documents`` by sets of four-word shingles with a similarity of 0.8 or more."""
    return near_duplicate_components(spark.read.parquet(table_path(data_dir, "documents")), words=4)
