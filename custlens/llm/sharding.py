"""Balanced shards by label propagation: linked documents move together while sizes stay even.

In every round a group of linked documents asks for the shard that already
holds most of it. A shard takes in no more than its quota, larger groups
first; what it turns away goes where there is room and asks again from
there. Documents without links fill up the shards at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.context import cut_lineage, one_row, table_path

MOST_ROUNDS = 8
#: Rows are put in order in slices of about this many, so no task orders a whole shard or a whole group.
SLICE_ROWS = 50_000


def _numbered(rows: DataFrame, group: list[str], slices: list[str], order: list[str]) -> DataFrame:
    """Add ``at``: the place of each row in its group, from 0 and without gaps.

    Rows are numbered within the slices of a group; the sizes of the slices,
    a small table, tell where each of them begins.
    """
    sizes = rows.groupBy(*group, *slices).agg(F.count("*").alias("slice_rows"))
    earlier = Window.partitionBy(*group).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("slice_rows").over(earlier), F.lit(0))).drop("slice_rows")
    within = F.row_number().over(Window.partitionBy(*group, *slices).orderBy(*order)) - 1
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*group, *slices]]
    numbered = rows.withColumn("at", within).alias("l").join(starts.alias("r"), same)
    return numbered.select("l.*", "r.start").withColumn("at", F.col("at") + F.col("start")).drop("start")


def _into_room(at: Column, room: list[int]) -> Column:
    """The shard of the place ``at`` if the free places of all shards are lined up, roomiest shard first."""
    order = sorted(range(len(room)), key=lambda s: -room[s])
    ends = [sum(room[s] for s in order[: k + 1]) for k in range(len(order))]
    passed = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= at))
    return F.array(*map(F.lit, order))[passed]


def _room(placed: DataFrame, quotas: list[int]) -> list[int]:
    """Free places of every shard: as many numbers as there are shards."""
    taken = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    return [quota - taken.get(shard, 0) for shard, quota in enumerate(quotas)]


def balanced_shards(documents: DataFrame, shards: int, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """Assign rows (node, link, ...) to shards whose numbers of rows are at most one apart.

    Rows with the same ``link`` are linked and kept together where the
    quotas allow; a null ``link`` links with nothing. A group of more rows
    than a shard holds is dealt with in parts of a shard's size. ``node``
    puts rows in order and may repeat. Adds ``shard`` and keeps all rows and
    columns.
    """
    rows = cut_lineage(documents)
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    slices = max(1, total // (shards * SLICE_ROWS))
    groups = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    by_group = rows.join(groups, "link", "left").withColumn("piece", F.pmod(F.xxhash64("node"), F.lit(slices)))
    by_group = cut_lineage(by_group)

    # Parts of a group that no single shard can hold move on their own.
    limit = max(1, total // shards)
    parted = (
        _numbered(by_group.where(f"members > {limit}"), ["link"], ["piece"], ["node"])
        .withColumn("part", F.floor(F.col("at") / limit))
        .drop("at")
    )
    linked = by_group.where(f"members <= {limit}").withColumn("part", F.lit(0).cast("long")).unionByName(parted)
    linked = linked.withColumn("shard", F.pmod(F.xxhash64("node", F.lit("start")), F.lit(shards)).cast("int"))
    linked = cut_lineage(
        linked.withColumn("weight", -F.floor(F.log2(F.least("members", F.lit(limit)))))
        .withColumn("bucket", F.pmod(F.xxhash64("link", "part"), F.lit(slices)))
    )
    pieces = None
    for _ in range(most_rounds):
        linked = _propagate(linked, quotas)
        now = one_row(linked.select("link", "part", "shard").distinct().agg(F.count("*").alias("n")))["n"]
        if pieces is not None and now >= pieces:
            break
        pieces = now
    fillers = _numbered(by_group.where("members is null"), [], ["piece"], ["node"])
    filled = fillers.withColumn("shard", _into_room(F.col("at"), _room(linked, quotas)))
    columns = [*documents.columns, "shard"]
    return cut_lineage(linked.select(columns).unionByName(filled.select(columns)))


def _propagate(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """One round: groups ask for the shard that holds most of them, and shards accept up to their quotas."""
    # A group without a majority picks among its shards by a hash, so that groups spread evenly.
    most = F.max(F.struct("here", F.xxhash64("link", "part", "shard"), F.col("shard").alias("wish")))
    wishes = (
        linked.groupBy("link", "part", "shard").agg(F.count("*").alias("here")).groupBy("link", "part").agg(most.alias("top"))
    )
    asked = linked.drop("shard").join(wishes.select("link", "part", "top.wish"), ["link", "part"])
    order = ["weight", "bucket", "piece"], ["link", "part", "node"]
    placed = cut_lineage(_numbered(asked, ["wish"], *order))
    quota = F.array(*map(F.lit, quotas))[F.col("wish")]
    accepted = placed.where(F.col("at") < quota).withColumn("shard", F.col("wish")).drop("wish", "at")
    away = _numbered(placed.where(F.col("at") >= quota).drop("wish", "at"), [], *order)
    settled = away.withColumn("shard", _into_room(F.col("at"), _room(accepted, quotas))).drop("at")
    return cut_lineage(accepted.unionByName(settled))


def document_shards_job(spark, data_dir: str, shards: int = 40) -> DataFrame:
    """Put all ``documents`` into 40 shards of even row counts that keep equal texts together.

    Returns ``doc_id``, ``size`` (bytes of the text and 16 more),
    ``text_crc32``, ``law``, ``shard``, ``slot`` (place in the shard) and
    ``grown_shard`` (null: rows move freely if the number of shards changes).
    """
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(table_path(data_dir, "documents")).select(
        F.col("doc_id").alias("node"),
        F.md5("text").alias("link"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = balanced_shards(documents, shards)
    slices = max(1, placed.count() // (shards * SLICE_ROWS))
    numbered = _numbered(
        placed.withColumn("piece", F.pmod(F.xxhash64("node"), F.lit(slices))), ["shard"], ["piece"], ["node", "link"]
    )
    return numbered.select(
        F.col("node").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("at").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
