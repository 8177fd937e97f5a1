"""Chatterjee's xi in its tie-corrected form, for every pair of columns over its complete rows.

Which rows are complete differs from pair to pair, and with them the ranks.
Still no pair is ranked on its own: each distinct value of a column is counted
once for every other column, over the rows where that one is present too, and
running totals of these counts are its ranks in all pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.context import saved_rows, spread


def _running(values: str, frame: Window, size: int) -> Column:
    """Element-wise running sums of an array column, the current row left out."""
    before = frame.rowsBetween(Window.unboundedPreceding, -1)
    return F.array(*[F.coalesce(F.sum(F.col(values)[k]).over(before), F.lit(0)) for k in range(size)])


def _plus(a: str, b: str) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def pair_ranks(long: DataFrame, size: int, partitions: int) -> DataFrame:
    """Ranks of every value of every column, separately for the rows that have each other column.

    ``long`` has rows (col, v, has), with ``has`` telling which of the ``size``
    columns the row has. Returns (col, v) with three arrays over the other
    columns: rows at this value, up to it, and all.
    """
    counts = long.groupBy("col", "v").agg(
        F.array(*[F.count_if(F.col("has")[k]) for k in range(size)]).alias("at")
    )
    # Saved once, so that the ranks inside a range and its offset refer to the same ranges.
    ranged = saved_rows(counts.repartitionByRange(partitions, "col", "v").withColumn("pid", F.spark_partition_id()), "value_ranges")
    dealt = spread(ranged, "col", "pid", partitions=partitions)
    local = dealt.withColumn("before", _running("at", Window.partitionBy("col", "pid").orderBy("v"), size))
    totals = ranged.groupBy("col", "pid").agg(F.array(*[F.sum(F.col("at")[k]) for k in range(size)]).alias("total"))
    everything = F.array(*[F.sum(F.col("total")[k]).over(Window.partitionBy("col")) for k in range(size)])
    offsets = totals.select("col", "pid", _running("total", Window.partitionBy("col").orderBy("pid"), size).alias("offset"), everything.alias("all"))
    return local.join(offsets, ["col", "pid"]).select(
        "col", "v", "at", F.zip_with(_plus("offset", "before"), "at", lambda x, y: x + y).alias("up_to"), "all"
    )


def _rank_steps(size: int):
    """Per range of rows in the order of one column: each other column's first and last rank and the steps between.

    Rows without a rank are skipped, so the rows on both sides of them are neighbours.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        pid = 0
        for rows in batches:
            if rows.empty:
                continue
            pid = int(rows["pid"].iloc[0])
            ranks = rows[[f"r{j}" for j in range(size)]].to_numpy(float)
            for x in np.unique(rows["x"]):
                first, last, steps = found.setdefault(int(x), np.array([np.full(size, np.nan), np.full(size, np.nan), np.zeros(size)]))
                for j, column in enumerate(ranks[(rows["x"] == x).to_numpy()].T):
                    column = column[~np.isnan(column)]
                    if len(column):
                        steps[j] += np.abs(np.diff(column)).sum() + (0 if np.isnan(last[j]) else abs(column[0] - last[j]))
                        first[j] = column[0] if np.isnan(first[j]) else first[j]
                        last[j] = column[-1]
        rows = [(pid, x, j, *found[x][:, j]) for x in found for j in range(size) if not np.isnan(found[x][0, j])]
        yield pd.DataFrame(rows, columns=["pid", "x", "y", "first", "last", "steps"])

    return run


def chatterjee_ties(df: DataFrame, cols: Sequence[str], tiebreak: Sequence[str], threshold: float, partitions: int | None = None) -> DataFrame:
    """xi of each later column ``y`` on each earlier column ``x``, over the ``n`` rows that have both.

    With the rows in order of x (ties by ``tiebreak``), r the rows with y up to
    a row's own and l those with y from it on,
    xi = 1 - n * sum |r[i+1] - r[i]| / (2 * sum l * (n - l)). It is null where y
    is constant. ``strong`` marks values above ``threshold``.

    The order is a range partitioning on (x, tiebreak), so a frequent value is
    split across tasks, and each range is read once.
    """
    size = len(cols)
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    has = F.array(*[F.col(c).isNotNull() for c in cols]).alias("has")
    entries = F.array(*[F.struct(F.lit(j).alias("col"), F.col(c).cast("double").alias("v")) for j, c in enumerate(cols)])
    long = saved_rows(df.select(*tiebreak, has, F.inline(entries)).where("v is not null"), "long_values")
    ranks = saved_rows(pair_ranks(long, size, partitions), "pair_ranks")

    # A column is ranked in the orders of the columns before it only. The cells of a row
    # lie apart, so they are dealt out by row before they are sorted and put together.
    cells = long.join(ranks.select("col", "v", F.slice("up_to", F.lit(1), F.col("col")).alias("up_to")), ["col", "v"])
    per_row = spread(cells, *tiebreak, partitions=partitions).groupBy(*tiebreak).agg(
        *[F.max(F.when(F.col("col") == j, F.col("v"))).alias(f"v{j}") for j in range(size)],
        *[F.max(F.when(F.col("col") == j, F.col("up_to"))).alias(f"u{j}") for j in range(size)],
    )
    by_x = F.array(
        *[
            F.struct(F.lit(k).alias("x"), F.col(f"v{k}").alias("v"), *[(F.col(f"u{j}")[k] if j > k else F.lit(None)).cast("double").alias(f"r{j}") for j in range(size)])
            for k in range(size - 1)
        ]
    )
    order = ["x", "v", *tiebreak]
    ordered = (
        per_row.select(*tiebreak, F.inline(by_x))
        .where("v is not null")
        .repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("pid"), "x", *[f"r{j}" for j in range(size)])
    )
    parts = ordered.mapInPandas(_rank_steps(size), "pid int, x int, y int, first double, last double, steps double")
    gap = F.abs(F.col("first") - F.lag("last").over(Window.partitionBy("x", "y").orderBy("pid")))
    steps = parts.withColumn("gap", F.coalesce(gap, F.lit(0.0))).groupBy("x", "y").agg((F.sum("steps") + F.sum("gap")).alias("steps"))

    from_on = F.col("all") - F.col("up_to") + F.col("at")
    spreads = (
        ranks.select(F.col("col").alias("y"), F.posexplode(F.arrays_zip("at", "up_to", "all")).alias("x", "z"))
        .where("x < y")
        .select("x", "y", "z.*")
        .groupBy("x", "y")
        .agg(F.max("all").alias("n"), F.sum(F.col("at") * from_on.cast("double") * (F.col("all") - from_on)).alias("spread"))
    )
    xi = F.when(F.col("spread") > 0, 1 - F.col("n") * F.coalesce("steps", F.lit(0.0)) / (2 * F.col("spread")))
    pairs = df.sparkSession.createDataFrame(
        [(k, j, cols[k], cols[j]) for k in range(size) for j in range(k + 1, size)], "x int, y int, x_name string, y_name string"
    )
    return (
        pairs.join(spreads, ["x", "y"], "left")
        .join(steps, ["x", "y"], "left")
        .select(F.col("x_name").alias("x"), F.col("y_name").alias("y"), F.coalesce("n", F.lit(0)).cast("long").alias("n"), xi.alias("xi"))
        .withColumn("strong", F.col("xi") > threshold)
    )
