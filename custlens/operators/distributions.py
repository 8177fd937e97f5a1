"""Distribution summaries: the tables behind histograms, density curves,
box plots, scatter grids and interval bar charts.

Ranges, quartiles and fences are one-row (or one-row-per-group) aggregates
that are broadcast back; the bounded size of those tables is what makes the
broadcast safe. Binned counts are partial/final aggregations, so no bin or
group gathers its rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.context import one_row
from custlens.functions.columns import Z_95


def equal_width_bin(x, lo, hi, bins: int):
    """Bin number 1..bins of ``x`` over [lo, hi]; the maximum goes to the last bin.

    A constant range puts every value in bin 1.
    """
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width).cast("int") + F.lit(1)
    return F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over [min, max] with counts and density; empty bins kept.

    The range is a one-row aggregate used as literals. The bin grid comes
    from ``spark.range(bins)``, so its size is the parameter, not the data.
    """
    spark: SparkSession = df.sparkSession
    x = F.col(column).cast("double")
    st = one_row(df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("N")))
    lo, hi, n_values = st["lo"], st["hi"], st["N"]
    schema = "bin int, lower double, upper double, n bigint, density double"
    if n_values == 0:
        return spark.createDataFrame([], schema)
    if hi == lo:
        return spark.createDataFrame([(1, lo, lo, n_values, None)], schema)
    width = (hi - lo) / bins
    counted = (
        df.where(x.isNotNull())
        .groupBy(equal_width_bin(x, F.lit(lo), F.lit(hi), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    return grid.join(counted, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        n.alias("n"),
        (n / F.lit(n_values * width)).alias("density"),
    )


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth by Scott's rule.

    h = s * N^(-1/5); the grid spans min - 3h to max + 3h. Equal values are
    counted first, so a frequent one meets the grid once. Each distinct value
    then adds its kernels to every grid point, and the per-point sums are
    combined map-side, so that shuffle carries at most ``points`` rows per task.
    """
    spark: SparkSession = df.sparkSession
    x = F.col(column).cast("double")
    st = one_row(df.agg(F.count(x).alias("N"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")))
    schema = "point int, x double, density double"
    if st["N"] < 2 or not st["s"]:
        return spark.createDataFrame([], schema)
    h = st["s"] * st["N"] ** -0.2
    start = st["lo"] - 3 * h
    step = (st["hi"] - st["lo"] + 6 * h) / (points - 1)
    grid_x = F.lit(start) + F.col("point") * F.lit(step)
    kernel = F.exp(-F.pow(grid_x - x, 2) / F.lit(2 * h * h))
    summed = (
        df.where(x.isNotNull())
        .groupBy(x.alias(column))
        .agg(F.count(F.lit(1)).alias("times"))
        .select(column, "times", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .groupBy("point")
        .agg(F.sum(kernel * F.col("times")).alias("k"))
    )
    return summed.select(
        F.col("point").cast("int").alias("point"),
        grid_x.alias("x"),
        (F.col("k") / F.lit(st["N"] * h * math.sqrt(2 * math.pi))).alias("density"),
    )


def box_summary(df: DataFrame, columns: Sequence[str], group: str | None = None) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column, overall and per group.

    Rows are unpivoted to (column, group, value) with the overall group 'all'
    added; quartiles come from ranking distinct values over range partitions
    (no task holds a whole group), and the fences (one row per column and
    group) are joined back by broadcast for a second pass that finds the
    whiskers and counts outliers.
    """
    groups = [F.lit("all")]
    if group is not None:
        groups.append(F.col(group).cast("string"))
    entries = [
        F.struct(F.lit(c).alias("column_name"), g.alias("group"), F.col(c).cast("double").alias("v"))
        for c in columns
        for g in groups
    ]
    long = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").where(
        F.col("v").isNotNull() & F.col("group").isNotNull()
    )
    from custlens.operators.stats import exact_quantiles

    sizes = long.groupBy("column_name", "group").agg(F.count(F.lit(1)).alias("n"))
    qs = (
        exact_quantiles(long, ["column_name", "group"], [0.25, 0.5, 0.75])
        .groupBy("column_name", "group")
        .agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in
               ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    )
    quart = sizes.join(qs, ["column_name", "group"]).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    fenced = long.join(F.broadcast(quart), ["column_name", "group"])
    whiskers = fenced.groupBy("column_name", "group").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("n_outliers"),
    )
    return quart.join(whiskers, ["column_name", "group"]).select(
        "column_name", "group", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"
    )


def scatter_grid(df: DataFrame, x: str, y: str, hue: str, bins: int = 20) -> DataFrame:
    """Joint counts of binned ``x`` and ``y`` per ``hue``, over rows where both are present."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    r = one_row(rows.agg(F.min(xs).alias("xlo"), F.max(xs).alias("xhi"), F.min(ys).alias("ylo"), F.max(ys).alias("yhi")))
    binned = rows.select(
        equal_width_bin(xs, F.lit(r["xlo"]), F.lit(r["xhi"]), bins).alias("x_bin"),
        equal_width_bin(ys, F.lit(r["ylo"]), F.lit(r["yhi"]), bins).alias("y_bin"),
        F.col(hue),
    )
    return binned.groupBy("x_bin", "y_bin", hue).agg(F.count(F.lit(1)).alias("n"))


def pair_grid(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Binned joint counts for every pair a before b, plus one-dimensional counts on the diagonal.

    Every column is binned once over its own range; each row then emits one
    entry per pair and per diagonal cell, and one grouped count covers them all.
    """
    cols = list(columns)
    r = one_row(
        df.agg(
            *[F.min(F.col(c).cast("double")).alias(f"_lo{i}") for i, c in enumerate(cols)],
            *[F.max(F.col(c).cast("double")).alias(f"_hi{i}") for i, c in enumerate(cols)],
        )
    )
    binned = df.select(
        *[
            equal_width_bin(F.col(c).cast("double"), F.lit(r[f"_lo{i}"]), F.lit(r[f"_hi{i}"]), bins).alias(f"_b{i}")
            for i, c in enumerate(cols)
        ]
    )
    entries = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            entries.append(
                F.struct(
                    F.lit(a).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                    F.col(f"_b{i}").alias("a_bin"), F.col(f"_b{j}").alias("b_bin"),
                )
            )
    long = binned.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return (
        long.where(F.col("a_bin").isNotNull() & F.col("b_bin").isNotNull())
        .groupBy("col_a", "col_b", "a_bin", "b_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def mean_with_interval(df: DataFrame, value: str, by: Sequence[str], z: float = Z_95) -> DataFrame:
    """Group mean with a normal-theory interval mean -/+ z * sd / sqrt(n)."""
    v = F.col(value).cast("double")
    cond = None
    for c in by:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    g = df.where(cond & v.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")
    )
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n"))
    return g.withColumn("ci_low", F.col("mean") - half).withColumn("ci_high", F.col("mean") + half)
