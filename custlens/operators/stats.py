"""Statistics over many variables at once: correlation screens, Welch t-tests,
chi-square tests of association, one-way ANOVA and Chatterjee's xi.

Each test gathers all the moments it needs for every variable in one
aggregation pass (or one grouped pass over an unpivoted table), and the
p-values are computed in the JVM from the regularized incomplete beta and
gamma functions, so no row leaves Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.context import cut_lineage, one_row
from custlens.functions.columns import regularized_beta, regularized_gamma_q


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every pair a before b over rows where both are present.

    Each row emits one (pair, x, y) entry per pair and one grouped
    aggregation computes the co-moments of all pairs; partial aggregation
    keeps the shuffle at one row per pair per task. r is null when fewer
    than two rows remain or either column is constant over them.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
            for k, (a, b) in enumerate(pairs)
        ]
    )
    long = df.select(F.explode(entries).alias("_p")).select("_p.*")
    moments = long.groupBy("k").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    # Rounding can carry the ratio just past 1.
    r = F.when((F.col("n") >= 2) & (denom > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / denom)))
    col_a = F.array(*[F.lit(a) for a, _ in pairs])
    col_b = F.array(*[F.lit(b) for _, b in pairs])
    return moments.select(
        F.element_at(col_a, F.col("k") + 1).alias("col_a"),
        F.element_at(col_b, F.col("k") + 1).alias("col_b"),
        "n",
        r.alias("r"),
    )


def correlated_pairs(matrix: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of a correlation matrix with |r| at or above ``threshold``."""
    return matrix.where(F.col("r").isNotNull() & (F.abs("r") >= threshold)).withColumn("abs_r", F.abs("r"))


def welch_t_tests(df: DataFrame, flags: dict[str, tuple[F.Column, F.Column]], value: str) -> DataFrame:
    """Unequal-variance t-test of ``value`` between two groups for each flag.

    ``flags`` maps a name to (group-1 condition, group-0 condition). Counts,
    means and sample variances of both groups for every flag come from one
    aggregation; df is the Welch-Satterthwaite value and the p-value is
    two-sided.
    """
    v = F.col(value).cast("double")
    aggs = []
    for k, (g1, g0) in enumerate(flags.values()):
        for tag, cond in (("1", g1), ("0", g0)):
            x = F.when(cond & v.isNotNull(), v)
            aggs += [F.count(x).alias(f"n{tag}_{k}"), F.avg(x).alias(f"m{tag}_{k}"), F.var_samp(x).alias(f"v{tag}_{k}")]
    wide = df.agg(*aggs)
    structs = []
    for k, name in enumerate(flags):
        n1, n0 = F.col(f"n1_{k}"), F.col(f"n0_{k}")
        m1, m0 = F.col(f"m1_{k}"), F.col(f"m0_{k}")
        a = F.col(f"v1_{k}") / n1
        b = F.col(f"v0_{k}") / n0
        ok = (n1 >= 2) & (n0 >= 2) & ((a + b) > 0)
        t = F.when(ok, (m1 - m0) / F.sqrt(a + b))
        dof = F.when(ok, F.pow(a + b, 2) / (F.pow(a, 2) / (n1 - 1) + F.pow(b, 2) / (n0 - 1)))
        higher = F.when(m1 > m0, F.lit("Yes")).when(m1 < m0, F.lit("No")).when(m1 == m0, F.lit("equal"))
        structs.append(
            F.struct(
                F.lit(name).alias("service"), n1.alias("n1"), n0.alias("n0"), m1.alias("mean1"), m0.alias("mean0"),
                higher.alias("higher"), t.alias("t"), dof.alias("df"),
            )
        )
    out = wide.select(F.inline(F.array(*structs)))
    p = regularized_beta(F.col("df") / (F.col("df") + F.pow("t", 2)), F.col("df") / 2, F.lit(0.5))
    return out.withColumn("p_value", p)


def chi_square_tests(
    df: DataFrame,
    variables: Sequence[str],
    target: str,
    alpha: float = 0.05,
    level: dict[str, str] | None = None,
) -> DataFrame:
    """Chi-square test of association of each variable with ``target`` on full tables.

    Rows are unpivoted to (variable, level, target) and counted in one
    grouped pass. Expected counts cover every level-by-target cell, the
    empty ones included; with one degree of freedom Yates' correction is
    applied. The grid is built per variable from its level and target
    margins, so its size is levels x target values, never rows. ``level``
    maps a variable to one of its levels to test that level against all
    the others instead of the full table. A variable without any value keeps
    its row, with n 0 and null statistics.
    """
    level = level or {}

    def levels_of(v: str):
        x = F.col(v).cast("string")
        if v not in level:
            return x
        return F.when(x.isNull(), F.lit(None)).when(x == F.lit(level[v]), x).otherwise(F.lit("other"))

    entries = F.array(*[F.struct(F.lit(v).alias("variable"), levels_of(v).alias("level")) for v in variables])
    long = df.select(F.explode(entries).alias("_e"), F.col(target).alias("_t")).select("_e.*", "_t")
    observed = (
        long.where(F.col("level").isNotNull() & F.col("_t").isNotNull())
        .groupBy("variable", "level", "_t")
        .agg(F.count(F.lit(1)).alias("o"))
    )
    rows = observed.groupBy("variable", "level").agg(F.sum("o").alias("row_total"))
    cols = observed.groupBy("variable", "_t").agg(F.sum("o").alias("col_total"))
    shape = observed.groupBy("variable").agg(
        F.sum("o").alias("n"), F.count_distinct("level").alias("k"), F.count_distinct("_t").alias("c")
    )
    grid = rows.join(cols, "variable").join(shape, "variable")
    cells = grid.join(observed, ["variable", "level", "_t"], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    dof = (F.col("k") - 1) * (F.col("c") - 1)
    e = F.col("row_total") * F.col("col_total") / F.col("n")
    dev = F.abs(F.col("o") - e)
    dev = F.when(dof == 1, F.greatest(dev - 0.5, F.lit(0.0))).otherwise(dev)
    stats = cells.groupBy("variable", "n", "k", "c").agg(F.sum(F.pow(dev, 2) / e).alias("_chi2"))
    dof = (F.col("k") - 1) * (F.col("c") - 1)
    stats = stats.select(
        "variable",
        "n",
        F.col("k").alias("n_levels"),
        F.when(dof > 0, F.col("_chi2")).alias("chi2"),
        dof.cast("bigint").alias("dof"),
    )
    asked = df.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    stats = asked.join(stats, "variable", "left").fillna(0, ["n", "n_levels", "dof"])
    p = F.when(F.col("dof") > 0, regularized_gamma_q(F.col("dof") / 2, F.col("chi2") / 2))
    return stats.withColumn("p_value", p).withColumn("significant", F.col("p_value") < alpha)


def anova_one_way(df: DataFrame, variables: Sequence[str], group: str, levels: Sequence[int] = (0, 1)) -> DataFrame:
    """One-way ANOVA of each variable across the groups ``levels`` of ``group``.

    Nulls are skipped per variable. SSB and SSW come from group counts,
    means and sample variances, all from one aggregation pass.
    """
    aggs = []
    for k, v in enumerate(variables):
        x = F.col(v).cast("double")
        for g in levels:
            xs = F.when((F.col(group) == g) & x.isNotNull(), x)
            aggs += [F.count(xs).alias(f"n{g}_{k}"), F.avg(xs).alias(f"m{g}_{k}"), F.var_samp(xs).alias(f"v{g}_{k}")]
    wide = df.agg(*aggs)
    structs = []
    for k, v in enumerate(variables):
        ns = [F.col(f"n{g}_{k}") for g in levels]
        ms = [F.coalesce(F.col(f"m{g}_{k}"), F.lit(0.0)) for g in levels]
        n_total = sum(ns[1:], ns[0])
        grand = sum((n * m for n, m in zip(ns[1:], ms[1:])), ns[0] * ms[0]) / n_total
        ssb = sum((n * F.pow(m - grand, 2) for n, m in zip(ns[1:], ms[1:])), ns[0] * F.pow(ms[0] - grand, 2))
        ssw = sum(
            (F.coalesce(F.col(f"v{g}_{k}") * (n - 1), F.lit(0.0)) for g, n in zip(levels[1:], ns[1:])),
            F.coalesce(F.col(f"v{levels[0]}_{k}") * (ns[0] - 1), F.lit(0.0)),
        )
        groups_present = sum((F.when(n > 0, 1).otherwise(0) for n in ns[1:]), F.when(ns[0] > 0, 1).otherwise(0))
        d1 = groups_present - 1
        d2 = n_total - groups_present
        ok = (groups_present >= 2) & (d2 >= 1) & (ssw > 0)
        f = F.when(ok, (ssb / d1) / (ssw / d2))
        structs.append(
            F.struct(
                F.lit(v).alias("variable"),
                *[F.col(f"n{g}_{k}").alias(f"n{g}") for g in levels],
                *[F.col(f"m{g}_{k}").alias(f"mean{g}") for g in levels],
                f.alias("f_stat"),
                F.when(ok, d1).cast("bigint").alias("df1"),
                F.when(ok, d2).cast("bigint").alias("df2"),
            )
        )
    out = wide.select(F.inline(F.array(*structs)))
    d1, d2 = F.col("df1"), F.col("df2")
    p = regularized_beta(d2 / (d2 + d1 * F.col("f_stat")), d2 / 2, d1 / 2)
    return out.withColumn("p_value", p)


# ---------------------------------------------------------------- Chatterjee's xi


def average_ranks(long: DataFrame, partitions: int) -> DataFrame:
    """Average rank of every (column, value) among the column's non-null values.

    ``long`` holds (col, v) rows. Values are counted first, so a frequent
    value is a single row from then on. The distinct values are range
    partitioned on (col, v); ranks within each range come from a window over
    that range alone, and the range offsets from the small table of range
    totals. No task sees more than one range of one column.
    """
    counts = long.groupBy("col", "v").agg(F.count(F.lit(1)).alias("cnt"))
    # Range bounds are sampled each time the exchange runs; the ranges are
    # checkpointed once so that the local ranks and the range offsets below
    # refer to the same partition numbers.
    ranged = cut_lineage(
        counts.repartitionByRange(partitions, "col", "v").withColumn("pid", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "before",
        F.coalesce(
            F.sum("cnt").over(Window.partitionBy("col", "pid").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    totals = ranged.groupBy("col", "pid").agg(F.sum("cnt").alias("total"))
    offsets = totals.withColumn(
        "offset",
        F.coalesce(
            F.sum("total").over(Window.partitionBy("col").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("col", "pid", "offset")
    return local.join(offsets, ["col", "pid"]).select(
        "col", "v", (F.col("offset") + F.col("before") + (F.col("cnt") + 1) / F.lit(2.0)).alias("rank")
    )


def _segment_sums(n_cols: int):
    """Per-partition pass over rows sorted by (x column, x, tiebreak).

    For each run of one x column inside the partition it returns the first
    and last rank vectors and the sums of absolute successive differences of
    each y rank, skipping pairs with a null on either side.
    """
    rank_cols = [f"r{j}" for j in range(n_cols)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        cur = None  # [pid, xcol, first, last, sums]
        for pdf in batches:
            if pdf.empty:
                continue
            xcols = pdf["xcol"].to_numpy()
            ranks = pdf[rank_cols].to_numpy(dtype=float)
            pid = int(pdf["pid"].iloc[0])
            starts = np.flatnonzero(np.r_[True, xcols[1:] != xcols[:-1]])
            ends = np.r_[starts[1:], len(xcols)]
            for s, e in zip(starts, ends):
                xc = int(xcols[s])
                block = ranks[s:e]
                if cur is not None and cur[1] == xc:
                    block = np.vstack([cur[3][None, :], block])
                elif cur is not None:
                    out.append(cur)
                    cur = None
                diffs = np.abs(np.diff(block, axis=0))
                part = np.nansum(diffs, axis=0) if len(diffs) else np.zeros(n_cols)
                if cur is None:
                    cur = [pid, xc, block[0].copy(), block[-1].copy(), part]
                else:
                    cur[3] = block[-1].copy()
                    cur[4] = cur[4] + part
        if cur is not None:
            out.append(cur)

        def arr(a):
            return [None if np.isnan(v) else float(v) for v in a]

        yield pd.DataFrame(
            {
                "pid": [o[0] for o in out],
                "xcol": [o[1] for o in out],
                "first_r": [arr(o[2]) for o in out],
                "last_r": [arr(o[3]) for o in out],
                "s": [[float(v) for v in o[4]] for o in out],
            },
            columns=["pid", "xcol", "first_r", "last_r", "s"],
        )

    return run


def chatterjee_screen(
    df: DataFrame,
    cols: Sequence[str],
    tiebreak: Sequence[str],
    threshold: float = 0.6,
    partitions: int | None = None,
) -> DataFrame:
    """Chatterjee's xi of each later column y on each earlier column x.

    Rows are sorted by x ascending (nulls last, ties by ``tiebreak``); with
    r the average rank of y among its non-null values,
    xi = 1 - 3 * sum |r[i+1] - r[i]| / (N^2 - 1), the sum over consecutive
    rows where both ranks are present and N counting all rows.

    The global order is a range partitioning on (x column, x, tiebreak), so
    a frequent x value is split across tasks by the tiebreak. Each partition
    is scanned once in order (Arrow batches into numpy), yielding a handful
    of numbers per x column; the terms across partition edges come from a
    window over those per-partition results.
    """
    spark = df.sparkSession
    cols = list(cols)
    n_cols = len(cols)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select(*tiebreak, *[F.col(c).cast("double").alias(c) for c in cols])

    entries = F.array(*[F.struct(F.lit(j).alias("col"), F.col(c).alias("v")) for j, c in enumerate(cols)])
    long = keyed.select(*tiebreak, F.explode(entries).alias("_e")).select(*tiebreak, "_e.*")
    present = long.where(F.col("v").isNotNull())
    ranks = average_ranks(present.select("col", "v"), partitions)

    # Ranks go back to the values in long form: only present values take
    # part in the join (a frequent value is a skewed key that adaptive
    # execution splits), and absent ones are added back without a join.
    ranked_long = present.join(ranks, ["col", "v"]).unionByName(
        long.where(F.col("v").isNull()).withColumn("rank", F.lit(None).cast("double"))
    )
    per_row = ranked_long.groupBy(*tiebreak).agg(
        *[F.max(F.when(F.col("col") == j, F.col("v"))).alias(f"x{j}") for j in range(n_cols)],
        *[F.max(F.when(F.col("col") == j, F.col("rank"))).alias(f"r{j}") for j in range(n_cols)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(j).alias("xcol"), F.col(f"x{j}").isNull().alias("xnull"), F.col(f"x{j}").alias("x"))
            for j in range(n_cols)
        ]
    )
    per_x = per_row.select(F.explode(entries).alias("_x"), *tiebreak, *[f"r{j}" for j in range(n_cols)]).select(
        "_x.*", *tiebreak, *[f"r{j}" for j in range(n_cols)]
    )
    order = ["xcol", "xnull", "x", *tiebreak]
    ordered = (
        per_x.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("pid", F.spark_partition_id())
        .select("pid", "xcol", *[f"r{j}" for j in range(n_cols)])
    )
    segs = ordered.mapInPandas(
        _segment_sums(n_cols), "pid int, xcol int, first_r array<double>, last_r array<double>, s array<double>"
    )
    per_y = segs.select(
        "xcol", "pid", F.posexplode(F.arrays_zip("first_r", "last_r", "s")).alias("y", "z")
    ).select("xcol", "pid", "y", "z.first_r", "z.last_r", "z.s")
    w = Window.partitionBy("xcol", "y").orderBy("pid")
    edge = F.abs(F.col("first_r") - F.lag("last_r").over(w))
    per_y = per_y.withColumn("edge", F.coalesce(edge, F.lit(0.0)))
    total = per_y.groupBy("xcol", "y").agg((F.sum("s") + F.sum("edge")).alias("S"))
    n = float(one_row(df.agg(F.count(F.lit(1)).alias("N")))["N"])
    names = F.array(*[F.lit(c) for c in cols])
    xi = F.lit(1.0) - F.lit(3.0) * F.col("S") / F.lit(n * n - 1) if n * n - 1 != 0 else F.lit(None).cast("double")
    return (
        total.where(F.col("y") > F.col("xcol"))
        .select(
            F.element_at(names, F.col("xcol") + 1).alias("x"),
            F.element_at(names, F.col("y") + 1).alias("y"),
            xi.alias("xi"),
        )
        .withColumn("strong", F.col("xi") > threshold)
    )


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float], partitions: int | None = None) -> DataFrame:
    """Exact quantiles of ``v`` per ``keys``, linearly interpolated at p * (n - 1).

    Unlike a percentile aggregate, no task holds all distinct values of a
    group: each distinct value is counted once (combined map-side), the
    distinct values are range partitioned, and each one learns the ranks it
    covers from the running count within its range plus the range offsets.
    The two values around each target rank are then picked and interpolated.
    Returns (keys..., p, value); a group without values gives no rows.
    """
    spark = long.sparkSession
    keys = list(keys)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = long.where(F.col("v").isNotNull()).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = cut_lineage(
        counts.repartitionByRange(partitions, *keys, "v").withColumn("pid", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "before",
        F.coalesce(
            F.sum("cnt").over(Window.partitionBy(*keys, "pid").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    totals = ranged.groupBy(*keys, "pid").agg(F.sum("cnt").alias("total"))
    offsets = totals.withColumn(
        "offset",
        F.coalesce(
            F.sum("total").over(Window.partitionBy(*keys).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).withColumn("n", F.sum("total").over(Window.partitionBy(*keys)))
    # One row per (group, range): its size is the number of groups times ranges.
    ranked = local.join(F.broadcast(offsets.select(*keys, "pid", "offset", "n")), [*keys, "pid"]).withColumn(
        "start", F.col("offset") + F.col("before")
    )
    targets = F.array(*[F.lit(float(p)) for p in probs])
    h = F.col("p") * (F.col("n") - 1)
    lo, hi = F.floor(h), F.ceil(h)
    def covers(k):
        return (k >= F.col("start")) & (k < F.col("start") + F.col("cnt"))

    picks = (
        ranked.select(*keys, "v", "start", "cnt", "n", F.explode(targets).alias("p"))
        .where(covers(lo) | covers(hi))
        .select(*keys, "p", "n", F.when(covers(lo), F.col("v")).alias("lo_v"), F.when(covers(hi), F.col("v")).alias("hi_v"))
    )
    agg = picks.groupBy(*keys, "p", "n").agg(F.max("lo_v").alias("lo_v"), F.max("hi_v").alias("hi_v"))
    frac = h - F.floor(h)
    return agg.select(*keys, "p", (F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * frac).alias("value"))


def quantile_scalars(df: DataFrame, cols: Sequence[str], p: float) -> dict[str, float | None]:
    """The exact p-quantile of each column, as driver-side scalars (one per column)."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    long = df.select(F.explode(entries).alias("_e")).select("_e.*")
    found = {r["column_name"]: r["value"] for r in exact_quantiles(long, ["column_name"], [p]).collect()}
    return {c: found.get(c) for c in cols}
