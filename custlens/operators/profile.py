"""Table profiling: schema and fill, nulls, distinct values, frequencies, summaries.

Each profile computes all columns in one aggregation pass and then unpivots
the single wide result row into one row per column, so the table is scanned
once whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_TYPES = ("int", "bigint", "double", "float", "smallint", "tinyint")

# Default probabilities of the quantile table.
DEFAULT_PROBS = (0.1, 0.25, 0.5, 0.75, 0.8, 0.9, 0.95, 0.97, 0.99)


def _types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _rows_from_wide(wide: DataFrame, structs: list) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def table_profile(df: DataFrame, categorical_numeric: Sequence[str] = ()) -> DataFrame:
    """One row per column: position, type, analysis role, row and non-null counts.

    Numeric columns are 'numeric' unless listed in ``categorical_numeric``;
    all other columns are 'categorical'.
    """
    cols = _types(df)
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.col(c)).alias(f"_c{i}") for i, (c, _) in enumerate(cols)],
    )
    structs = []
    for i, (c, t) in enumerate(cols):
        role = "numeric" if t in NUMERIC_TYPES and c not in categorical_numeric else "categorical"
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(t).alias("data_type"),
                F.lit(role).alias("role"),
                F.col("_n").alias("n_rows"),
                F.col(f"_c{i}").alias("n_non_null"),
            )
        )
    return _rows_from_wide(wide, structs)


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage of rows per column (only true nulls count)."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_z{i}").alias("n_null"),
            (F.try_divide(F.lit(100.0) * F.col(f"_z{i}"), F.col("_n"))).alias("null_pct"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows_from_wide(wide, structs)


def null_profile_by(df: DataFrame, by: str) -> DataFrame:
    """Nulls per column within each group of ``by``, as a share of all rows.

    The grouped counts are a partial/final aggregation; the table total is
    the sum of the group sizes, taken over that small grouped result.
    """
    cols = df.columns
    grouped = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("_g"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)],
    )
    wide = grouped.withColumn("_n", F.sum("_g").over(Window.partitionBy()))
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_z{i}").alias("n_null"),
            (F.try_divide(F.lit(100.0) * F.col(f"_z{i}"), F.col("_n"))).alias("pct_of_all"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.col(by), F.inline(F.array(*structs)))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column, and the same counting null once.

    Columns are unpivoted to (column, value) pairs and de-duplicated with one
    partial/final aggregation, instead of one distinct aggregate per column.
    Numbers compare by value (0.0 and -0.0 are one value); text exactly.
    """
    cols = _types(df)

    def as_text(c: str, t: str):
        x = F.col(c)
        if t in ("double", "float"):
            x = F.when(x == 0, F.lit(0.0)).otherwise(x)
        return x.cast("string")

    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), as_text(c, t).alias("v")) for i, (c, t) in enumerate(cols)])
        ).alias("_kv")
    ).select("_kv.*")
    per_column = (
        pairs.groupBy("i", "v")
        .agg(F.lit(1).alias("_one"))
        .groupBy("i")
        .agg(
            F.count("v").alias("n_distinct"),
            F.count(F.lit(1)).alias("n_distinct_with_null"),
        )
    )
    names = F.array(*[F.lit(c) for c, _ in cols])
    return per_column.select(
        F.element_at(names, F.col("i") + 1).alias("column_name"), "n_distinct", "n_distinct_with_null"
    )


def long_values(df: DataFrame, cols: Sequence[str], value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to text) into (column_name, value) rows."""
    return df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value)) for c in cols]
            )
        ).alias("_kv")
    ).select("_kv.*")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency and share of every non-null value of each column.

    Counting is a partial/final aggregation on (column, value); the shares
    need the per-column total, which is a window over that small result.
    """
    counted = (
        long_values(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counted.withColumn("share", F.col("n") / total)


def joint_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct tuple of ``cols`` with no null part."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sorted distinct non-null values of each column (code-point order).

    Values are de-duplicated by a shuffle on (column, value) before the list
    is built, so each list holds one entry per distinct value. A column
    without any value has an empty list.
    """
    distinct = long_values(df, cols).distinct()
    return distinct.groupBy("column_name").agg(
        F.count("value").alias("n_values"), F.sort_array(F.collect_list("value")).alias("values")
    )


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns.

    Quartiles are exact and linearly interpolated at p * (count - 1). The
    columns are unpivoted to (column, value) rows: moments come from one
    grouped aggregation and quartiles from ranking distinct values over
    range partitions, so no task holds a whole column.
    """
    from custlens.operators.stats import exact_quantiles

    cols = list(cols or [c for c, t in _types(df) if t in NUMERIC_TYPES])
    entries = F.array(
        *[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)]
    )
    long = df.select(F.explode(entries).alias("_e")).select("_e.*")
    moments = long.groupBy("i").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = (
        exact_quantiles(long, ["i"], [0.25, 0.5, 0.75])
        .groupBy("i")
        .agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in
               ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    )
    names = F.array(*[F.lit(c) for c in cols])
    return moments.join(quartiles, "i", "left").select(
        F.element_at(names, F.col("i") + 1).alias("column_name"),
        "count", "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = DEFAULT_PROBS) -> DataFrame:
    """Exact quantiles, linearly interpolated at p * (n - 1) of the sorted non-null values.

    Computed by ranking distinct values over range partitions, so no task
    holds all values of a column; a column without values gives null.
    """
    from custlens.operators.stats import exact_quantiles

    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    long = df.select(F.explode(entries).alias("_e")).select("_e.*")
    found = exact_quantiles(long, ["column_name"], probs)
    grid = df.sparkSession.createDataFrame(
        [(c, float(p)) for c in cols for p in probs], "column_name string, p double"
    )
    return grid.join(found, ["column_name", "p"], "left").select("column_name", "p", "value")


def approx_quantile_table(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float] = DEFAULT_PROBS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles with rank error at most n / ``accuracy``.

    Each value is an actual value of the column. The sketches are merged
    map-side, so memory stays bounded however large the table.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.percentile_approx(x, arr, accuracy).alias(f"_q{i}")]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(p)).alias("p"),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_q{i}")[j].alias("value"),
        )
        for i, c in enumerate(cols)
        for j, p in enumerate(probs)
    ]
    return _rows_from_wide(wide, structs)


def check_sum_identity(df: DataFrame, parts: Sequence[str], total: str) -> DataFrame:
    """Rows where the parts add up exactly to the total, and rows where they do not.

    A null anywhere counts as a mismatch.
    """
    s = None
    for p in parts:
        s = F.col(p) if s is None else s + F.col(p)
    holds = F.coalesce(s == F.col(total), F.lit(False))
    return df.groupBy(holds.alias("holds")).agg(F.count(F.lit(1)).alias("n"))


def context_counts(df: DataFrame, cases: dict[str, tuple[F.Column, Sequence[str]]]) -> DataFrame:
    """For each case, how often each combination of values of one or two columns occurs on its rows.

    ``cases`` maps a name to (condition, columns). A null counts as a value,
    and a null condition as false. All cases are counted in one scan: a row
    gives one entry for each case that it belongs to, combined map-side.
    Returns ``case_name``, ``value_1``, ``value_2`` (null for one column), ``n``
    and its ``share`` of the case's rows.
    """
    entries = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("case_name"),
                F.col(columns[0]).cast("string").alias("value_1"),
                (F.col(columns[1]) if len(columns) > 1 else F.lit(None)).cast("string").alias("value_2"),
            ),
        )
        for name, (condition, columns) in cases.items()
    ]
    counted = df.select(F.explode(F.array_compact(F.array(*entries))).alias("_e")).groupBy("_e").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("_e.*", "n").withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("case_name")))
