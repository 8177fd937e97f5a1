"""Distribution tables of the rule-cleaned panel, ready for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.columns import Z_95, age_band
from custlens.operators import distributions as dist
from custlens.plans.churn import _AGE_BAND_SQL
from custlens.plans.panel_cleaning import CLEAN_PANEL_RULES_CTE, rule_cleaned_panel

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
BOX_COLUMNS = ("arpu", "total_rech_amt", "total_rech_data", "vol_4g", "vol_5g")
SCATTER_BINS = 20
PAIR_COLUMNS = ("arpu", "total_rech_amt", "total_rech_data", "vol_4g", "satisfaction_score")
PAIR_BINS = 10


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(rule_cleaned_panel(spark, data_dir), "arpu", HISTOGRAM_BINS)


def density_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.density_curve(rule_cleaned_panel(spark, data_dir), "arpu", DENSITY_POINTS)


def box_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.box_summary(rule_cleaned_panel(spark, data_dir), BOX_COLUMNS, "churn_value")


def stacked_counts(panel: DataFrame) -> DataFrame:
    """Rows per age band (null band included) and churn flag."""
    return panel.groupBy(age_band("age").alias("age_band"), "churn_value").agg(F.count(F.lit(1)).alias("n"))


def stacked_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacked_counts(rule_cleaned_panel(spark, data_dir))


def scatter_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.scatter_grid(rule_cleaned_panel(spark, data_dir), "arpu", "total_rech_amt", "churn_value", SCATTER_BINS)


def pair_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.pair_grid(rule_cleaned_panel(spark, data_dir), PAIR_COLUMNS, PAIR_BINS)


def mean_with_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.mean_with_interval(rule_cleaned_panel(spark, data_dir), "arpu", ["payment_method", "churn_value"])


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _bin_sql(x: str, lo: str, hi: str, bins: int) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1 ELSE "
        f"least(CAST(floor(({x} - {lo}) / (({hi} - {lo}) / {float(bins)})) AS INTEGER) + 1, {bins}) END"
    )


HISTOGRAM_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
s AS (SELECT min(arpu) AS lo, max(arpu) AS hi, count(arpu) AS n FROM clean),
c AS (SELECT {_bin_sql('arpu', 'lo', 'hi', HISTOGRAM_BINS)} AS bin, count(*) AS n
      FROM clean, s WHERE arpu IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {HISTOGRAM_BINS + 1}))
SELECT g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / {float(HISTOGRAM_BINS)}) AS lower,
  s.lo + g.bin * ((s.hi - s.lo) / {float(HISTOGRAM_BINS)}) AS upper,
  coalesce(c.n, 0) AS n,
  coalesce(c.n, 0) / (s.n * ((s.hi - s.lo) / {float(HISTOGRAM_BINS)})) AS density
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""

DENSITY_CURVE_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
s AS (SELECT count(arpu) AS n, stddev_samp(arpu) AS sd, min(arpu) AS lo, max(arpu) AS hi FROM clean),
p AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(range AS INTEGER) AS point,
        (lo - 3 * h) + range * ((hi - lo + 6 * h) / {float(DENSITY_POINTS - 1)}) AS x
      FROM range(0, {DENSITY_POINTS}), p)
SELECT g.point, g.x, sum(exp(-pow(g.x - c.arpu, 2) / (2 * p.h * p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM g, p, clean c WHERE c.arpu IS NOT NULL
GROUP BY g.point, g.x, p.n, p.h
"""

BOX_SUMMARY_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE},\nlong AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, 'all' AS \"group\", CAST({c} AS DOUBLE) AS v FROM clean WHERE {c} IS NOT NULL "
        f"UNION ALL SELECT '{c}', CAST(churn_value AS VARCHAR), CAST({c} AS DOUBLE) FROM clean "
        f"WHERE {c} IS NOT NULL AND churn_value IS NOT NULL"
        for c in BOX_COLUMNS
    )
    + """
),
q AS (
  SELECT column_name, "group", count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY 1, 2
)
SELECT q.column_name, q."group", q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(CASE WHEN v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v END) AS lower_whisker,
  max(CASE WHEN v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v END) AS upper_whisker,
  count(CASE WHEN v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS n_outliers
FROM q JOIN long l ON l.column_name = q.column_name AND l."group" = q."group"
GROUP BY q.column_name, q."group", q.n, q.q1, q.median, q.q3
"""
)

STACKED_COUNTS_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE}
SELECT {_AGE_BAND_SQL} AS age_band, churn_value, count(*) AS n FROM clean GROUP BY 1, 2
"""

SCATTER_GRID_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
r AS (SELECT * FROM clean WHERE arpu IS NOT NULL AND total_rech_amt IS NOT NULL),
s AS (SELECT min(arpu) AS xlo, max(arpu) AS xhi, min(total_rech_amt) AS ylo, max(total_rech_amt) AS yhi FROM r)
SELECT {_bin_sql('arpu', 'xlo', 'xhi', SCATTER_BINS)} AS x_bin,
  {_bin_sql('total_rech_amt', 'ylo', 'yhi', SCATTER_BINS)} AS y_bin, churn_value, count(*) AS n
FROM r, s GROUP BY 1, 2, 3
"""


def _pair_grid_sql() -> str:
    cols = PAIR_COLUMNS
    ranges = ", ".join(
        f"min(CAST({c} AS DOUBLE)) AS lo{i}, max(CAST({c} AS DOUBLE)) AS hi{i}" for i, c in enumerate(cols)
    )
    bins = ", ".join(
        _bin_sql(f"CAST({c} AS DOUBLE)", f"lo{i}", f"hi{i}", PAIR_BINS) + f" AS b{i}" for i, c in enumerate(cols)
    )
    parts = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            parts.append(
                f"SELECT '{a}' AS col_a, '{cols[j]}' AS col_b, b{i} AS a_bin, b{j} AS b_bin FROM binned "
                f"WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL"
            )
    return (
        f"WITH {CLEAN_PANEL_RULES_CTE},\ns AS (SELECT {ranges} FROM clean),\n"
        f"binned AS (SELECT {bins} FROM clean, s),\nlong AS (\n" + "\nUNION ALL ".join(parts) + "\n)\n"
        "SELECT col_a, col_b, a_bin, b_bin, count(*) AS n FROM long GROUP BY 1, 2, 3, 4"
    )


PAIR_GRID_SQL = _pair_grid_sql()

MEAN_WITH_INTERVAL_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
g AS (
  SELECT payment_method, churn_value, count(*) AS n, avg(arpu) AS mean, stddev_samp(arpu) AS sd
  FROM clean WHERE payment_method IS NOT NULL AND churn_value IS NOT NULL AND arpu IS NOT NULL GROUP BY 1, 2
)
SELECT payment_method, churn_value, n, mean, sd, mean - {Z_95} * sd / sqrt(n) AS ci_low,
  mean + {Z_95} * sd / sqrt(n) AS ci_high
FROM g
"""
