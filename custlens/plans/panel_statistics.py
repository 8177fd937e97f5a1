"""Hypothesis tests and dependence screens over the subscriber panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.context import saved_rows
from custlens.operators import stats
from custlens.operators.tied_ranks import chatterjee_ties
from custlens.plans.lifetime_value import VALUE_CHAIN_CTE, prepare_value_inputs
from custlens.plans.panel_cleaning import CLEAN_PANEL_RULES_CTE, rule_cleaned_panel
from custlens.sources.panel import SERVICES

# Key numeric panel columns, in the order used by the screens.
KEY_NUMERIC_COLUMNS = (
    "age", "number_of_dependents", "arpu", "roam_ic", "roam_og", "total_rech_amt", "total_rech_data",
    "vol_4g", "vol_5g", "arpu_5g", "arpu_4g", "aug_vbc_5g", "number_of_referrals",
    "streaming_data_consumption", "satisfaction_score",
)

# Categorical panel columns tested for association with churn.
CHI_SQUARE_VARIABLES = (
    "gender", "married", "dependents", "night_pck_user", "fb_user", "referred_a_friend", "phone_service",
    "multiple_lines", "internet_service", "internet_type", "online_security", "online_backup",
    "device_protection_plan", "premium_tech_support", "streaming_tv", "streaming_movies", "streaming_music",
    "unlimited_data", "churn_category", "offer",
)

CORRELATION_THRESHOLD = 0.5
CHATTERJEE_THRESHOLD = 0.6
PANEL_TIEBREAK = ("customer_id", "month")


def service_groups() -> dict[str, tuple[F.Column, F.Column]]:
    """Group 1 has the service ('Yes'); group 0 does not ('No' or 'None')."""
    return {s: (F.col(s) == "Yes", F.col(s).isin("No", "None")) for s in SERVICES}


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(rule_cleaned_panel(spark, data_dir), KEY_NUMERIC_COLUMNS)


def correlated_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlated_pairs(correlation_matrix_job(spark, data_dir), CORRELATION_THRESHOLD)


def chatterjee_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.chatterjee_screen(
        rule_cleaned_panel(spark, data_dir), KEY_NUMERIC_COLUMNS, PANEL_TIEBREAK, CHATTERJEE_THRESHOLD
    )


def chatterjee_screen_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chatterjee_ties(rule_cleaned_panel(spark, data_dir), KEY_NUMERIC_COLUMNS, PANEL_TIEBREAK, CHATTERJEE_THRESHOLD)


def welch_t_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare_value_inputs(saved_rows(rule_cleaned_panel(spark, data_dir), "rule_cleaned_panel"))
    return stats.welch_t_tests(prepared, service_groups(), "arpu")


def chi_square_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.chi_square_tests(rule_cleaned_panel(spark, data_dir), CHI_SQUARE_VARIABLES, "churn_value")


def anova_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.anova_one_way(rule_cleaned_panel(spark, data_dir), KEY_NUMERIC_COLUMNS, "churn_value")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PAIRS = [(a, b) for i, a in enumerate(KEY_NUMERIC_COLUMNS) for b in KEY_NUMERIC_COLUMNS[i + 1:]]

CORRELATION_MATRIX_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE}\nSELECT * FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, "
        f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM clean"
        for a, b in _PAIRS
    )
    + "\n)"
)

CORRELATED_PAIRS_SQL = f"""
SELECT col_a, col_b, n, r, abs(r) AS abs_r FROM ({CORRELATION_MATRIX_SQL})
WHERE r IS NOT NULL AND abs(r) >= {CORRELATION_THRESHOLD}
"""

_RANK_COLUMNS = ",\n  ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 END AS r_{c}"
    for c in KEY_NUMERIC_COLUMNS
)

CHATTERJEE_SCREEN_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE},\nranked AS (SELECT *,\n  {_RANK_COLUMNS}\nFROM clean),\n"
    "total AS (SELECT count(*) AS n FROM clean),\nxi AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, coalesce(sum(abs(r - prev_r)), 0) AS s FROM ("
        f"SELECT r_{b} AS r, lag(r_{b}) OVER (ORDER BY {a} ASC NULLS LAST, customer_id, month) AS prev_r FROM ranked)"
        for a, b in _PAIRS
    )
    + f"\n)\nSELECT x, y, 1 - 3 * s / (n * n - 1) AS xi, 1 - 3 * s / (n * n - 1) > {CHATTERJEE_THRESHOLD} AS strong "
    "FROM xi, total"
)

CHATTERJEE_SCREEN_TIES_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE},\nxi AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, count(*) AS n, sum(abs(r - before)) AS s, sum(l * (n - l)) AS spread FROM ("
        f"SELECT n, r, l, lag(r) OVER (ORDER BY a, customer_id, month) AS before FROM ("
        f"SELECT customer_id, month, {a} AS a, CAST(count(*) OVER () AS DOUBLE) AS n, "
        f"CAST(count(*) OVER (ORDER BY {b}) AS DOUBLE) AS r, CAST(count(*) OVER (ORDER BY {b} DESC) AS DOUBLE) AS l "
        f"FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL))"
        for a, b in _PAIRS
    )
    + "\n), v AS (SELECT x, y, n, CASE WHEN spread > 0 THEN 1 - n * coalesce(s, 0) / (2 * spread) END AS xi FROM xi)\n"
    f"SELECT x, y, n, xi, xi > {CHATTERJEE_THRESHOLD} AS strong FROM v"
)

# Welch statistics without the p-value, over the prepared value inputs.
WELCH_STATISTICS_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE},{VALUE_CHAIN_CTE},\ng AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{s}' AS service, count(CASE WHEN {s} = 'Yes' THEN arpu END) AS n1, "
        f"count(CASE WHEN {s} IN ('No', 'None') THEN arpu END) AS n0, "
        f"avg(CASE WHEN {s} = 'Yes' THEN arpu END) AS mean1, avg(CASE WHEN {s} IN ('No', 'None') THEN arpu END) AS mean0, "
        f"var_samp(CASE WHEN {s} = 'Yes' THEN arpu END) AS v1, var_samp(CASE WHEN {s} IN ('No', 'None') THEN arpu END) AS v0 "
        "FROM prep"
        for s in SERVICES
    )
    + """
)
SELECT service, n1, n0, mean1, mean0,
  CASE WHEN mean1 > mean0 THEN 'Yes' WHEN mean1 < mean0 THEN 'No' WHEN mean1 = mean0 THEN 'equal' END AS higher,
  CASE WHEN n1 >= 2 AND n0 >= 2 AND v1 / n1 + v0 / n0 > 0 THEN (mean1 - mean0) / sqrt(v1 / n1 + v0 / n0) END AS t,
  CASE WHEN n1 >= 2 AND n0 >= 2 AND v1 / n1 + v0 / n0 > 0
    THEN pow(v1 / n1 + v0 / n0, 2) / (pow(v1 / n1, 2) / (n1 - 1) + pow(v0 / n0, 2) / (n0 - 1)) END AS df
FROM g
"""
)

# Chi-square statistics without the p-value.
CHI_SQUARE_STATISTICS_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE},\nlong AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{v}' AS variable, CAST({v} AS VARCHAR) AS level, churn_value AS t FROM clean" for v in CHI_SQUARE_VARIABLES
    )
    + """
),
o AS (SELECT variable, level, t, count(*) AS o FROM long WHERE level IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2, 3),
rt AS (SELECT variable, level, sum(o) AS rt FROM o GROUP BY 1, 2),
ct AS (SELECT variable, t, sum(o) AS ct FROM o GROUP BY 1, 2),
sh AS (SELECT variable, sum(o) AS n, count(DISTINCT level) AS k, count(DISTINCT t) AS c FROM o GROUP BY 1),
cells AS (
  SELECT rt.variable, rt.level, ct.t, rt.rt, ct.ct, sh.n, sh.k, sh.c, coalesce(o.o, 0) AS o
  FROM rt JOIN ct USING (variable) JOIN sh USING (variable)
  LEFT JOIN o ON o.variable = rt.variable AND o.level = rt.level AND o.t = ct.t
)
SELECT variable, n, k AS n_levels,
  CASE WHEN (k - 1) * (c - 1) > 0 THEN sum(pow(CASE WHEN (k - 1) * (c - 1) = 1
      THEN greatest(abs(o - rt * ct / n) - 0.5, 0) ELSE abs(o - rt * ct / n) END, 2) / (rt * ct / n)) END AS chi2,
  CAST((k - 1) * (c - 1) AS BIGINT) AS dof
FROM cells GROUP BY variable, n, k, c
"""
)

# ANOVA statistics without the p-value.
ANOVA_STATISTICS_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE},\ng AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{v}' AS variable, count(CASE WHEN churn_value = 0 THEN {v} END) AS n0, "
        f"count(CASE WHEN churn_value = 1 THEN {v} END) AS n1, "
        f"avg(CASE WHEN churn_value = 0 THEN {v} END) AS mean0, avg(CASE WHEN churn_value = 1 THEN {v} END) AS mean1, "
        f"coalesce(var_samp(CASE WHEN churn_value = 0 THEN {v} END) * (count(CASE WHEN churn_value = 0 THEN {v} END) - 1), 0) "
        f"+ coalesce(var_samp(CASE WHEN churn_value = 1 THEN {v} END) * (count(CASE WHEN churn_value = 1 THEN {v} END) - 1), 0) AS ssw "
        "FROM clean"
        for v in KEY_NUMERIC_COLUMNS
    )
    + """
),
h AS (
  SELECT *, (CASE WHEN n0 > 0 THEN 1 ELSE 0 END) + (CASE WHEN n1 > 0 THEN 1 ELSE 0 END) AS k,
    (n0 * coalesce(mean0, 0) + n1 * coalesce(mean1, 0)) / (n0 + n1) AS grand
  FROM g
),
f AS (
  SELECT *, n0 * pow(coalesce(mean0, 0) - grand, 2) + n1 * pow(coalesce(mean1, 0) - grand, 2) AS ssb,
    k - 1 AS d1, n0 + n1 - k AS d2
  FROM h
)
SELECT variable, n0, n1, mean0, mean1,
  CASE WHEN k >= 2 AND d2 >= 1 AND ssw > 0 THEN (ssb / d1) / (ssw / d2) END AS f_stat,
  CAST(CASE WHEN k >= 2 AND d2 >= 1 AND ssw > 0 THEN d1 END AS BIGINT) AS df1,
  CAST(CASE WHEN k >= 2 AND d2 >= 1 AND ssw > 0 THEN d2 END AS BIGINT) AS df2
FROM f
"""
)
