"""Profiling reports over the subscriber panel.

Reports on the raw extract count every row, repeats included; reports on the
rule-cleaned panel see one row per customer and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import profile
from custlens.plans.panel_cleaning import (
    APPLICABLE_FLAG,
    CLEAN_PANEL_RULES_CTE,
    NULL_SENTINELS,
    raw_panel,
    rule_cleaned_panel,
)
from custlens.sources.panel import PANEL_COLUMNS

# Numeric columns that are codes or flags and so analysed as categories.
CATEGORICAL_NUMERIC = (
    "month", "month_of_joining", "latitude", "longitude", "night_pck_user", "fb_user", "churn_value",
)

# Categorical columns whose value frequencies are reported.
VALUE_COUNT_COLUMNS = (
    "gender", "married", "dependents", "offer", "internet_type", "unlimited_data",
    "payment_method", "churn_category", "churn_reason", "customer_status",
)
# Categorical columns whose distinct labels are listed.
DISTINCT_VALUE_COLUMNS = (*VALUE_COUNT_COLUMNS, "phone_service", "internet_service")

# Service combination reported together.
SERVICE_COMBINATION = ("internet_service", "internet_type", "unlimited_data")

# Revenue and usage columns whose quantiles expose outliers and sentinels.
QUANTILE_COLUMNS = ("arpu", "vol_4g", "vol_5g", "arpu_4g", "arpu_5g", "aug_vbc_5g", "roam_ic")

# Null-share bands used to choose the columns for regression imputation.
LOW_NULL_PCT = 1.0
HIGH_NULL_PCT = 20.0
ARPU_COLUMNS = ("arpu_4g", "arpu_5g")


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(raw_panel(spark, data_dir), CATEGORICAL_NUMERIC)


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(raw_panel(spark, data_dir))


def null_profile_by_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile_by(raw_panel(spark, data_dir), "churn_value")


def distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(raw_panel(spark, data_dir))


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(raw_panel(spark, data_dir), VALUE_COUNT_COLUMNS)


def joint_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.joint_value_counts(raw_panel(spark, data_dir), SERVICE_COMBINATION)


def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(raw_panel(spark, data_dir), DISTINCT_VALUE_COLUMNS)


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(rule_cleaned_panel(spark, data_dir))


def quantile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quantile_table(raw_panel(spark, data_dir), QUANTILE_COLUMNS)


def approx_quantile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantile_table(raw_panel(spark, data_dir), QUANTILE_COLUMNS)


def sum_identity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.check_sum_identity(raw_panel(spark, data_dir), ["arpu_4g", "arpu_5g"], "arpu")


def missingness_bands(clean: DataFrame) -> DataFrame:
    """Null share and band of every column; marks the columns to impute by regression.

    Bands: 'none' at 0%, 'low' up to 1%, 'impute' above 1% and below 20%,
    'high' at 20% or more. Double columns in the 'impute' band other than
    the two data ARPUs are imputed.
    """
    types = {f.name: f.dataType.simpleString() for f in clean.schema.fields}
    pct = F.col("null_pct")
    band = (
        F.when(pct == 0, F.lit("none"))
        .when(pct <= LOW_NULL_PCT, F.lit("low"))
        .when(pct < HIGH_NULL_PCT, F.lit("impute"))
        .otherwise(F.lit("high"))
    )
    doubles = [c for c, t in types.items() if t == "double" and c not in ARPU_COLUMNS]
    return (
        profile.null_profile(clean)
        .withColumn("band", band)
        .withColumn("to_impute", (F.col("band") == "impute") & F.col("column_name").isin(*doubles))
    )


def missingness_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missingness_bands(rule_cleaned_panel(spark, data_dir))


# Columns whose values may explain why another one is missing, by that column.
MISSING_BESIDE = {
    "county": ("state",),
    "timezone": ("state", "county"),
    "area_codes": ("state", "county"),
    "total_rech_data": ("internet_service", "unlimited_data"),
    "internet_type": ("internet_service",),
    "churn_category": ("churn_value",),
    "churn_reason": ("churn_value",),
}
DATA_OUTLIERS = NULL_SENTINELS["aug_vbc_5g"]


def missing_value_context(raw: DataFrame) -> DataFrame:
    """What related columns hold where a panel value is missing or far out.

    Every raw row counts, repeats included. Besides the columns of
    ``MISSING_BESIDE``: both data ARPUs missing, and each of them at an outlier
    value, by data recharge; no phone service, by recharge amount.
    """
    cases = {c: (F.col(c).isNull(), beside) for c, beside in MISSING_BESIDE.items()}
    cases["arpu_4g_5g"] = F.col("arpu_4g").isNull() & F.col("arpu_5g").isNull(), ["total_rech_data"]
    for c in ARPU_COLUMNS:
        cases[f"{c}_outlier"] = F.col(c).isin(*DATA_OUTLIERS), ["total_rech_data"]
    cases["no_phone"] = F.col("phone_service") == "No", ["total_rech_amt"]
    return profile.context_counts(raw, cases)


def missing_value_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_value_context(raw_panel(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RAW = [n for n, _ in PANEL_COLUMNS]
_TYPE_NAMES = {"string": "string", "int": "int", "double": "double"}
_CLEAN_TYPES = {
    **dict(PANEL_COLUMNS),
    "total_rech_amt": "double",
    "total_rech_data": "double",
    APPLICABLE_FLAG: "boolean",
}
_CLEAN = [*_RAW, APPLICABLE_FLAG]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


TABLE_PROFILE_SQL = "SELECT * FROM (\n" + _union(
    [
        f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
        f"'{'numeric' if t in ('int', 'double') and c not in CATEGORICAL_NUMERIC else 'categorical'}' AS role, "
        f"count(*) AS n_rows, count({c}) AS n_non_null FROM subscriber_months"
        for i, (c, t) in enumerate(PANEL_COLUMNS)
    ]
) + "\n)"

NULL_PROFILE_SQL = "SELECT * FROM (\n" + _union(
    [
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, "
        f"100.0 * (count(*) - count({c})) / count(*) AS null_pct FROM subscriber_months"
        for c in _RAW
    ]
) + "\n)"

NULL_PROFILE_BY_CHURN_SQL = (
    "WITH t AS (SELECT count(*) AS n FROM subscriber_months)\nSELECT * FROM (\n"
    + _union(
        [
            f"SELECT churn_value, '{c}' AS column_name, count(*) - count({c}) AS n_null, "
            f"100.0 * (count(*) - count({c})) / any_value(t.n) AS pct_of_all FROM subscriber_months, t GROUP BY churn_value"
            for c in _RAW
        ]
    )
    + "\n)"
)

DISTINCT_COUNTS_SQL = "SELECT * FROM (\n" + _union(
    [
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, "
        f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct_with_null "
        f"FROM subscriber_months"
        for c in _RAW
    ]
) + "\n)"

VALUE_COUNTS_SQL = (
    "WITH long AS (\n"
    + _union([f"SELECT '{c}' AS column_name, {c} AS value FROM subscriber_months" for c in VALUE_COUNT_COLUMNS])
    + "\n), counted AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)\n"
    "SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM counted"
)

JOINT_VALUE_COUNTS_SQL = """
SELECT internet_service, internet_type, unlimited_data, count(*) AS n
FROM subscriber_months
WHERE internet_service IS NOT NULL AND internet_type IS NOT NULL AND unlimited_data IS NOT NULL
GROUP BY 1, 2, 3
"""

DISTINCT_VALUES_SQL = (
    "WITH long AS (\n"
    + _union(
        [f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM subscriber_months" for c in DISTINCT_VALUE_COLUMNS]
    )
    + "\n)\nSELECT column_name, count(*) AS n_values, list_sort(list(value)) AS \"values\" "
    "FROM long WHERE value IS NOT NULL GROUP BY column_name"
)

DESCRIBE_COLUMNS_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE}\nSELECT * FROM (\n"
    + _union(
        [
            f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
            f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
            f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM clean"
            for c in _CLEAN
            if _CLEAN_TYPES[c] in ("int", "double")
        ]
    )
    + "\n)"
)

_PROBS = profile.DEFAULT_PROBS

QUANTILE_TABLE_SQL = "SELECT * FROM (\n" + _union(
    [
        f"SELECT '{c}' AS column_name, CAST({p} AS DOUBLE) AS p, quantile_cont({c}, {p}) AS value FROM subscriber_months"
        for c in QUANTILE_COLUMNS
        for p in _PROBS
    ]
) + "\n)"

SUM_IDENTITY_CHECK_SQL = """
SELECT coalesce(arpu_4g + arpu_5g = arpu, false) AS holds, count(*) AS n
FROM subscriber_months GROUP BY 1
"""

MISSINGNESS_BANDS_SQL = (
    f"WITH {CLEAN_PANEL_RULES_CTE},\nprof AS (\n"
    + _union(
        [
            f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, "
            f"100.0 * (count(*) - count({c})) / count(*) AS null_pct, "
            f"{'true' if _CLEAN_TYPES[c] == 'double' and c not in ARPU_COLUMNS else 'false'} AS is_candidate FROM clean"
            for c in _CLEAN
        ]
    )
    + f"""
)
SELECT column_name, n_null, null_pct,
  CASE WHEN null_pct = 0 THEN 'none' WHEN null_pct <= {LOW_NULL_PCT} THEN 'low'
       WHEN null_pct < {HIGH_NULL_PCT} THEN 'impute' ELSE 'high' END AS band,
  (null_pct > {LOW_NULL_PCT} AND null_pct < {HIGH_NULL_PCT} AND is_candidate) AS to_impute
FROM prof
"""
)

MISSING_VALUE_CONTEXT_SQL = (
    "WITH e AS (\n"
    + _union(
        [
            f"SELECT '{c}' AS case_name, CAST({b[0]} AS VARCHAR) AS value_1, {b[1] if len(b) > 1 else 'CAST(NULL AS VARCHAR)'} AS value_2 "
            f"FROM subscriber_months WHERE {c} IS NULL"
            for c, b in MISSING_BESIDE.items()
        ]
        + [
            f"SELECT '{name}', {value}, NULL FROM subscriber_months WHERE {condition}"
            for name, value, condition in (
                ("arpu_4g_5g", "total_rech_data", "arpu_4g IS NULL AND arpu_5g IS NULL"),
                ("arpu_4g_outlier", "total_rech_data", "arpu_4g IN (254687, 87978)"),
                ("arpu_5g_outlier", "total_rech_data", "arpu_5g IN (254687, 87978)"),
                ("no_phone", "total_rech_amt", "phone_service = 'No'"),
            )
        ]
    )
    + """
)
SELECT case_name, value_1, value_2, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY case_name) AS share
FROM e GROUP BY 1, 2, 3
"""
)
