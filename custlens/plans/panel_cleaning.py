"""Cleaning the subscriber panel, from the raw extract to analysis-ready rows.

``clean_panel_rules`` applies the rule-based repairs, all as one projection
(no shuffle beyond the de-duplication of repeated rows):

1. null gender, married, dependents become 'Not Specified';
2. null county and area_codes become 'Unknown', timezone 'America/Chicago',
   offer 'No Offer';
3. sentinels become null: age 9999 or 1, number_of_dependents 699,
   aug_vbc_5g 254687 or 87978;
4. null churn_category and churn_reason become 'Not Applicable' when the row
   did not churn and 'Unknown' when it did;
5. ``data_arpu_applicable`` is false when arpu_4g, arpu_5g and the raw
   total_rech_data are all null (the data ARPUs do not apply, as opposed to
   being missing);
6. total_rech_amt: 'e01' becomes 10, 0.1 and 98769 become 0, and it is 0
   without phone service;
7. the twelve outgoing-call columns are 0 without phone service;
8. roam_ic 46254 and 8787978 become 0;
9. total_rech_data: 'e01' becomes 10, 7987 and 89890 become 0, and it is 0
   without internet service;
10. vol_4g and vol_5g are 0 without internet service.

``clean_panel_full`` then imputes the usage columns and the data ARPUs with
chained equations and applies the final zero fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.context import saved_rows, scratch_dir, table_path
from custlens.functions.columns import parse_plain_decimal
from custlens.sources.panel import OUTGOING_COLUMNS, PANEL_COLUMNS, PANEL_KEY, read_panel, read_patches

# Rule values: fills, sentinels and junk tokens, by column.
NOT_SPECIFIED_FILLS = ("gender", "married", "dependents")
CONSTANT_FILLS = {
    "county": "Unknown",
    "area_codes": "Unknown",
    "timezone": "America/Chicago",
    "offer": "No Offer",
}
NULL_SENTINELS = {
    "age": (9999.0, 1.0),
    "number_of_dependents": (699.0,),
    "aug_vbc_5g": (254687.0, 87978.0),
}
ZERO_SENTINELS = {"roam_ic": (46254.0, 8787978.0)}
RECHARGE_JUNK_TOKEN = "e01"
RECHARGE_JUNK_VALUE = 10.0
RECHARGE_AMOUNT_ZEROED = (0.1, 98769.0)
RECHARGE_DATA_ZEROED = (7987.0, 89890.0)

APPLICABLE_FLAG = "data_arpu_applicable"


def _null_if_in(c: str, values) -> F.Column:
    return F.when(~F.col(c).isin(*values) | F.col(c).isNull(), F.col(c))


def _repair_recharge(c: str, zeroed, no_service: F.Column) -> F.Column:
    parsed = F.when(F.col(c) == F.lit(RECHARGE_JUNK_TOKEN), F.lit(RECHARGE_JUNK_VALUE)).otherwise(
        F.col(c).try_cast("double")
    )
    fixed = F.when(parsed.isin(*zeroed), F.lit(0.0)).otherwise(parsed)
    return F.when(no_service, F.lit(0.0)).otherwise(fixed)


def dedupe_panel(raw: DataFrame) -> DataFrame:
    """One row per (customer_id, month); rows sharing the key are copies.

    Whole rows are numbered after they are dealt out by key. Dropping duplicates
    would aggregate each of the many columns on its own, before and after.
    """
    copy = F.row_number().over(Window.partitionBy(*PANEL_KEY).orderBy(*PANEL_KEY))
    return raw.repartition(*PANEL_KEY).withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")


def clean_panel_rules(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """The panel after the rule-based repairs, plus ``data_arpu_applicable``."""
    df = dedupe_panel(raw) if dedupe else raw
    phone_no = F.col("phone_service") == F.lit("No")
    internet_no = F.col("internet_service") == F.lit("No")
    churned = F.col("churn_value") == F.lit(1)
    not_churned = F.col("churn_value") == F.lit(0)

    exprs: dict[str, F.Column] = {}
    for c in NOT_SPECIFIED_FILLS:
        exprs[c] = F.coalesce(F.col(c), F.lit("Not Specified"))
    for c, v in CONSTANT_FILLS.items():
        exprs[c] = F.coalesce(F.col(c), F.lit(v))
    for c, bad in NULL_SENTINELS.items():
        exprs[c] = _null_if_in(c, bad)
    for c in ("churn_category", "churn_reason"):
        exprs[c] = F.coalesce(
            F.col(c),
            F.when(not_churned, F.lit("Not Applicable")).when(churned, F.lit("Unknown")),
        )
    exprs["total_rech_amt"] = _repair_recharge("total_rech_amt", RECHARGE_AMOUNT_ZEROED, phone_no)
    for c in OUTGOING_COLUMNS:
        exprs[c] = F.when(phone_no, F.lit(0.0)).otherwise(F.col(c))
    for c, bad in ZERO_SENTINELS.items():
        exprs[c] = F.when(F.col(c).isin(*bad), F.lit(0.0)).otherwise(F.col(c))
    exprs["total_rech_data"] = _repair_recharge("total_rech_data", RECHARGE_DATA_ZEROED, internet_no)
    for c in ("vol_4g", "vol_5g"):
        exprs[c] = F.when(internet_no, F.lit(0.0)).otherwise(F.col(c))

    # Decided on the raw values, before any repair is written back.
    applicable = ~(
        F.col("arpu_4g").isNull() & F.col("arpu_5g").isNull() & F.col("total_rech_data").isNull()
    )
    cols = [exprs.get(n, F.col(n)).alias(n) for n, _ in PANEL_COLUMNS]
    return df.select(*cols, applicable.alias(APPLICABLE_FLAG))


def rule_cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """``subscriber_months`` from ``data_dir`` after the rule-based repairs."""
    return clean_panel_rules(read_panel(spark, table_path(data_dir, "subscriber_months")))


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel(spark, table_path(data_dir, "subscriber_months"))


# ---------------------------------------------------------------- defect report

# The known sentinel and junk values, by column, as they are written.
PANEL_DEFECTS: list[tuple[str, str]] = [
    ("age", "9999"), ("age", "1"),
    ("number_of_dependents", "699"),
    ("aug_vbc_5g", "254687"), ("aug_vbc_5g", "87978"),
    ("arpu_4g", "254687"), ("arpu_4g", "87978"),
    ("arpu_5g", "254687"), ("arpu_5g", "87978"),
    ("roam_ic", "46254"), ("roam_ic", "8787978"),
    ("total_rech_amt", "e01"), ("total_rech_amt", "0.1"), ("total_rech_amt", "98769"),
    ("total_rech_data", "e01"), ("total_rech_data", "7987"), ("total_rech_data", "89890"),
]


def panel_defect_report(raw: DataFrame) -> DataFrame:
    """Counts of each known defect value, overall and without phone or internet service.

    Exact repeated rows count once. Every count comes out of one aggregation
    pass; numbers compare numerically and text exactly.
    """
    types = dict(PANEL_COLUMNS)
    df = raw.distinct()
    phone_no = F.col("phone_service") == F.lit("No")
    internet_no = F.col("internet_service") == F.lit("No")
    aggs = []
    for i, (c, v) in enumerate(PANEL_DEFECTS):
        hit = F.col(c) == (F.lit(float(v)) if types[c] == "double" else F.lit(v))
        hit = F.coalesce(hit, F.lit(False))
        aggs += [
            F.count_if(hit).alias(f"n{i}"),
            F.count_if(hit & F.coalesce(phone_no, F.lit(False))).alias(f"p{i}"),
            F.count_if(hit & F.coalesce(internet_no, F.lit(False))).alias(f"i{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(v).alias("defect_value"),
                F.col(f"n{i}").alias("n_rows"),
                F.col(f"p{i}").alias("n_phone_no"),
                F.col(f"i{i}").alias("n_internet_no"),
            )
            for i, (c, v) in enumerate(PANEL_DEFECTS)
        ]
    )
    return wide.select(F.inline(rows))


def panel_defect_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_defect_report(raw_panel(spark, data_dir))


# ---------------------------------------------------------------- late corrections

# Panel cells that corrections can change.
CORRECTED_COLUMNS = ("arpu", "total_rech_amt", "total_rech_data", "satisfaction_score")


def corrected_value(c: str) -> F.Column:
    """The number that a correction gives for the cell, null if it gives none."""
    return parse_plain_decimal(c) if dict(PANEL_COLUMNS)[c] == "string" else F.col(c)


def latest_corrections(patches: DataFrame) -> DataFrame:
    """Per (customer_id, month), the latest non-null correction of each cell.

    Amount text that is no plain decimal number corrects nothing. Ties on the
    correction time go to the larger value, so the result does not depend on
    row order.
    """
    return patches.groupBy(*PANEL_KEY).agg(
        *[
            F.max_by(c, F.when(corrected_value(c).isNotNull(), F.struct("patched_at", corrected_value(c), c))).alias(c)
            for c in CORRECTED_COLUMNS
        ]
    )


def apply_corrections(panel: DataFrame, patches: DataFrame) -> DataFrame:
    """Overwrite panel cells with their latest correction; no row is added.

    Corrections for rows the panel does not have are ignored. The panel is
    de-duplicated first, and both sides meet in one join on the (evenly
    spread) row key.
    """
    latest = latest_corrections(patches).select(*PANEL_KEY, *[F.col(c).alias(f"_new_{c}") for c in CORRECTED_COLUMNS])
    joined = dedupe_panel(panel).join(latest, PANEL_KEY, "left")
    return joined.withColumns({c: F.coalesce(F.col(f"_new_{c}"), F.col(c)) for c in CORRECTED_COLUMNS}).drop(
        *[f"_new_{c}" for c in CORRECTED_COLUMNS]
    )


def panel_correction_report(raw: DataFrame, patches: DataFrame) -> DataFrame:
    """What became of the late corrections of each column.

    Of several corrections of a cell the latest is applied and the others are
    overridden; corrections of rows that the panel does not have are
    unmatched. Amounts that are no plain decimal number correct nothing.
    """
    columns = CORRECTED_COLUMNS
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), corrected_value(c).isNotNull().alias("given")) for c in columns]
    )
    per_cell = (
        patches.distinct()
        .select("customer_id", "month", F.inline(entries))
        .where("given")
        .groupBy("customer_id", "month", "column_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = raw.select("customer_id", "month").distinct().withColumn("known", F.lit(True))
    matched = F.col("known").isNotNull()
    report = (
        per_cell.join(known, ["customer_id", "month"], "left")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_corrections"),
            F.count_if(matched).alias("n_applied"),
            F.sum(F.when(matched, F.col("n") - 1).otherwise(0)).alias("n_overridden"),
            F.sum(F.when(matched, 0).otherwise(F.col("n"))).alias("n_unmatched"),
        )
    )
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(report, "column_name", "left").fillna(0)


def panel_correction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    patches = read_patches(spark, table_path(data_dir, "subscriber_patches"))
    return panel_correction_report(read_panel(spark, table_path(data_dir, "subscriber_months")), patches)


def apply_panel_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-cleaned panel after applying the late corrections."""
    patches = read_patches(spark, table_path(data_dir, "subscriber_patches"))
    return clean_panel_rules(apply_corrections(raw_panel(spark, data_dir), patches))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def clean_panel_rules_cte(source: str = "subscriber_months") -> str:
    """SQL common table expressions: ``clean`` is ``source`` after the rule-based repairs."""
    return CLEAN_PANEL_RULES_CTE.replace("FROM subscriber_months)", f"FROM {source})", 1)


# The panel after the rule-based repairs (75 columns).
CLEAN_PANEL_RULES_CTE = """
dedup AS (SELECT DISTINCT * FROM subscriber_months),
clean AS (
  SELECT * REPLACE (
    coalesce(gender, 'Not Specified') AS gender,
    coalesce(married, 'Not Specified') AS married,
    coalesce(dependents, 'Not Specified') AS dependents,
    coalesce(county, 'Unknown') AS county,
    coalesce(area_codes, 'Unknown') AS area_codes,
    coalesce(timezone, 'America/Chicago') AS timezone,
    coalesce(offer, 'No Offer') AS offer,
    CASE WHEN age IN (9999, 1) THEN NULL ELSE age END AS age,
    CASE WHEN number_of_dependents = 699 THEN NULL ELSE number_of_dependents END AS number_of_dependents,
    CASE WHEN aug_vbc_5g IN (254687, 87978) THEN NULL ELSE aug_vbc_5g END AS aug_vbc_5g,
    coalesce(churn_category, CASE WHEN churn_value = 0 THEN 'Not Applicable' WHEN churn_value = 1 THEN 'Unknown' END) AS churn_category,
    coalesce(churn_reason, CASE WHEN churn_value = 0 THEN 'Not Applicable' WHEN churn_value = 1 THEN 'Unknown' END) AS churn_reason,
    CASE WHEN phone_service = 'No' THEN 0.0
         WHEN total_rech_amt = 'e01' THEN 10.0
         WHEN TRY_CAST(total_rech_amt AS DOUBLE) IN (0.1, 98769) THEN 0.0
         ELSE TRY_CAST(total_rech_amt AS DOUBLE) END AS total_rech_amt,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE roam_og END AS roam_og,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE loc_og_t2t END AS loc_og_t2t,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE loc_og_t2m END AS loc_og_t2m,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE loc_og_t2f END AS loc_og_t2f,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE loc_og_t2c END AS loc_og_t2c,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE std_og_t2t END AS std_og_t2t,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE std_og_t2m END AS std_og_t2m,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE std_og_t2f END AS std_og_t2f,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE std_og_t2c END AS std_og_t2c,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE isd_og END AS isd_og,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE spl_og END AS spl_og,
    CASE WHEN phone_service = 'No' THEN 0.0 ELSE og_others END AS og_others,
    CASE WHEN roam_ic IN (46254, 8787978) THEN 0.0 ELSE roam_ic END AS roam_ic,
    CASE WHEN internet_service = 'No' THEN 0.0
         WHEN total_rech_data = 'e01' THEN 10.0
         WHEN TRY_CAST(total_rech_data AS DOUBLE) IN (7987, 89890) THEN 0.0
         ELSE TRY_CAST(total_rech_data AS DOUBLE) END AS total_rech_data,
    CASE WHEN internet_service = 'No' THEN 0.0 ELSE vol_4g END AS vol_4g,
    CASE WHEN internet_service = 'No' THEN 0.0 ELSE vol_5g END AS vol_5g
  ),
  NOT (arpu_4g IS NULL AND arpu_5g IS NULL AND total_rech_data IS NULL) AS data_arpu_applicable
  FROM dedup
)"""

PANEL_DEFECT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscriber_months),
defects(column_name, defect_value) AS (VALUES
  ('age', '9999'), ('age', '1'), ('number_of_dependents', '699'),
  ('aug_vbc_5g', '254687'), ('aug_vbc_5g', '87978'), ('arpu_4g', '254687'), ('arpu_4g', '87978'),
  ('arpu_5g', '254687'), ('arpu_5g', '87978'), ('roam_ic', '46254'), ('roam_ic', '8787978'),
  ('total_rech_amt', 'e01'), ('total_rech_amt', '0.1'), ('total_rech_amt', '98769'),
  ('total_rech_data', 'e01'), ('total_rech_data', '7987'), ('total_rech_data', '89890')),
long AS (
  SELECT 'age' AS c, CAST(age AS VARCHAR) AS v, age AS x, phone_service, internet_service FROM d
  UNION ALL SELECT 'number_of_dependents', NULL, number_of_dependents, phone_service, internet_service FROM d
  UNION ALL SELECT 'aug_vbc_5g', NULL, aug_vbc_5g, phone_service, internet_service FROM d
  UNION ALL SELECT 'arpu_4g', NULL, arpu_4g, phone_service, internet_service FROM d
  UNION ALL SELECT 'arpu_5g', NULL, arpu_5g, phone_service, internet_service FROM d
  UNION ALL SELECT 'roam_ic', NULL, roam_ic, phone_service, internet_service FROM d
  UNION ALL SELECT 'total_rech_amt', total_rech_amt, NULL, phone_service, internet_service FROM d
  UNION ALL SELECT 'total_rech_data', total_rech_data, NULL, phone_service, internet_service FROM d
)
SELECT f.column_name, f.defect_value,
  count(l.c) AS n_rows,
  count(CASE WHEN l.phone_service = 'No' THEN 1 END) AS n_phone_no,
  count(CASE WHEN l.internet_service = 'No' THEN 1 END) AS n_internet_no
FROM defects f LEFT JOIN long l ON l.c = f.column_name AND (
  (f.column_name IN ('total_rech_amt', 'total_rech_data') AND l.v = f.defect_value) OR
  (f.column_name NOT IN ('total_rech_amt', 'total_rech_data') AND l.x = CAST(f.defect_value AS DOUBLE)))
GROUP BY f.column_name, f.defect_value
"""


# ---------------------------------------------------------------- imputation and full cleaning

ARPU_COLUMNS = ("arpu_4g", "arpu_5g")
# Columns whose remaining nulls mean zero once imputation is done.
FINAL_ZERO_FILLS = ("total_rech_data", "total_rech_amt", "night_pck_user", "fb_user")


def columns_to_impute(clean: DataFrame) -> list[str]:
    """Double columns more than 1% and less than 20% null, the data ARPUs excepted.

    The list has at most one entry per column of the panel.
    """
    from custlens.plans.panel_profile import missingness_bands

    rows = missingness_bands(clean).where(F.col("to_impute")).select("column_name").collect()
    order = {c: i for i, c in enumerate(clean.columns)}
    return sorted((r["column_name"] for r in rows), key=order.get)


def impute_panel_usage(clean: DataFrame, max_iter: int = 10) -> DataFrame:
    """Chained-equation imputation of the columns chosen by their null share.

    Only those columns act as predictors of one another. The cleaned rows are
    saved first: choosing the columns and every pass of the imputation read
    them, and planning those over the nested repairs takes minutes.
    """
    from custlens.operators.impute import iterative_impute

    clean = saved_rows(clean, "rule_cleaned_panel")
    return iterative_impute(clean, columns_to_impute(clean), PANEL_KEY, max_iter=max_iter)


def impute_panel_arpu(panel: DataFrame, max_iter: int = 10) -> DataFrame:
    """Chained-equation imputation of the two data ARPUs over rows where they apply.

    The input is saved first, as for the usage columns.
    """
    from custlens.operators.impute import iterative_impute

    panel = saved_rows(panel, "panel_before_arpu")
    return iterative_impute(panel, ARPU_COLUMNS, PANEL_KEY, where=F.col(APPLICABLE_FLAG), max_iter=max_iter)


def final_zero_fills(panel: DataFrame) -> DataFrame:
    """Data ARPUs that do not apply become 0, as do the remaining recharge and pack gaps."""
    applicable = F.col(APPLICABLE_FLAG)
    fills = {c: F.when(~applicable, F.lit(0.0)).otherwise(F.col(c)) for c in ARPU_COLUMNS}
    fills.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in FINAL_ZERO_FILLS})
    return panel.withColumns(fills)


def imputed_panel(raw: DataFrame) -> DataFrame:
    """Rules, then both imputations; the value analysis starts from here."""
    return impute_panel_arpu(impute_panel_usage(clean_panel_rules(raw)))


def clean_panel_full(raw: DataFrame) -> DataFrame:
    """The whole cleaning job: rules, both imputations and the final zero fills."""
    return final_zero_fills(imputed_panel(raw))


def impute_panel_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_panel_usage(rule_cleaned_panel(spark, data_dir))


def impute_panel_arpu_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_panel_arpu(rule_cleaned_panel(spark, data_dir))


def clean_panel_full_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the full cleaning job and write the analysis-ready panel (a fresh folder by default)."""
    out_path = out_path or scratch_dir(spark, "clean_panel_full")
    clean_panel_full(raw_panel(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _corrected_value_sql(c: str) -> str:
    if dict(PANEL_COLUMNS)[c] != "string":
        return f"p.{c}"
    text = f"regexp_replace(p.{c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({text} AS DOUBLE) END"


def latest_correction_sql(c: str, number: bool = False) -> str:
    """SQL for the latest correction of a cell of ``s``, as it was written or as the number it gives."""
    value = _corrected_value_sql(c)
    return (
        f"(SELECT {value if number else c} FROM subscriber_patches p WHERE p.customer_id = s.customer_id AND p.month = s.month "
        f"AND {value} IS NOT NULL ORDER BY p.patched_at DESC, {value} DESC, p.{c} DESC LIMIT 1)"
    )


APPLY_PANEL_CORRECTIONS_SQL = (
    "WITH corrected AS (SELECT s.* REPLACE ("
    + ", ".join(f"coalesce({latest_correction_sql(c)}, s.{c}) AS {c}" for c in CORRECTED_COLUMNS)
    + ") FROM (SELECT DISTINCT * FROM subscriber_months) s),\n"
    + clean_panel_rules_cte("corrected")
    + "\nSELECT * FROM clean"
)
