"""Churn reports over the rule-cleaned subscriber panel.

All reports read the panel after ``clean_panel_rules`` (one row per customer
and month). Grouped counts are partial/final aggregations; windows only run
over the small aggregated results (months, bands, levels), never over
panel rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.columns import age_band
from custlens.plans.panel_cleaning import CLEAN_PANEL_RULES_CTE, clean_panel_rules, raw_panel, rule_cleaned_panel


def _churned():
    return F.col("churn_value") == F.lit(1)


def monthly_activity(panel: DataFrame) -> DataFrame:
    """Rows, customers, joiners and churners for every month of the panel.

    One pass: each row counts once under its own month (activity) and once
    under its joining month (joiners), and a single grouped aggregation by
    month produces every figure.
    """
    roles = F.array(
        F.struct(F.col("month").alias("m"), F.lit(True).alias("active")),
        F.struct(F.col("month_of_joining").alias("m"), F.lit(False).alias("active")),
    )
    long = panel.select("customer_id", "churn_value", F.explode(roles).alias("_r")).select(
        "customer_id", "churn_value", "_r.*"
    )
    active = F.col("active")
    churned_row = active & _churned()
    per_month = long.groupBy(F.col("m").alias("month")).agg(
        F.count_if(active).alias("n_rows"),
        F.count_distinct(F.when(active, F.col("customer_id"))).alias("n_customers"),
        F.count_distinct(F.when(~active, F.col("customer_id"))).alias("n_joined"),
        F.count_if(churned_row).alias("n_churned"),
        F.count_distinct(F.when(churned_row, F.col("customer_id"))).alias("n_churned_customers"),
        F.max(active.cast("int")).alias("_has_rows"),
    )
    return per_month.where(F.col("_has_rows") == 1).select(
        "month", "n_rows", "n_customers", "n_joined", "n_churned", "n_churned_customers"
    )


def customer_churn_percent(panel: DataFrame) -> DataFrame:
    """Share of customers who churned, per customer and over (customer, flag) pairs.

    The second figure divides by distinct (customer, churn flag) pairs, so a
    churner with earlier months counts twice in the denominator.
    """
    per_customer = panel.groupBy("customer_id").agg(
        F.max(F.when(_churned(), 1).otherwise(0)).alias("churned"),
        F.count_distinct("churn_value").alias("n_flags"),
        F.max(F.when(F.col("churn_value").isNull(), 1).otherwise(0)).alias("null_flag"),
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("churned").cast("bigint").alias("n_churned_customers"),
        F.sum(F.col("n_flags") + F.col("null_flag")).alias("_pairs"),
    ).select(
        "n_customers",
        "n_churned_customers",
        (F.lit(100.0) * F.col("n_churned_customers") / F.col("n_customers")).alias("churn_pct"),
        (F.lit(100.0) * F.col("n_churned_customers") / F.col("_pairs")).alias("pair_churn_pct"),
    )


def churn_rate_by(panel: DataFrame, dimensions: dict[str, F.Column]) -> DataFrame:
    """Rows, churners and churn rate per level of each dimension, in one pass.

    Each row is exploded into one (dimension, level) pair per dimension and
    all of them are counted by one grouped aggregation.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), level.cast("string").alias("level")) for name, level in dimensions.items()]
    )
    long = panel.select(F.explode(pairs).alias("_d"), "churn_value").select("_d.*", "churn_value")
    return (
        long.where(F.col("level").isNotNull())
        .groupBy("dimension", "level")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(_churned()).alias("n_churn"))
        .withColumn("churn_rate", F.col("n_churn") / F.col("n_rows"))
    )


def default_churn_dimensions() -> dict[str, F.Column]:
    service_type = F.when(
        F.col("internet_service").isNotNull() & F.col("internet_type").isNotNull(),
        F.concat_ws("|", "internet_service", "internet_type"),
    )
    return {
        "month": F.col("month"),
        "age_band": age_band("age"),
        "referred_a_friend": F.col("referred_a_friend"),
        "internet_service_type": service_type,
        "unlimited_data": F.col("unlimited_data"),
    }


def age_band_profile(panel: DataFrame) -> DataFrame:
    """Mean revenue and satisfaction per age band, split by churn flag."""
    band = age_band("age")
    churn0 = F.col("churn_value") == F.lit(0)
    return (
        panel.where(band.isNotNull())
        .groupBy(band.alias("age_band"))
        .agg(
            F.avg(F.when(churn0, F.col("arpu"))).alias("arpu_churn0"),
            F.avg(F.when(_churned(), F.col("arpu"))).alias("arpu_churn1"),
            F.avg(F.when(churn0, F.col("satisfaction_score"))).alias("satisfaction_churn0"),
            F.avg(F.when(_churned(), F.col("satisfaction_score"))).alias("satisfaction_churn1"),
        )
    )


def top_churn_reasons(panel: DataFrame, k: int = 3, exclude: tuple[str, ...] = ("Unknown",)) -> DataFrame:
    """The ``k`` reasons with most churners in each age band.

    Ties go to the reason that sorts first. The ranking window runs over the
    (band, reason) totals, not over panel rows.
    """
    band = age_band("age")
    totals = (
        panel.where(band.isNotNull() & F.col("churn_reason").isNotNull() & ~F.col("churn_reason").isin(*exclude))
        .groupBy(band.alias("age_band"), "churn_reason")
        .agg(F.sum("churn_value").cast("bigint").alias("n_churned"))
    )
    w = Window.partitionBy("age_band").orderBy(F.desc("n_churned"), F.asc("churn_reason"))
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("age_band", "rank", "churn_reason", "n_churned")


def negative_revenue_report(panel: DataFrame) -> DataFrame:
    """How common negative-revenue rows are, and how their churners look."""
    neg = F.col("arpu") < 0
    neg_churn = neg & _churned()
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(neg).alias("n_negative"),
        F.count_if(neg_churn).alias("n_negative_churn"),
        F.count_distinct(F.when(neg_churn, F.col("customer_id"))).alias("n_negative_churn_customers"),
        F.avg(F.when(neg_churn, F.col("satisfaction_score"))).alias("mean_satisfaction_negative_churn"),
    ).select(
        "n_rows",
        "n_negative",
        (F.try_divide(F.lit(100.0) * F.col("n_negative"), F.col("n_rows"))).alias("negative_pct"),
        "n_negative_churn",
        F.when(F.col("n_negative") > 0, F.lit(100.0) * F.col("n_negative_churn") / F.col("n_negative")).alias(
            "negative_churn_pct"
        ),
        "n_negative_churn_customers",
        "mean_satisfaction_negative_churn",
    )


def customer_history(panel: DataFrame, customer_id: str | None = None) -> DataFrame:
    """All rows of one customer in month order; by default the smallest customer id.

    The default customer is found by a global ``min`` and matched by a
    broadcast join of that one-row result, so no id reaches the driver.
    """
    cols = [
        "customer_id", "month", "month_of_joining", "arpu", "total_rech_amt", "total_rech_data",
        "satisfaction_score", "churn_value", "customer_status",
    ]
    if customer_id is not None:
        return panel.where(F.col("customer_id") == F.lit(customer_id)).select(*cols).orderBy("month")
    first = panel.agg(F.min("customer_id").alias("customer_id"))
    return panel.join(F.broadcast(first), "customer_id").select(*cols).orderBy("month")


def churn_crosstab(panel: DataFrame, row: str = "internet_type") -> DataFrame:
    """Rows per level of ``row`` and churn flag; absent pairs give 0."""
    return (
        panel.where(F.col(row).isNotNull())
        .groupBy(row)
        .agg(
            F.count_if(F.col("churn_value") == F.lit(0)).alias("n_churn0"),
            F.count_if(_churned()).alias("n_churn1"),
        )
    )


def group_size_distribution(panel: DataFrame, by: str = "customer_id") -> DataFrame:
    """How many groups have each number of rows, and their share of all groups."""
    sizes = panel.groupBy(by).agg(F.count(F.lit(1)).alias("n_months"))
    dist = sizes.groupBy("n_months").agg(F.count(F.lit(1)).alias("n_customers"))
    total = F.sum("n_customers").over(Window.partitionBy())
    return dist.withColumn("share", F.col("n_customers") / total)


def retention_cohorts(panel: DataFrame) -> DataFrame:
    """How many customers of each joining cohort remain after every further month.

    A customer's cohort is the joining month on their earliest row. Every
    cohort has a row per month up to the panel's last, also where it has no
    customers left.
    """
    joined = panel.groupBy("customer_id").agg(F.min_by("month_of_joining", "month").alias("cohort"))
    # One row per cohort and month: the calendar bounds all tables from here on.
    monthly = (
        panel.join(joined, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.count_if(F.col("churn_value") == 0).alias("n_active"), F.count_if(_churned()).alias("n_churned"))
    )
    last = panel.agg(F.max("month").alias("last"))
    sizes = joined.where("cohort is not null").groupBy("cohort").agg(F.count(F.lit(1)).alias("n_customers"))
    grid = sizes.join(F.broadcast(last), F.col("cohort") <= F.col("last")).select(
        "cohort", "n_customers", F.explode(F.sequence("cohort", "last")).alias("month")
    )
    counted = grid.join(monthly, ["cohort", "month"], "left").fillna(0, ["n_active", "n_churned"])
    return counted.select(
        "cohort",
        (F.col("month") - F.col("cohort")).alias("months_since_joining"),
        "n_customers",
        "n_active",
        "n_churned",
        (F.col("n_active") / F.col("n_customers")).alias("retention"),
    )


def one_hot(panel: DataFrame, column: str, keys: list[str], drop_first: bool = True) -> DataFrame:
    """Long-form indicator encoding of ``column``, one row per key and level.

    The distinct non-null values are a table that every row is paired with,
    so any number of levels works; ``drop_first`` leaves out the smallest.
    """
    levels = panel.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("level")).distinct()
    if drop_first:
        first = levels.agg(F.min("level").alias("_first"))  # one row
        levels = levels.join(F.broadcast(first), F.col("level") != F.col("_first")).drop("_first")
    return panel.select(*keys, F.col(column).cast("string").alias("_v")).crossJoin(levels).select(
        *keys,
        "level",
        F.coalesce((F.col("_v") == F.col("level")).cast("int"), F.lit(0)).alias("indicator"),
    )


# ---------------------------------------------------------------- jobs


def monthly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_activity(rule_cleaned_panel(spark, data_dir))


def customer_churn_percent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_churn_percent(rule_cleaned_panel(spark, data_dir))


def churn_rate_by_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate_by(rule_cleaned_panel(spark, data_dir), default_churn_dimensions())


def age_band_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_band_profile(rule_cleaned_panel(spark, data_dir))


def top_churn_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_churn_reasons(rule_cleaned_panel(spark, data_dir))


def negative_revenue_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_revenue_report(rule_cleaned_panel(spark, data_dir))


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the smallest customer id, picked before the panel is de-duplicated and cleaned."""
    raw = raw_panel(spark, data_dir)
    first = raw.agg(F.min("customer_id").alias("customer_id"))
    return customer_history(clean_panel_rules(raw.join(F.broadcast(first), "customer_id", "left_semi")))


def churn_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_crosstab(rule_cleaned_panel(spark, data_dir))


def group_size_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_size_distribution(rule_cleaned_panel(spark, data_dir))


def retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_cohorts(rule_cleaned_panel(spark, data_dir))


def one_hot_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot(rule_cleaned_panel(spark, data_dir), "internet_type", ["customer_id", "month"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_AGE_BAND_SQL = """CASE WHEN age > 0 AND age <= 18 THEN '<18' WHEN age > 18 AND age <= 25 THEN '18-24'
  WHEN age > 25 AND age <= 35 THEN '25-34' WHEN age > 35 AND age <= 50 THEN '35-49'
  WHEN age > 50 AND age <= 65 THEN '50-64' WHEN age > 65 AND age <= 100 THEN '65+' END"""

MONTHLY_ACTIVITY_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
m AS (
  SELECT month, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
    count(CASE WHEN churn_value = 1 THEN 1 END) AS n_churned,
    count(DISTINCT CASE WHEN churn_value = 1 THEN customer_id END) AS n_churned_customers
  FROM clean GROUP BY month
),
j AS (SELECT month_of_joining AS month, count(DISTINCT customer_id) AS n_joined FROM clean GROUP BY 1)
SELECT m.month, n_rows, n_customers, coalesce(n_joined, 0) AS n_joined, n_churned, n_churned_customers
FROM m LEFT JOIN j USING (month)
"""

CUSTOMER_CHURN_PERCENT_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
c AS (SELECT count(DISTINCT customer_id) AS n, count(DISTINCT CASE WHEN churn_value = 1 THEN customer_id END) AS k FROM clean),
p AS (SELECT count(*) AS n_pairs FROM (SELECT DISTINCT customer_id, churn_value FROM clean))
SELECT n AS n_customers, k AS n_churned_customers, 100.0 * k / n AS churn_pct, 100.0 * k / n_pairs AS pair_churn_pct
FROM c, p
"""

CHURN_RATE_BY_DIMENSION_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
long AS (
  SELECT 'month' AS dimension, CAST(month AS VARCHAR) AS level, churn_value FROM clean
  UNION ALL SELECT 'age_band', {_AGE_BAND_SQL}, churn_value FROM clean
  UNION ALL SELECT 'referred_a_friend', referred_a_friend, churn_value FROM clean
  UNION ALL SELECT 'internet_service_type',
    CASE WHEN internet_service IS NOT NULL AND internet_type IS NOT NULL THEN internet_service || '|' || internet_type END,
    churn_value FROM clean
  UNION ALL SELECT 'unlimited_data', unlimited_data, churn_value FROM clean
)
SELECT dimension, level, count(*) AS n_rows, count(CASE WHEN churn_value = 1 THEN 1 END) AS n_churn,
  count(CASE WHEN churn_value = 1 THEN 1 END) / count(*) AS churn_rate
FROM long WHERE level IS NOT NULL GROUP BY 1, 2
"""

AGE_BAND_PROFILE_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
b AS (SELECT *, {_AGE_BAND_SQL} AS age_band FROM clean)
SELECT age_band,
  avg(CASE WHEN churn_value = 0 THEN arpu END) AS arpu_churn0,
  avg(CASE WHEN churn_value = 1 THEN arpu END) AS arpu_churn1,
  avg(CASE WHEN churn_value = 0 THEN satisfaction_score END) AS satisfaction_churn0,
  avg(CASE WHEN churn_value = 1 THEN satisfaction_score END) AS satisfaction_churn1
FROM b WHERE age_band IS NOT NULL GROUP BY 1
"""

TOP_CHURN_REASONS_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
t AS (
  SELECT {_AGE_BAND_SQL} AS age_band, churn_reason, CAST(sum(churn_value) AS BIGINT) AS n_churned
  FROM clean WHERE churn_reason IS NOT NULL AND churn_reason <> 'Unknown' GROUP BY 1, 2
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY age_band ORDER BY n_churned DESC, churn_reason) AS INTEGER) AS rank
  FROM t WHERE age_band IS NOT NULL
)
SELECT age_band, rank, churn_reason, n_churned FROM r WHERE rank <= 3
"""

NEGATIVE_REVENUE_REPORT_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE}
SELECT count(*) AS n_rows,
  count(CASE WHEN arpu < 0 THEN 1 END) AS n_negative,
  100.0 * count(CASE WHEN arpu < 0 THEN 1 END) / count(*) AS negative_pct,
  count(CASE WHEN arpu < 0 AND churn_value = 1 THEN 1 END) AS n_negative_churn,
  100.0 * count(CASE WHEN arpu < 0 AND churn_value = 1 THEN 1 END) / nullif(count(CASE WHEN arpu < 0 THEN 1 END), 0) AS negative_churn_pct,
  count(DISTINCT CASE WHEN arpu < 0 AND churn_value = 1 THEN customer_id END) AS n_negative_churn_customers,
  avg(CASE WHEN arpu < 0 AND churn_value = 1 THEN satisfaction_score END) AS mean_satisfaction_negative_churn
FROM clean
"""

CUSTOMER_HISTORY_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE}
SELECT customer_id, month, month_of_joining, arpu, total_rech_amt, total_rech_data, satisfaction_score,
  churn_value, customer_status
FROM clean WHERE customer_id = (SELECT min(customer_id) FROM clean)
"""

CHURN_CROSSTAB_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE}
SELECT internet_type, count(CASE WHEN churn_value = 0 THEN 1 END) AS n_churn0,
  count(CASE WHEN churn_value = 1 THEN 1 END) AS n_churn1
FROM clean WHERE internet_type IS NOT NULL GROUP BY 1
"""

GROUP_SIZE_DISTRIBUTION_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
s AS (SELECT customer_id, count(*) AS n_months FROM clean GROUP BY 1),
d AS (SELECT n_months, count(*) AS n_customers FROM s GROUP BY 1)
SELECT n_months, n_customers, n_customers / sum(n_customers) OVER () AS share FROM d
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE},
levels AS (
  SELECT l AS level FROM (SELECT DISTINCT internet_type AS l FROM clean WHERE internet_type IS NOT NULL)
  ORDER BY l OFFSET 1
)
SELECT customer_id, month, level, CASE WHEN internet_type = level THEN 1 ELSE 0 END AS indicator
FROM clean, levels
"""
