"""Customer lifetime value: preparation, churn rates, valuation, lifecycle
flags, usage deviations, scores, segments and the customer summary.

The chain, on a cleaned panel (one row per customer and month):

* ``prepare_value_inputs``: data recharge is 0 where data ARPU does not
  apply, other gaps take the mean over rows where it applies; internet type
  gaps become 'Not Applicable'; ``total_recharge`` is added; the two data
  ARPUs are 0 where they do not apply or hold a sentinel.
* ``add_usage_features``: outgoing call usage, data usage and total ARPU with
  values above their 0.9 quantile replaced by the median of the rest; tenure
  and number of services.
* ``dynamic_churn_rates``: per month, new customers (by joining month), lost
  rows and the churn rate over the running customer base.
* ``valued_panel``: rows of months that have a churn rate, with
  ``cltv = total_arpu * margin / churn_rate``.
* ``score_customers``: per-customer flags, month-on-month deviations scaled
  to 1..10, loyalty and retention scores and segments.
* ``customer_summary``: one row per customer.

Scale: every global parameter (a mean, quantiles, medians, ranges) is a
small aggregate fetched as scalars (quantiles by ranking distinct values
over range partitions, so no task holds a whole column); the month-level churn-rate table is
broadcast, its size being the number of months. All per-customer work is
windows and one aggregation partitioned by ``customer_id``, so it runs on a
single shuffle. A customer has at most one row per month, so no customer
can gather an unbounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.context import cut_lineage, one_row, saved_rows
from custlens.functions.columns import (
    Z_95,
    min_max_scale,
    row_sum,
    satisfaction_band,
    strict_sum,
    yes_flag,
)
from custlens.operators.stats import quantile_scalars
from custlens.plans.panel_cleaning import APPLICABLE_FLAG, CLEAN_PANEL_RULES_CTE, rule_cleaned_panel
from custlens.sources.panel import BILLABLE_OUTGOING_COLUMNS, SERVICE_FLAGS, SERVICES

MARGIN = 0.1
OUTLIER_QUANTILE = 0.9
ARPU_SENTINELS = (254687.0, 87978.0)
DROPPED_COLUMNS = ("night_pck_user", "fb_user", "customer_status")
USAGE_TOTALS = ("outgoing_call_usage", "data_usage", "total_arpu")
DEVIATION_SOURCES = {
    "recharge_dev": "total_recharge",
    "call_dev": "outgoing_call_usage",
    "data_dev": "data_usage",
    "satisfaction_dev": "satisfaction_score",
}
FLAG_MONTHS = 6

# Lifecycle classes, in the order that picks a customer's class.
LIFECYCLE_CLASSES = ("not_completed_6_months", "churned_within_6_months", "completed_6_months")
# Score weights per lifecycle class: (w1, w2, w3) for loyalty and (w4, w5, w6)
# for retention, applied to recharge, usage and satisfaction deviations.
CLASS_WEIGHTS = {
    "not_completed_6_months": {"loyalty": (0.2, 0.3, 0.5), "retention": (0.3, 0.3, 0.4)},
    "churned_within_6_months": {"loyalty": (0.0, 0.0, 0.0), "retention": (0.4, 0.2, 0.4)},
    "completed_6_months": {"loyalty": (0.5, 0.3, 0.2), "retention": (0.3, 0.1, 0.6)},
}
CLASS_SEGMENTS = {"not_completed_6_months": "new_customer", "churned_within_6_months": "churned_within_6_months"}

# Columns rolled up by the customer summary, by roll-up kind.
SUMMARY_FIRST = ("age", "month_of_joining", "gender", "married", "dependents")
SUMMARY_MEAN = (
    "arpu", "arpu_4g", "arpu_5g", *BILLABLE_OUTGOING_COLUMNS, "vol_4g", "vol_5g", "satisfaction_score",
    "recharge_dev", "call_dev", "data_dev", "satisfaction_dev",
)
SUMMARY_SUM = (
    "total_rech_amt", "total_rech_data", "total_recharge", "number_of_referrals",
    "outgoing_call_usage", "data_usage", "cltv",
)
SUMMARY_MAX = ("churn_value", "referred_a_friend", "tenure", *LIFECYCLE_CLASSES)
SUMMARY_LAST = (
    *SERVICES, "phone_service", "multiple_lines", "internet_type", "streaming_data_consumption",
    "churn_category", "churn_reason", "loyalty_score", "retention_score", "customer_segment",
)
SUMMARY_COLUMNS = (
    "customer_id", *SUMMARY_FIRST, *SUMMARY_MEAN, *SUMMARY_SUM, "churn_value", "referred_a_friend", "tenure",
    "not_completed_6_months", "churned_within_6_months", "completed_6_months", *SUMMARY_LAST,
)

# Service columns whose levels are compared by mean monthly value.
VALUE_FEATURES = ("phone_service", "multiple_lines", "internet_service", "internet_type", *SERVICE_FLAGS)



def _customer():
    return Window.partitionBy("customer_id")


def _by_month():
    return Window.partitionBy("customer_id").orderBy("month")


def prepare_value_inputs(panel: DataFrame) -> DataFrame:
    """Second cleaning pass before valuation (see the module notes)."""
    applicable = F.col(APPLICABLE_FLAG)
    data = F.when(~applicable, F.lit(0.0)).otherwise(F.col("total_rech_data"))
    mean_data = one_row(
        panel.where(applicable).agg(F.avg("total_rech_data").alias("m"))
    )["m"]
    data = F.coalesce(data, F.lit(mean_data).cast("double"))
    df = panel.withColumns(
        {
            "total_rech_data": data,
            "internet_type": F.coalesce(F.col("internet_type"), F.lit("Not Applicable")),
            "arpu_4g": F.when(~applicable | F.col("arpu_4g").isin(*ARPU_SENTINELS), F.lit(0.0)).otherwise(F.col("arpu_4g")),
            "arpu_5g": F.when(~applicable | F.col("arpu_5g").isin(*ARPU_SENTINELS), F.lit(0.0)).otherwise(F.col("arpu_5g")),
        }
    )
    return df.withColumn("total_recharge", F.col("total_rech_amt") + F.col("total_rech_data")).drop(*DROPPED_COLUMNS)


def add_usage_features(prepared: DataFrame) -> DataFrame:
    """Adds the three usage totals with outliers replaced, tenure and num_services.

    The 0.9 quantiles and the medians after masking are two one-row
    aggregates; the replacements are then plain column expressions.
    """
    df = prepared.withColumns(
        {
            "outgoing_call_usage": strict_sum(BILLABLE_OUTGOING_COLUMNS),
            "data_usage": strict_sum(["vol_4g", "vol_5g", "streaming_data_consumption"]),
            "total_arpu": row_sum(["arpu", "arpu_4g", "arpu_5g"]),
            "tenure": F.col("month") - F.col("month_of_joining") + F.lit(1),
            "num_services": sum((yes_flag(c) for c in SERVICES), F.lit(0)),
        }
    )
    q = quantile_scalars(df, USAGE_TOTALS, OUTLIER_QUANTILE)
    masked = {c: F.when(F.col(c) > F.lit(q[c]), F.lit(None).cast("double")).otherwise(F.col(c)) for c in USAGE_TOTALS}
    medians = quantile_scalars(df.select(*[masked[c].alias(c) for c in USAGE_TOTALS]), USAGE_TOTALS, 0.5)
    return df.withColumns({c: F.coalesce(masked[c], F.lit(medians[c]).cast("double")) for c in USAGE_TOTALS})


def usage_features(prepared: DataFrame) -> DataFrame:
    return add_usage_features(prepared).select(
        "customer_id", "month", *USAGE_TOTALS, "tenure", "num_services"
    )


def dynamic_churn_rates(panel: DataFrame, keep_all_months: bool = False) -> DataFrame:
    """New, lost and at-risk customers and the churn rate per month.

    Only months with both joiners and churners are kept, unless
    ``keep_all_months`` (then every month with joiners or churners stays, and
    a month without churners has rate 0, which gives no lifetime value).
    Joiners (by joining month) and churned rows (by month) come from one pass
    and one grouped aggregation; the running totals are windows over that
    month table, whose size is the number of months.
    """
    roles = F.array(
        F.struct(F.col("month_of_joining").alias("month"), F.lit(True).alias("joining")),
        F.struct(F.col("month").alias("month"), F.lit(False).alias("joining")),
    )
    long = panel.select("customer_id", "churn_value", F.explode(roles).alias("_r")).select(
        "customer_id", "churn_value", "_r.*"
    )
    months = (
        long.groupBy("month")
        .agg(
            F.count_distinct(F.when(F.col("joining"), F.col("customer_id"))).alias("n_new"),
            F.count_if(~F.col("joining") & (F.col("churn_value") == 1)).alias("n_lost"),
        )
    )
    both = (F.col("n_new") > 0) & (F.col("n_lost") > 0)
    months = months.where((F.col("n_new") > 0) | (F.col("n_lost") > 0) if keep_all_months else both)
    w = Window.orderBy("month")
    total = F.sum("n_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.coalesce(
        F.sum("n_lost").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return months.withColumn("n_total", total.cast("bigint")).withColumn(
        "churn_rate", F.when(F.col("n_total") > 0, F.col("n_lost") / F.col("n_total"))
    ).select("month", "n_new", "n_lost", "n_total", "churn_rate")


def valued_panel(panel: DataFrame, margin: float = MARGIN, checkpoint: bool = False) -> DataFrame:
    """Prepared rows with usage features, the month's churn rate and ``cltv``.

    Rows of months without a churn rate are dropped. The churn-rate table
    has one row per month and is broadcast.
    """
    rates = dynamic_churn_rates(panel).select("month", "churn_rate")
    usage = add_usage_features(prepare_value_inputs(panel))
    valued = usage.join(F.broadcast(rates), "month")
    rate = F.col("churn_rate")
    valued = valued.withColumn(
        "cltv",
        F.when(rate.isNotNull() & (rate != 0), (F.col("total_arpu") * F.lit(margin)) * (F.lit(1.0) / rate)),
    )
    return cut_lineage(valued) if checkpoint else valued


def monthly_cltv(valued: DataFrame) -> DataFrame:
    return valued.select("customer_id", "month", "total_arpu", "churn_rate", "cltv")


def _class_score(kind: str, r, u, s):
    expr = None
    for cls in LIFECYCLE_CLASSES:
        w1, w2, w3 = CLASS_WEIGHTS[cls][kind]
        score = F.lit(w1) * r + F.lit(w2) * u + F.lit(w3) * s
        cond = F.col("lifecycle_class") == F.lit(cls)
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr


def score_customers(valued: DataFrame, flag_months: int = FLAG_MONTHS) -> DataFrame:
    """Adds lifecycle flags, scaled deviations, scores and segments to every row.

    Flags: ``completed`` when the greatest tenure reaches ``flag_months``;
    ``churned_within`` when it does not (churn is not checked);
    ``not_completed`` when the customer has fewer rows and did not churn on
    its latest month. The class is the first flag set in that order.
    """
    changes = {
        dev: F.coalesce(F.col(src) - F.lag(src).over(_by_month()), F.lit(0)).cast("double")
        for dev, src in DEVIATION_SOURCES.items()
    }
    df = valued.withColumns({f"_chg_{k}": v for k, v in changes.items()})
    rng = one_row(
        df.agg(
            *[F.min(f"_chg_{k}").alias(f"lo_{k}") for k in DEVIATION_SOURCES],
            *[F.max(f"_chg_{k}").alias(f"hi_{k}") for k in DEVIATION_SOURCES],
        )
    )
    df = df.withColumns(
        {
            k: min_max_scale(F.col(f"_chg_{k}"), F.lit(rng[f"lo_{k}"]), F.lit(rng[f"hi_{k}"]), 1, 10)
            for k in DEVIATION_SOURCES
        }
    ).drop(*[f"_chg_{k}" for k in DEVIATION_SOURCES])

    max_tenure = F.max("tenure").over(_customer())
    n_rows = F.count(F.lit(1)).over(_customer())
    churned_last = F.max_by("churn_value", "month").over(_customer())
    df = df.withColumns({"_n_rows": n_rows, "_max_tenure": max_tenure, "_churned_last": churned_last})
    df = df.withColumns(
        {
            "completed_6_months": (F.col("_max_tenure") >= flag_months).cast("int"),
            "churned_within_6_months": (F.col("_max_tenure") < flag_months).cast("int"),
            "not_completed_6_months": (
                (F.col("_n_rows") < flag_months) & ~F.col("_churned_last").eqNullSafe(1)
            ).cast("int"),
        }
    )
    lifecycle = None
    for cls in LIFECYCLE_CLASSES:
        cond = F.col(cls) == 1
        lifecycle = F.when(cond, F.lit(cls)) if lifecycle is None else lifecycle.when(cond, F.lit(cls))
    df = df.withColumn("lifecycle_class", lifecycle)

    r, u, s = F.col("recharge_dev"), (F.col("call_dev") + F.col("data_dev")) / F.lit(2), F.col("satisfaction_dev")
    df = df.withColumns({"_loyalty": _class_score("loyalty", r, u, s), "_retention": _class_score("retention", r, u, s)})
    loyalty, retention = F.col("_loyalty"), F.col("_retention")
    completed_segment = (
        F.when(loyalty > retention, F.lit("loyal"))
        .when(F.col("churn_value") == 1, F.lit("churned"))
        .when(loyalty < retention, F.lit("retained"))
    )
    cls = F.col("lifecycle_class")
    segment = (
        F.when(cls == "not_completed_6_months", F.lit(CLASS_SEGMENTS["not_completed_6_months"]))
        .when(cls == "churned_within_6_months", F.lit(CLASS_SEGMENTS["churned_within_6_months"]))
        .when(cls == "completed_6_months", completed_segment)
    )
    df = df.withColumn("segment", segment)
    keep_scores = F.col("segment").isNotNull() | (cls != "completed_6_months")
    df = df.withColumns(
        {
            "loyalty_score": F.when(keep_scores, loyalty),
            "retention_score": F.when(keep_scores, retention),
        }
    )
    latest = F.max_by("segment", F.when(F.col("segment").isNotNull(), F.col("month"))).over(_customer())
    return df.withColumn("customer_segment", latest).drop("_loyalty", "_retention", "_n_rows", "_churned_last")


def lifecycle_flags(scored: DataFrame) -> DataFrame:
    per_customer = scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("tenure").alias("max_tenure"),
        F.max_by("churn_value", "month").alias("churned_last"),
        *[F.max(c).alias(c) for c in LIFECYCLE_CLASSES],
        F.first("lifecycle_class").alias("lifecycle_class"),
    )
    return per_customer.select(
        "customer_id", "n_rows", "max_tenure", "churned_last", *LIFECYCLE_CLASSES, "lifecycle_class"
    )


def usage_deviations(scored: DataFrame) -> DataFrame:
    return scored.select("customer_id", "month", *DEVIATION_SOURCES)


def customer_segments(scored: DataFrame) -> DataFrame:
    return scored.select(
        "customer_id", "month", "lifecycle_class", "loyalty_score", "retention_score", "segment", "customer_segment"
    )


def _first(c: str):
    return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("month"))).alias(c)


def _last(c: str):
    return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("month"))).alias(c)


def customer_summary(scored: DataFrame) -> DataFrame:
    """One row per customer: first, mean, sum, max and last values in month order."""
    aggs = {}
    for c in SUMMARY_FIRST:
        aggs[c] = _first(c)
    for c in SUMMARY_MEAN:
        aggs[c] = F.avg(c).alias(c)
    for c in SUMMARY_SUM:
        aggs[c] = F.sum(c).alias(c)
    for c in SUMMARY_MAX:
        aggs[c] = F.max(c).alias(c)
    for c in SUMMARY_LAST:
        aggs[c] = _last(c)
    out = scored.groupBy("customer_id").agg(*aggs.values())
    return out.select(*SUMMARY_COLUMNS)


def segment_kpis(summary: DataFrame) -> DataFrame:
    """Order value, lifespan, recharge per month and mean value per segment."""
    g = summary.where(F.col("customer_segment").isNotNull()).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("total_rech_amt").alias("_amt"),
        F.avg("tenure").alias("mean_lifespan"),
        F.avg("cltv").alias("mean_cltv"),
    )
    aov = F.col("_amt") / F.col("n_customers")
    return g.select(
        "customer_segment",
        "n_customers",
        aov.alias("avg_order_value"),
        "mean_lifespan",
        F.when(F.col("mean_lifespan") != 0, aov / F.col("mean_lifespan")).alias("recharge_per_month"),
        "mean_cltv",
    )


def churn_category_mix(summary: DataFrame, high_quantile: float = 0.75) -> DataFrame:
    """Churn categories of late churners and of high-value early churners."""
    q = quantile_scalars(summary, ["cltv"], high_quantile)["cltv"]
    high = F.col("cltv") > F.lit(q) if q is not None else F.lit(False)
    groups = F.array(
        F.when(F.col("customer_segment") == "churned", F.lit("late_churners")),
        F.when(high & (F.col("customer_segment") == "churned_within_6_months"), F.lit("high_value_early_churners")),
    )
    long = summary.select(F.explode(groups).alias("group"), "churn_category").where(
        F.col("group").isNotNull() & F.col("churn_category").isNotNull()
    )
    counted = long.groupBy("group", "churn_category").agg(F.count(F.lit(1)).alias("n_customers"))
    return counted.withColumn("share", F.col("n_customers") / F.sum("n_customers").over(Window.partitionBy("group")))


def cltv_by_feature(valued: DataFrame, features=VALUE_FEATURES, z: float = Z_95) -> DataFrame:
    """Mean monthly value with a normal interval for every level of each feature."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in features])
    long = valued.where(F.col("cltv").isNotNull()).select(F.explode(entries).alias("_f"), "cltv").select("_f.*", "cltv")
    g = long.where(F.col("level").isNotNull()).groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("cltv").alias("mean_cltv"), F.stddev_samp("cltv").alias("sd_cltv")
    )
    half = F.lit(z) * F.col("sd_cltv") / F.sqrt(F.col("n_rows"))
    return g.withColumn("ci_low", F.col("mean_cltv") - half).withColumn("ci_high", F.col("mean_cltv") + half)


def offer_effectiveness(scored: DataFrame) -> DataFrame:
    """Revenue, lifetime value and loyal customers of each marketing offer.

    A customer counts under every offer they had, and as loyal if their
    latest segment is.
    """
    loyal = F.count_distinct(F.when(F.col("customer_segment") == "loyal", F.col("customer_id")))
    return scored.groupBy("offer").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.avg("total_arpu").alias("mean_total_arpu"),
        F.avg("cltv").alias("mean_cltv"),
        loyal.alias("n_loyal_customers"),
        (loyal / F.count_distinct("customer_id")).alias("loyal_share"),
    )


def value_tiers(summary: DataFrame, high: float = 0.75, low: float = 0.25) -> DataFrame:
    """High and low value flags from customer-level quantile cut-offs.

    ``above_low_cut`` is the set above the low cut-off (what a report labelled
    as low value in error); ``is_low`` is its complement among valued customers.
    """
    q = [quantile_scalars(summary, ["cltv"], high)["cltv"], quantile_scalars(summary, ["cltv"], low)["cltv"]]
    valued = summary.where(F.col("cltv").isNotNull())
    return valued.select(
        "customer_id",
        "cltv",
        (F.col("cltv") > F.lit(q[0])).alias("is_high"),
        (F.col("cltv") > F.lit(q[1])).alias("above_low_cut"),
        (F.col("cltv") <= F.lit(q[1])).alias("is_low"),
    )


TIERS = ("high", "above_low_cut", "low")


def value_tier_profile(tiers: DataFrame, summary: DataFrame) -> DataFrame:
    """Value, churn, age and satisfaction bands of each value tier.

    Every tier gets a row, with zero customers if it is empty.
    """
    spark: SparkSession = summary.sparkSession
    df = tiers.select("customer_id", "is_high", "above_low_cut", "is_low").join(
        summary.select("customer_id", "cltv", "churn_value", "age", "satisfaction_score"), "customer_id"
    )
    names = F.array(
        F.when(F.col("is_high"), F.lit("high")),
        F.when(F.col("above_low_cut"), F.lit("above_low_cut")),
        F.when(F.col("is_low"), F.lit("low")),
    )
    band = satisfaction_band("satisfaction_score")
    long = df.select(F.explode(names).alias("tier"), "cltv", "churn_value", "age", band.alias("band")).where(
        F.col("tier").isNotNull()
    )
    g = long.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("cltv").alias("mean_cltv"),
        (F.lit(100.0) * F.avg("churn_value")).alias("churn_pct"),
        F.avg("age").alias("mean_age"),
        F.count_if(F.col("band") == "Low").alias("n_sat_low"),
        F.count_if(F.col("band") == "Moderate").alias("n_sat_moderate"),
        F.count_if(F.col("band") == "High").alias("n_sat_high"),
    )
    all_tiers = spark.createDataFrame([(t,) for t in TIERS], "tier string")
    zero = F.lit(0).cast("bigint")
    return all_tiers.join(g, "tier", "left").select(
        "tier",
        F.coalesce("n_customers", zero).alias("n_customers"),
        "mean_cltv",
        "churn_pct",
        "mean_age",
        F.coalesce("n_sat_low", zero).alias("n_sat_low"),
        F.coalesce("n_sat_moderate", zero).alias("n_sat_moderate"),
        F.coalesce("n_sat_high", zero).alias("n_sat_high"),
    )


def top_cltv_loyal_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` loyal customers with the highest total value (a top-k report)."""
    top = (
        summary.where((F.col("customer_segment") == "loyal") & F.col("cltv").isNotNull())
        .orderBy(F.desc("cltv"), F.asc("customer_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("cltv"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "cltv", "tenure")


def top_services_loyal(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` services most customers in the loyal segment have (a top-k report)."""
    loyal = summary.where(F.col("customer_segment") == "loyal")
    counts = loyal.agg(*[F.count_if(F.col(c) == "Yes").alias(c) for c in SERVICES])
    long = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("service"), F.col(c).alias("n_customers")) for c in SERVICES]))
    )
    w = Window.orderBy(F.desc("n_customers"), F.asc("service"))
    ranked = long.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("rank", "service", "n_customers")


# ---------------------------------------------------------------- jobs


def _valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valued panel from ``data_dir``.

    The cleaned panel and the valued panel are checkpointed: the global
    parameters (mean, quantiles, medians, ranges) are separate small jobs,
    and without the checkpoints each would re-read and re-deduplicate the
    raw panel.
    """
    return valued_panel(cut_lineage(rule_cleaned_panel(spark, data_dir)), checkpoint=True)


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_summary(score_customers(_valued(spark, data_dir)))


def usage_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_features(prepare_value_inputs(saved_rows(rule_cleaned_panel(spark, data_dir), "rule_cleaned_panel")))


def dynamic_churn_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dynamic_churn_rates(rule_cleaned_panel(spark, data_dir))


def monthly_cltv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cltv(_valued(spark, data_dir))


def lifecycle_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle_flags(score_customers(_valued(spark, data_dir)))


def usage_deviations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_deviations(score_customers(_valued(spark, data_dir)))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(score_customers(_valued(spark, data_dir)))


def customer_summary_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the customer summary and write it as a table (a fresh folder by default)."""
    from custlens.context import scratch_dir

    out_path = out_path or scratch_dir(spark, "customer_summary")
    _summary(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def segment_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_kpis(_summary(spark, data_dir))


def churn_category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_category_mix(cut_lineage(_summary(spark, data_dir)))


def cltv_by_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cltv_by_feature(_valued(spark, data_dir))


def offer_effectiveness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_effectiveness(score_customers(_valued(spark, data_dir)))


def value_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_tiers(cut_lineage(_summary(spark, data_dir)))


def value_tier_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = cut_lineage(_summary(spark, data_dir))
    return value_tier_profile(value_tiers(summary), summary)


def top_cltv_loyal_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cltv_loyal_customers(_summary(spark, data_dir))


def top_services_loyal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_services_loyal(_summary(spark, data_dir))


def cltv_end_to_end(raw: DataFrame) -> DataFrame:
    """The whole value job from the raw panel to the customer summary.

    Cleaning rules and both imputations, then preparation, churn rates,
    valuation, flags, deviations, segments and the roll-up. The valued panel
    is checkpointed, since every later step and several global parameters
    read it.
    """
    from custlens.plans.panel_cleaning import imputed_panel

    valued = valued_panel(cut_lineage(imputed_panel(raw)), checkpoint=True)
    return customer_summary(score_customers(valued))


def cltv_end_to_end_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the whole value job on ``subscriber_months`` and write the customer summary."""
    from custlens.context import scratch_dir
    from custlens.plans.panel_cleaning import raw_panel

    out_path = out_path or scratch_dir(spark, "cltv_end_to_end")
    cltv_end_to_end(raw_panel(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OUTGOING_SUM = " + ".join(BILLABLE_OUTGOING_COLUMNS)
_SERVICES_SUM = " + ".join(f"CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END" for c in SERVICES)


def _score_sql(kind: str) -> str:
    parts = []
    for cls in LIFECYCLE_CLASSES:
        w1, w2, w3 = CLASS_WEIGHTS[cls][kind]
        parts.append(f"WHEN lifecycle_class = '{cls}' THEN {w1} * dev_r + {w2} * dev_u + {w3} * dev_s")
    return "CASE " + " ".join(parts) + " END"


# The valued panel and everything derived from it, over ``clean``.
VALUE_CHAIN_CTE = f"""
prep0 AS (
  SELECT * REPLACE (CASE WHEN NOT data_arpu_applicable THEN 0.0 ELSE total_rech_data END AS total_rech_data)
  FROM clean
),
mean_data AS (SELECT avg(total_rech_data) AS m FROM clean WHERE data_arpu_applicable),
prep AS (
  SELECT * EXCLUDE (night_pck_user, fb_user, customer_status, m) REPLACE (
    coalesce(total_rech_data, m) AS total_rech_data,
    coalesce(internet_type, 'Not Applicable') AS internet_type,
    CASE WHEN NOT data_arpu_applicable OR arpu_4g IN (254687, 87978) THEN 0.0 ELSE arpu_4g END AS arpu_4g,
    CASE WHEN NOT data_arpu_applicable OR arpu_5g IN (254687, 87978) THEN 0.0 ELSE arpu_5g END AS arpu_5g
  ), total_rech_amt + coalesce(total_rech_data, m) AS total_recharge
  FROM prep0, mean_data
),
u0 AS (
  SELECT *, {_OUTGOING_SUM} AS outgoing_call_usage,
    vol_4g + vol_5g + streaming_data_consumption AS data_usage,
    coalesce(arpu, 0) + coalesce(arpu_4g, 0) + coalesce(arpu_5g, 0) AS total_arpu,
    month - month_of_joining + 1 AS tenure,
    {_SERVICES_SUM} AS num_services
  FROM prep
),
q90 AS (
  SELECT quantile_cont(outgoing_call_usage, {OUTLIER_QUANTILE}) AS qo, quantile_cont(data_usage, {OUTLIER_QUANTILE}) AS qd,
    quantile_cont(total_arpu, {OUTLIER_QUANTILE}) AS qa
  FROM u0
),
u1 AS (
  SELECT u0.* REPLACE (
    CASE WHEN outgoing_call_usage > qo THEN NULL ELSE outgoing_call_usage END AS outgoing_call_usage,
    CASE WHEN data_usage > qd THEN NULL ELSE data_usage END AS data_usage,
    CASE WHEN total_arpu > qa THEN NULL ELSE total_arpu END AS total_arpu)
  FROM u0, q90
),
med AS (SELECT median(outgoing_call_usage) AS mo, median(data_usage) AS md, median(total_arpu) AS ma FROM u1),
usage AS (
  SELECT u1.* REPLACE (
    coalesce(outgoing_call_usage, mo) AS outgoing_call_usage,
    coalesce(data_usage, md) AS data_usage,
    coalesce(total_arpu, ma) AS total_arpu)
  FROM u1, med
),
n_new AS (SELECT month_of_joining AS month, count(DISTINCT customer_id) AS n_new FROM clean GROUP BY 1),
n_lost AS (SELECT month, count(*) AS n_lost FROM clean WHERE churn_value = 1 GROUP BY 1),
kept AS (SELECT month, n_new, n_lost FROM n_new JOIN n_lost USING (month)),
totals AS (
  SELECT month, n_new, n_lost,
    CAST(sum(n_new) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING)
      - coalesce(sum(n_lost) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_total
  FROM kept
),
rates AS (SELECT *, CASE WHEN n_total > 0 THEN n_lost / n_total END AS churn_rate FROM totals),
valued AS (
  SELECT u.*, r.churn_rate,
    CASE WHEN r.churn_rate IS NULL OR r.churn_rate = 0 THEN NULL ELSE (u.total_arpu * {MARGIN}) * (1.0 / r.churn_rate) END AS cltv
  FROM usage u JOIN rates r USING (month)
),
flags AS (
  SELECT customer_id, count(*) AS n_rows, max(tenure) AS max_tenure, arg_max(churn_value, month) AS churned_last
  FROM valued GROUP BY 1
),
flags2 AS (
  SELECT *,
    CASE WHEN n_rows < {FLAG_MONTHS} AND churned_last IS DISTINCT FROM 1 THEN 1 ELSE 0 END AS not_completed_6_months,
    CASE WHEN max_tenure < {FLAG_MONTHS} THEN 1 ELSE 0 END AS churned_within_6_months,
    CASE WHEN max_tenure >= {FLAG_MONTHS} THEN 1 ELSE 0 END AS completed_6_months
  FROM flags
),
flags3 AS (
  SELECT *, CASE WHEN not_completed_6_months = 1 THEN 'not_completed_6_months'
    WHEN churned_within_6_months = 1 THEN 'churned_within_6_months'
    WHEN completed_6_months = 1 THEN 'completed_6_months' END AS lifecycle_class
  FROM flags2
),
chg AS (
  SELECT customer_id, month,
    CAST(coalesce(total_recharge - lag(total_recharge) OVER w, 0) AS DOUBLE) AS c_r,
    CAST(coalesce(outgoing_call_usage - lag(outgoing_call_usage) OVER w, 0) AS DOUBLE) AS c_c,
    CAST(coalesce(data_usage - lag(data_usage) OVER w, 0) AS DOUBLE) AS c_d,
    CAST(coalesce(satisfaction_score - lag(satisfaction_score) OVER w, 0) AS DOUBLE) AS c_s
  FROM valued WINDOW w AS (PARTITION BY customer_id ORDER BY month)
),
rng AS (
  SELECT min(c_r) AS lr, max(c_r) AS hr, min(c_c) AS lc, max(c_c) AS hc, min(c_d) AS ld, max(c_d) AS hd,
    min(c_s) AS ls, max(c_s) AS hs
  FROM chg
),
devs AS (
  SELECT customer_id, month,
    CASE WHEN hr = lr THEN NULL ELSE 1.0 + 9.0 * (c_r - lr) / (hr - lr) END AS recharge_dev,
    CASE WHEN hc = lc THEN NULL ELSE 1.0 + 9.0 * (c_c - lc) / (hc - lc) END AS call_dev,
    CASE WHEN hd = ld THEN NULL ELSE 1.0 + 9.0 * (c_d - ld) / (hd - ld) END AS data_dev,
    CASE WHEN hs = ls THEN NULL ELSE 1.0 + 9.0 * (c_s - ls) / (hs - ls) END AS satisfaction_dev
  FROM chg, rng
),
s0 AS (
  SELECT v.customer_id, v.month, v.churn_value, f.lifecycle_class,
    d.recharge_dev AS dev_r, (d.call_dev + d.data_dev) / 2 AS dev_u, d.satisfaction_dev AS dev_s
  FROM valued v JOIN devs d USING (customer_id, month) JOIN flags3 f USING (customer_id)
),
s1 AS (SELECT *, {_score_sql('loyalty')} AS loy, {_score_sql('retention')} AS ret FROM s0),
s2 AS (
  SELECT *, CASE WHEN lifecycle_class = 'not_completed_6_months' THEN 'new_customer'
    WHEN lifecycle_class = 'churned_within_6_months' THEN 'churned_within_6_months'
    WHEN lifecycle_class = 'completed_6_months' THEN
      CASE WHEN loy > ret THEN 'loyal' WHEN churn_value = 1 THEN 'churned' WHEN loy < ret THEN 'retained' END
    END AS segment
  FROM s1
),
last_seg AS (
  SELECT customer_id, segment AS customer_segment FROM (
    SELECT customer_id, segment, row_number() OVER (PARTITION BY customer_id ORDER BY month DESC) AS rn
    FROM s2 WHERE segment IS NOT NULL) WHERE rn = 1
),
segs AS (
  SELECT s2.customer_id, s2.month, s2.lifecycle_class,
    CASE WHEN segment IS NOT NULL OR lifecycle_class <> 'completed_6_months' THEN loy END AS loyalty_score,
    CASE WHEN segment IS NOT NULL OR lifecycle_class <> 'completed_6_months' THEN ret END AS retention_score,
    segment, ls.customer_segment
  FROM s2 LEFT JOIN last_seg ls USING (customer_id)
),
scored AS (
  SELECT v.*, d.recharge_dev, d.call_dev, d.data_dev, d.satisfaction_dev,
    f.not_completed_6_months, f.churned_within_6_months, f.completed_6_months,
    s.loyalty_score, s.retention_score, s.customer_segment
  FROM valued v JOIN devs d USING (customer_id, month) JOIN flags3 f USING (customer_id)
    JOIN segs s USING (customer_id, month)
)"""


def _summary_select() -> str:
    parts = ["customer_id"]
    for c in SUMMARY_FIRST:
        parts.append(f"arg_min({c}, month) FILTER (WHERE {c} IS NOT NULL) AS {c}")
    for c in SUMMARY_MEAN:
        parts.append(f"avg({c}) AS {c}")
    for c in SUMMARY_SUM:
        parts.append(f"sum({c}) AS {c}")
    for c in SUMMARY_MAX:
        parts.append(f"max({c}) AS {c}")
    for c in SUMMARY_LAST:
        parts.append(f"arg_max({c}, month) FILTER (WHERE {c} IS NOT NULL) AS {c}")
    return ",\n  ".join(parts)


CUSTOMER_SUMMARY_CTE = f"""
summary0 AS (SELECT {_summary_select()} FROM scored GROUP BY customer_id),
summary AS (SELECT {", ".join(SUMMARY_COLUMNS)} FROM summary0)"""

_HEAD = f"WITH {CLEAN_PANEL_RULES_CTE},{VALUE_CHAIN_CTE}"

USAGE_FEATURES_SQL = f"""{_HEAD}
SELECT customer_id, month, outgoing_call_usage, data_usage, total_arpu, tenure, num_services FROM usage
"""

DYNAMIC_CHURN_RATES_SQL = f"""{_HEAD}
SELECT month, n_new, n_lost, n_total, churn_rate FROM rates
"""

MONTHLY_CLTV_SQL = f"""{_HEAD}
SELECT customer_id, month, total_arpu, churn_rate, cltv FROM valued
"""

LIFECYCLE_FLAGS_SQL = f"""{_HEAD}
SELECT customer_id, n_rows, max_tenure, churned_last, not_completed_6_months, churned_within_6_months,
  completed_6_months, lifecycle_class
FROM flags3
"""

USAGE_DEVIATIONS_SQL = f"""{_HEAD}
SELECT customer_id, month, recharge_dev, call_dev, data_dev, satisfaction_dev FROM devs
"""

CUSTOMER_SEGMENTS_SQL = f"""{_HEAD}
SELECT customer_id, month, lifecycle_class, loyalty_score, retention_score, segment, customer_segment FROM segs
"""

CUSTOMER_SUMMARY_SQL = f"""{_HEAD},{CUSTOMER_SUMMARY_CTE}
SELECT * FROM summary
"""

SEGMENT_KPIS_SQL = f"""{_HEAD},{CUSTOMER_SUMMARY_CTE}
SELECT customer_segment, count(*) AS n_customers, sum(total_rech_amt) / count(*) AS avg_order_value,
  avg(tenure) AS mean_lifespan,
  CASE WHEN avg(tenure) <> 0 THEN (sum(total_rech_amt) / count(*)) / avg(tenure) END AS recharge_per_month,
  avg(cltv) AS mean_cltv
FROM summary WHERE customer_segment IS NOT NULL GROUP BY 1
"""

CHURN_CATEGORY_MIX_SQL = f"""{_HEAD},{CUSTOMER_SUMMARY_CTE},
q AS (SELECT quantile_cont(cltv, 0.75) AS q75 FROM summary),
g AS (
  SELECT 'late_churners' AS "group", churn_category FROM summary WHERE customer_segment = 'churned'
  UNION ALL
  SELECT 'high_value_early_churners', churn_category FROM summary, q
  WHERE cltv > q75 AND customer_segment = 'churned_within_6_months'
),
c AS (SELECT "group", churn_category, count(*) AS n_customers FROM g WHERE churn_category IS NOT NULL GROUP BY 1, 2)
SELECT "group", churn_category, n_customers, n_customers / sum(n_customers) OVER (PARTITION BY "group") AS share FROM c
"""

CLTV_BY_FEATURE_SQL = (
    f"{_HEAD},\nlong AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, cltv FROM valued WHERE cltv IS NOT NULL"
        for c in VALUE_FEATURES
    )
    + f"""
),
g AS (
  SELECT feature, level, count(*) AS n_rows, avg(cltv) AS mean_cltv, stddev_samp(cltv) AS sd_cltv
  FROM long WHERE level IS NOT NULL GROUP BY 1, 2
)
SELECT feature, level, n_rows, mean_cltv, sd_cltv, mean_cltv - {Z_95} * sd_cltv / sqrt(n_rows) AS ci_low,
  mean_cltv + {Z_95} * sd_cltv / sqrt(n_rows) AS ci_high
FROM g
"""
)

OFFER_EFFECTIVENESS_SQL = f"""{_HEAD}
SELECT offer, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers, avg(total_arpu) AS mean_total_arpu,
  avg(cltv) AS mean_cltv, count(DISTINCT CASE WHEN customer_segment = 'loyal' THEN customer_id END) AS n_loyal_customers,
  count(DISTINCT CASE WHEN customer_segment = 'loyal' THEN customer_id END) / count(DISTINCT customer_id) AS loyal_share
FROM scored GROUP BY offer
"""

_TIERS_CTE = """
cut AS (SELECT quantile_cont(cltv, 0.75) AS q75, quantile_cont(cltv, 0.25) AS q25 FROM summary),
tiers AS (
  SELECT customer_id, cltv, cltv > q75 AS is_high, cltv > q25 AS above_low_cut, cltv <= q25 AS is_low
  FROM summary, cut WHERE cltv IS NOT NULL
)"""

VALUE_TIERS_SQL = f"""{_HEAD},{CUSTOMER_SUMMARY_CTE},{_TIERS_CTE}
SELECT * FROM tiers
"""

VALUE_TIER_PROFILE_SQL = f"""{_HEAD},{CUSTOMER_SUMMARY_CTE},{_TIERS_CTE},
j AS (
  SELECT t.is_high, t.above_low_cut, t.is_low, s.cltv, s.churn_value, s.age,
    CASE WHEN s.satisfaction_score > 0 AND s.satisfaction_score <= 2 THEN 'Low'
         WHEN s.satisfaction_score > 2 AND s.satisfaction_score <= 3 THEN 'Moderate'
         WHEN s.satisfaction_score > 3 AND s.satisfaction_score <= 5 THEN 'High' END AS band
  FROM tiers t JOIN summary s USING (customer_id)
),
long AS (
  SELECT 'high' AS tier, * FROM j WHERE is_high
  UNION ALL SELECT 'above_low_cut', * FROM j WHERE above_low_cut
  UNION ALL SELECT 'low', * FROM j WHERE is_low
),
names(tier) AS (VALUES ('high'), ('above_low_cut'), ('low'))
SELECT n.tier, count(l.tier) AS n_customers, avg(l.cltv) AS mean_cltv, 100.0 * avg(l.churn_value) AS churn_pct,
  avg(l.age) AS mean_age, count(CASE WHEN band = 'Low' THEN 1 END) AS n_sat_low,
  count(CASE WHEN band = 'Moderate' THEN 1 END) AS n_sat_moderate, count(CASE WHEN band = 'High' THEN 1 END) AS n_sat_high
FROM names n LEFT JOIN long l ON l.tier = n.tier GROUP BY n.tier
"""

TOP_CLTV_LOYAL_CUSTOMERS_SQL = f"""{_HEAD},{CUSTOMER_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY cltv DESC, customer_id) AS INTEGER) AS rank, customer_id, cltv, tenure
FROM summary WHERE customer_segment = 'loyal' AND cltv IS NOT NULL
ORDER BY cltv DESC, customer_id LIMIT 10
"""

TOP_SERVICES_LOYAL_SQL = (
    f"{_HEAD},{CUSTOMER_SUMMARY_CTE},\nc AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS service, count(CASE WHEN {c} = 'Yes' THEN 1 END) AS n_customers FROM summary "
        f"WHERE customer_segment = 'loyal'"
        for c in SERVICES
    )
    + """
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_customers DESC, service) AS INTEGER) AS rank, service, n_customers FROM c
) WHERE rank <= 5
"""
)
