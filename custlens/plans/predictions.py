"""Forecasts learned from the panel: who will churn next month, what current
customers are worth, and which new customers are likely to become loyal.

Each model is a logistic regression over all rows that have an outcome, see
``operators/logistic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.context import saved_rows
from custlens.operators.logistic import fit_logistic
from custlens.plans.lifetime_value import MARGIN, prepare_value_inputs, score_customers, usage_features, valued_panel
from custlens.plans.panel_cleaning import rule_cleaned_panel

PENALTY = 0.005
CHURN_FEATURES = (
    "tenure", "arpu", "total_rech_amt", "total_rech_data", "vol_4g", "vol_5g", "number_of_referrals", "satisfaction_score",
)
POTENTIAL_FEATURES = (
    "total_arpu", "total_recharge", "outgoing_call_usage", "data_usage", "satisfaction_score", "num_services",
)


def churn_risk_scores(clean: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The chance that each current customer churns in the month after their latest row.

    Learns from every row of a customer who had not churned and has a row for
    the next month too. No rows if nobody or everybody churned there.
    """
    following = Window.partitionBy("customer_id").orderBy("month")
    rows = clean.select(
        "customer_id", "month", "churn_value", (F.col("month") - F.col("month_of_joining") + 1).alias("tenure"), *CHURN_FEATURES[1:]
    ).withColumns({"next_month": F.lead("month").over(following), "next_churn": F.lead("churn_value").over(following)})
    rows = saved_rows(rows.where("churn_value = 0"), "churn_rows")
    model = fit_logistic(rows.where("next_month = month + 1"), CHURN_FEATURES, "next_churn", penalty)
    current = rows.where("next_month is null")
    if model is None:
        current = current.limit(0)
    probability = model.probability() if model else F.lit(None).cast("double")
    return current.select("customer_id", "month", probability.alias("churn_probability"))


def predictive_cltv(risks: DataFrame, usage: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Lifetime value of current customers from their own chance of churning instead of the month's churn rate.

    ``risks`` comes from ``churn_risk_scores``, ``usage`` from ``usage_features``.
    """
    months = 1 / F.col("churn_probability")
    return risks.join(usage.select("customer_id", "month", "total_arpu"), ["customer_id", "month"]).select(
        "customer_id", "month", "total_arpu", "churn_probability", months.alias("expected_months"),
        (F.col("total_arpu") * F.lit(margin) * months).alias("predicted_cltv"),
    )


def new_customer_potential(scored: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The chance that each new customer becomes loyal, judged by their first month.

    ``scored`` comes from ``score_customers``. Learns from the first months of
    all customers who are past being new. No rows if all or none of those are
    loyal.
    """
    beginnings = saved_rows(
        scored.groupBy("customer_id").agg(
            F.first("customer_segment").alias("customer_segment"), F.min_by(F.struct(*POTENTIAL_FEATURES), "month").alias("start")
        ).select("customer_id", "customer_segment", "start.*"),
        "customer_beginnings",
    )
    known = beginnings.where("customer_segment != 'new_customer'").withColumn("loyal", (F.col("customer_segment") == "loyal").cast("int"))
    model = fit_logistic(known, POTENTIAL_FEATURES, "loyal", penalty)
    new = beginnings.where("customer_segment = 'new_customer'")
    if model is None:
        new = new.limit(0)
    probability = model.probability() if model else F.lit(None).cast("double")
    return new.select("customer_id", probability.alias("loyal_probability"))


def churn_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_risk_scores(rule_cleaned_panel(spark, data_dir))


def predictive_cltv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = saved_rows(rule_cleaned_panel(spark, data_dir), "rule_cleaned_panel")
    return predictive_cltv(churn_risk_scores(clean), usage_features(prepare_value_inputs(clean)))


def new_customer_potential_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = saved_rows(rule_cleaned_panel(spark, data_dir), "rule_cleaned_panel")
    return new_customer_potential(score_customers(valued_panel(clean, checkpoint=True)))
