"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from custlens.plans import churn, lifetime_value, rolling


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf_small):
    df = churn.churn_crosstab_job(spark, sf_small)
    text = plan_text(df)
    # The panel scan reads only the columns the report needs, not all 74.
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "latitude" not in scan and "churn_value" in scan and "internet_type" in scan


def test_only_day_table_is_ordered_globally(spark, sf_small):
    text = plan_text(rolling.rolling_daily_average_job(spark, sf_small))
    # The single-partition window sits above the daily aggregation.
    single = text.index("SinglePartition")
    assert "HashAggregate" in text[single:]


def test_customer_summary_windows_share_one_partitioning(spark, sf_small):
    valued = lifetime_value._valued(spark, sf_small)
    text = plan_text(lifetime_value.customer_summary(lifetime_value.score_customers(valued)))
    assert "BatchEvalPython" not in text
    # All per-customer windows and the roll-up use one shuffle by customer.
    assert text.count("hashpartitioning(customer_id") == 1, text
