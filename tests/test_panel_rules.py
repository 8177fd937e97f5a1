"""Panel cleaning rules, bins, quantiles and value-chain formulas on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from custlens.functions.columns import age_band, min_max_scale, satisfaction_band
from custlens.operators.profile import quantile_table
from custlens.plans.lifetime_value import add_usage_features, dynamic_churn_rates, score_customers
from custlens.plans.panel_cleaning import apply_corrections, clean_panel_rules, dedupe_panel
from custlens.sources.panel import PANEL_COLUMNS, PANEL_SCHEMA


def panel_rows(spark, rows):
    """Panel rows from partial dicts; unspecified columns are null."""
    names = [n for n, _ in PANEL_COLUMNS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PANEL_SCHEMA)


def test_copies_are_dropped_without_aggregating_every_column(spark):
    cells = [("a", 6, None), ("a", 6, None), ("a", 7, "x"), ("b", 6, "y")]
    rows = [{"customer_id": c, "month": m, "offer": o} for c, m, o in cells]
    one = dedupe_panel(panel_rows(spark, rows))
    assert one.columns == [n for n, _ in PANEL_COLUMNS]
    assert sorted((r["customer_id"], r["month"], r["offer"]) for r in one.collect()) == [
        ("a", 6, None), ("a", 7, "x"), ("b", 6, "y")
    ]
    assert "Aggregate" not in one._jdf.queryExecution().optimizedPlan().toString()


def test_age_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (18.0,), (25.0,), (100.0,), (101.0,), (None,)], "age double")
    assert [r[0] for r in df.select(age_band("age")).collect()] == [None, "<18", "18-24", "65+", None, None]
    sat = spark.createDataFrame([(2,), (3,), (5,)], "satisfaction_score int")
    assert [r[0] for r in sat.select(satisfaction_band()).collect()] == ["Low", "Moderate", "High"]


def test_interpolated_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    q = {r["p"]: r["value"] for r in quantile_table(df, ["x"], [0.25, 0.9]).collect()}
    assert q[0.25] == pytest.approx(1.75) and q[0.9] == pytest.approx(8.2)


def test_min_max_scale(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (5.0,)], "x double")
    out = [r[0] for r in df.select(min_max_scale(F.col("x"), F.lit(-5.0), F.lit(5.0), 1, 10)).collect()]
    assert out == pytest.approx([1.0, 5.5, 10.0])
    const = df.select(min_max_scale(F.col("x"), F.lit(1.0), F.lit(1.0), 1, 10)).collect()
    assert all(r[0] is None for r in const)


def test_rules_repair_sentinels_and_service_gaps(spark):
    rows = [
        dict(customer_id="c1", month=1, month_of_joining=1, age=9999.0, total_rech_amt="e01", phone_service="Yes",
             internet_service="No", vol_4g=87978.0, total_rech_data="7987", roam_ic=46254.0, churn_value=1,
             arpu_4g=None, arpu_5g=None),
        dict(customer_id="c1", month=1, month_of_joining=1, age=9999.0, total_rech_amt="e01", phone_service="Yes",
             internet_service="No", vol_4g=87978.0, total_rech_data="7987", roam_ic=46254.0, churn_value=1),
        dict(customer_id="c2", month=2, month_of_joining=1, age=1.0, total_rech_amt="989", phone_service="No",
             roam_og=8787978.0, internet_service="Yes", total_rech_data=None, arpu_4g=None, arpu_5g=None,
             churn_value=0, gender=None, county=None, offer=None),
    ]
    out = {r["customer_id"]: r for r in clean_panel_rules(panel_rows(spark, rows)).collect()}
    assert len(out) == 2
    c1, c2 = out["c1"], out["c2"]
    assert c1["age"] is None and c2["age"] is None
    assert c1["total_rech_amt"] == 10.0 and c2["total_rech_amt"] == 0.0
    assert c1["total_rech_data"] == 0.0 and c1["vol_4g"] == 0.0 and c1["roam_ic"] == 0.0
    assert c2["roam_og"] == 0.0 and c2["total_rech_data"] is None
    assert c1["churn_category"] == "Unknown" and c2["churn_reason"] == "Not Applicable"
    assert c2["gender"] == "Not Specified" and c2["county"] == "Unknown" and c2["offer"] == "No Offer"
    # Decided on the raw recharge: c1 had a recharge value, c2 had nothing at all.
    assert c1["data_arpu_applicable"] is True and c2["data_arpu_applicable"] is False


def test_corrections_take_latest_non_null_and_add_no_rows(spark):
    import datetime as dt

    base = panel_rows(spark, [dict(customer_id="c1", month=1, arpu=1.0, total_rech_amt="5", total_rech_data="3"),
                              dict(customer_id="c2", month=1, arpu=2.0, total_rech_amt="6")])
    t = dt.datetime(2025, 6, 1)
    patches = spark.createDataFrame(
        [("c1", 1, 10.0, None, None, None, t), ("c1", 1, None, "7", None, None, t + dt.timedelta(days=1)),
         ("c1", 1, 11.0, None, None, None, t + dt.timedelta(days=2)),
         ("c1", 1, None, "N/A", "12,50", None, t + dt.timedelta(days=3)), ("c9", 1, 99.0, None, None, None, t)],
        "customer_id string, month int, arpu double, total_rech_amt string, total_rech_data string, "
        "satisfaction_score int, patched_at timestamp",
    )
    out = {r["customer_id"]: r for r in apply_corrections(base, patches).collect()}
    assert set(out) == {"c1", "c2"}
    assert out["c1"]["arpu"] == 11.0 and out["c1"]["total_rech_amt"] == "7"
    assert out["c1"]["total_rech_data"] == "3"
    assert out["c2"]["arpu"] == 2.0


def test_churn_rates_running_base(spark):
    # New customers 10, 5, 5 in months 1-3; lost 2, 1, 4.
    rows = []
    for m, n in ((1, 10), (2, 5), (3, 5)):
        rows += [(f"j{m}_{i}", m, m, 0) for i in range(n)]
    for m, n in ((1, 2), (2, 1), (3, 4)):
        rows += [(f"l{m}_{i}", m, 99, 1) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, month int, month_of_joining int, churn_value int")
    out = {r["month"]: r for r in dynamic_churn_rates(df).collect()}
    assert [out[m]["n_total"] for m in (1, 2, 3)] == [10, 13, 17]
    assert [out[m]["churn_rate"] for m in (1, 2, 3)] == pytest.approx([0.2, 1 / 13, 4 / 17])


def test_churn_rates_drop_months_without_churners(spark):
    rows = [(f"j{m}_{i}", m, m, 0) for m, n in ((1, 10), (2, 5), (3, 5)) for i in range(n)]
    rows += [(f"l{m}_{i}", m, 99, 1) for m, n in ((1, 2), (3, 4)) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, month int, month_of_joining int, churn_value int")
    out = {r["month"]: r["n_total"] for r in dynamic_churn_rates(df).collect()}
    assert out == {1: 10, 3: 13}


def test_segment_scores_follow_weights(spark):
    # Completed customers (tenure 6). Deviations are chosen so that the
    # scaled values of the last month are R=8, U=5, S=2 for c1 and R=2, U=5, S=8 for c2.
    rows = []
    for cid, churn_last in (("c1", 1), ("c2", 0)):
        for m in range(1, 7):
            rows.append(dict(customer_id=cid, month=m, month_of_joining=1, churn_value=churn_last if m == 6 else 0))
    df = spark.createDataFrame(
        [(r["customer_id"], r["month"], r["month_of_joining"], r["churn_value"]) for r in rows],
        "customer_id string, month int, month_of_joining int, churn_value int",
    )
    df = df.withColumn("tenure", F.col("month") - F.col("month_of_joining") + 1)
    # Values making the month-6 changes equal to the wanted scaled figures
    # once min and max over all changes are 0 and 9 (1 + 9 * x / 9 = x + 1).
    wanted = {"c1": (7.0, 4.0, 1.0), "c2": (1.0, 4.0, 7.0)}
    change = F.when(F.col("month") == 6, F.lit(1.0)).otherwise(F.lit(0.0))
    for name, idx in (("total_recharge", 0), ("outgoing_call_usage", 1), ("data_usage", 1), ("satisfaction_score", 2)):
        step = F.when(F.col("customer_id") == "c1", F.lit(wanted["c1"][idx])).otherwise(F.lit(wanted["c2"][idx]))
        df = df.withColumn(name, step * change)
    extra = spark.createDataFrame([("c3", 1, 1, 0, 1, 0.0, 0.0, 0.0, 0.0), ("c3", 2, 1, 0, 2, 9.0, 9.0, 9.0, 9.0)],
                                  df.schema)
    scored = {(r["customer_id"], r["month"]): r for r in score_customers(df.unionByName(extra)).collect()}
    c1, c2 = scored[("c1", 6)], scored[("c2", 6)]
    assert (c1["loyalty_score"], c1["retention_score"]) == pytest.approx((5.9, 4.1))
    assert (c2["loyalty_score"], c2["retention_score"]) == pytest.approx((4.1, 5.9))
    assert c1["segment"] == "loyal" and c2["segment"] == "retained"
    assert c1["customer_segment"] == "loyal"


def test_usage_features_mask_then_median(spark):
    # total_arpu values 1, 2, 4, 10 and one null: 10 is above the 0.9 quantile
    # (8.2) and both it and the null take the median of 1, 2, 4.
    rows = [(f"c{i}", 1, 1, v) for i, v in enumerate([1.0, 2.0, 4.0, 10.0, None])]
    df = spark.createDataFrame(rows, "customer_id string, month int, month_of_joining int, arpu double")
    for c in ("arpu_4g", "arpu_5g", "vol_4g", "vol_5g", "streaming_data_consumption",
              "roam_og", "loc_og_t2t", "loc_og_t2m", "loc_og_t2f", "std_og_t2t", "std_og_t2m", "std_og_t2f",
              "isd_og", "spl_og", "og_others"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    for c in ("internet_service", "online_security", "online_backup", "device_protection_plan",
              "premium_tech_support", "streaming_tv", "streaming_movies", "streaming_music", "unlimited_data"):
        df = df.withColumn(c, F.lit("Yes") if c == "internet_service" else F.lit("None"))
    # Null revenue gives total_arpu 0 (nulls are skipped), so use a null-free view.
    out = sorted(r["total_arpu"] for r in add_usage_features(df.where(F.col("arpu").isNotNull())).collect())
    assert out == pytest.approx([1.0, 2.0, 2.0, 4.0])
    assert {r["num_services"] for r in add_usage_features(df).collect()} == {1}


def test_churn_rates_keep_all_months_option(spark):
    rows = [(f"j{m}_{i}", m, m, 0) for m, n in ((1, 10), (2, 5), (3, 5)) for i in range(n)]
    rows += [(f"l{m}_{i}", m, 99, 1) for m, n in ((1, 2), (3, 4)) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, month int, month_of_joining int, churn_value int")
    out = {r["month"]: r for r in dynamic_churn_rates(df, keep_all_months=True).collect()}
    assert [out[m]["n_total"] for m in (1, 2, 3)] == [10, 13, 18]
    assert out[2]["churn_rate"] == 0.0
