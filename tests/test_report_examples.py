"""Reports on small tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

from custlens.operators.profile import distinct_values
from custlens.operators.stats import chi_square_tests, correlation_matrix
from custlens.plans.churn import one_hot, retention_cohorts
from custlens.plans.panel_cleaning import panel_correction_report


def test_retention_cohorts(spark):
    rows = [("a", 1, 1, 0), ("a", 2, 1, 1), ("b", 1, 1, 0), ("b", 2, 1, 0), ("b", 3, 1, 0), ("c", 3, 3, 1)]
    panel = spark.createDataFrame(rows, "customer_id string, month int, month_of_joining int, churn_value int")
    got = sorted(tuple(r) for r in retention_cohorts(panel).collect())
    assert got == [(1, 0, 2, 2, 0, 1.0), (1, 1, 2, 1, 1, 0.5), (1, 2, 2, 1, 0, 0.5), (3, 0, 1, 0, 1, 0.0)]


def test_panel_correction_report(spark):
    at = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    patches = spark.createDataFrame(
        [
            ("a", 1, 5.0, None, None, None, at[0]),
            ("a", 1, 6.0, "7.5", None, None, at[1]),
            ("a", 1, 6.0, "7.5", None, None, at[1]),   # an exact repeat
            ("a", 2, None, "e01", None, 3, at[2]),     # text that is no number, in a month without a row
        ],
        "customer_id string, month int, arpu double, total_rech_amt string, total_rech_data string, "
        "satisfaction_score int, patched_at timestamp",
    )
    panel = spark.createDataFrame([("a", 1)], "customer_id string, month int")
    got = {r[0]: tuple(r)[1:] for r in panel_correction_report(panel, patches).collect()}
    assert got == {
        "arpu": (2, 1, 1, 0), "total_rech_amt": (1, 1, 0, 0), "total_rech_data": (0, 0, 0, 0),
        "satisfaction_score": (1, 0, 0, 1),
    }


def test_one_hot_takes_any_number_of_levels(spark):
    rows = spark.range(10_500).selectExpr("id", "cast(id as string) level_of")
    assert one_hot(rows.where("id < 10500"), "level_of", ["id"]).where("indicator = 1").count() == 10_499
    single = one_hot(rows.limit(1), "level_of", ["id"])
    assert single.count() == 0 and dict(single.dtypes)["level"] == "string"


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([("x", None, 1), ("y", None, 0)], "a string, b string, t int")
    assert {r["column_name"]: list(r["values"]) for r in distinct_values(df, ["a", "b"]).collect()} == {"a": ["x", "y"], "b": []}
    tests = {r["variable"]: r for r in chi_square_tests(df, ["a", "b"], "t").collect()}
    assert (tests["b"]["n"], tests["b"]["dof"], tests["b"]["chi2"]) == (0, 0, None)


def test_correlation_of_proportional_columns_is_at_most_one(spark):
    df = spark.range(1, 400).selectExpr(*[f"id * {k / 7} c{k}" for k in range(1, 12)])
    assert all(abs(r["r"]) <= 1 for r in correlation_matrix(df, df.columns).collect())
