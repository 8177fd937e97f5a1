"""Statistical tests and screens on small hand-built columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from custlens.functions.columns import regularized_beta, regularized_gamma_q
from custlens.operators.stats import (
    anova_one_way,
    chatterjee_screen,
    chi_square_tests,
    correlation_matrix,
    welch_t_tests,
)
from custlens.operators.tied_ranks import chatterjee_ties


def test_p_values_match_tables(spark):
    df = spark.createDataFrame([(2.0, 10.0, 3.841459, 1.0)], "t double, df double, chi double, dof double")
    row = df.select(
        regularized_beta(F.col("df") / (F.col("df") + F.col("t") ** 2), F.col("df") / 2, F.lit(0.5)).alias("p_t"),
        regularized_gamma_q(F.col("dof") / 2, F.col("chi") / 2).alias("p_chi"),
    ).collect()[0]
    assert row["p_t"] == pytest.approx(0.073388, abs=1e-6)
    assert row["p_chi"] == pytest.approx(0.05, abs=1e-6)


def test_anova_two_groups(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 0), (4.0, 1), (5.0, 1), (6.0, 1), (None, 1)], "x double, g int")
    r = anova_one_way(df, ["x"], "g").collect()[0]
    assert r["f_stat"] == pytest.approx(13.5)
    assert (r["df1"], r["df2"], r["n0"], r["n1"]) == (1, 4, 3, 3)
    assert 0 < r["p_value"] < 0.05


def test_welch_t_statistic(spark):
    rows = [("Yes", v) for v in (1.0, 2.0, 3.0, 4.0)] + [("No", v) for v in (2.0, 4.0, 6.0, 8.0, 10.0)] + [(None, 100.0)]
    df = spark.createDataFrame(rows, "s string, v double")
    r = welch_t_tests(df, {"s": (F.col("s") == "Yes", F.col("s") == "No")}, "v").collect()[0]
    a, b = (5 / 3) / 4, 10.0 / 5
    assert r["t"] == pytest.approx((2.5 - 6.0) / (a + b) ** 0.5)
    assert r["df"] == pytest.approx((a + b) ** 2 / (a * a / 3 + b * b / 4))
    assert r["higher"] == "No" and r["n1"] == 4 and r["n0"] == 5


def test_chi_square_with_yates_and_empty_cells(spark):
    rows = [("a", 0)] * 10 + [("a", 1)] * 20 + [("b", 0)] * 30 + [("b", 1)] * 40 + [(None, 1)] * 5
    df = spark.createDataFrame(rows, "v string, churn int")
    r = chi_square_tests(df, ["v"], "churn").collect()[0]
    n, e = 100, {("a", 0): 12.0, ("a", 1): 18.0, ("b", 0): 28.0, ("b", 1): 42.0}
    obs = {("a", 0): 10, ("a", 1): 20, ("b", 0): 30, ("b", 1): 40}
    want = sum((max(abs(obs[k] - e[k]) - 0.5, 0)) ** 2 / e[k] for k in e)
    assert (r["n"], r["n_levels"], r["dof"]) == (n, 2, 1)
    assert r["chi2"] == pytest.approx(want)
    three = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1), ("c", 0)], "v string, churn int")
    r3 = chi_square_tests(three, ["v"], "churn").collect()[0]
    assert r3["dof"] == 2 and r3["chi2"] == pytest.approx(2.0)


def test_correlation_nulls_for_constant_and_pairwise_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)], "a double, b double, c double")
    out = {(r["col_a"], r["col_b"]): r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")]["n"] == 3 and out[("a", "b")]["r"] == pytest.approx(1.0)
    assert out[("a", "c")]["r"] is None


def test_chatterjee_identity_and_constant(spark):
    rows = [(i, float(i), float(i), 7.0) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "k int, x double, y double, z double")
    out = {(r["x"], r["y"]): r["xi"] for r in chatterjee_screen(df, ["x", "y", "z"], ["k"], partitions=3).collect()}
    assert out[("x", "y")] == pytest.approx(0.5)
    assert out[("x", "z")] == pytest.approx(1.0)


def test_chi_square_one_level_against_the_rest(spark):
    rows = [("a", 0), ("a", 1), ("b", 1), ("b", 1), ("c", 0), ("c", 0), ("c", 1), (None, 0)]
    df = spark.createDataFrame(rows, "v string, churn int")
    r = chi_square_tests(df, ["v"], "churn", level={"v": "c"}).collect()[0]
    assert (r["n"], r["n_levels"], r["dof"]) == (7, 2, 1)


def test_exact_quantiles_by_range_partitions(spark):
    from custlens.operators.stats import exact_quantiles

    rows = [("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0), ("a", None), ("b", 5.0), ("c", 3.0), ("c", 3.0), ("c", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    want = {("a", 0.25): 1.75, ("a", 0.9): 8.2, ("b", 0.25): 5.0, ("b", 0.9): 5.0, ("c", 0.25): 3.0, ("c", 0.9): 6.2}
    for parts in (1, 2, 5):
        got = {(r["k"], r["p"]): r["value"] for r in exact_quantiles(df, ["k"], [0.25, 0.9], partitions=parts).collect()}
        assert got == pytest.approx(want)


def test_cells_are_dealt_out_by_row_before_they_are_put_together(spark, capsys):
    rows = [(1, 1.0, 2.0, 5.0), (2, 2.0, 2.0, None), (3, 3.0, 4.0, 1.0), (4, None, 9.0, 2.0), (5, 5.0, 7.0, 3.0)]
    df = spark.createDataFrame(rows, "k int, x double, y double, z double")
    screen = chatterjee_ties(df, ["x", "y", "z"], ["k"], 0.6, partitions=3)
    screen.explain()
    # Sorted and combined where they are joined, the cells would fill the memory of few tasks.
    by_row = [x for x in capsys.readouterr().out.splitlines() if "hashpartitioning(k" in x]
    assert by_row and all("REPARTITION_BY_NUM" in x and ", 3)" in x for x in by_row)
    got = {(r["x"], r["y"]): (r["n"], r["xi"]) for r in screen.collect()}
    # Ranks of y over the four rows with x: 2, 2, 3, 4.
    assert got[("x", "y")] == (4, pytest.approx(1 - 4 * 2 / (2 * (0 + 0 + 2 * 2 + 1 * 3))))
    assert got[("x", "z")][0] == 3 and got[("y", "z")][0] == 4
