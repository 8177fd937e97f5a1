"""Logistic fits and forecasts against numpy on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from custlens.operators.logistic import fit_logistic
from custlens.plans import panel_cleaning, predictions


def numpy_fit(x: np.ndarray, y: np.ndarray, penalty: float):
    """Means, deviations and the optimum, by gradient conditions on dense rows; NaN marks gaps."""
    known = ~np.isnan(x)
    means = np.array([c[k].mean() if k.any() else 0.0 for c, k in zip(x.T, known.T)])
    filled = np.where(known, x, means)
    scales = filled.std(axis=0)
    constant = np.ptp(filled, axis=0) < 1e-12
    z = np.where(constant, 0.0, (filled - means) / np.where(constant, 1.0, scales))
    design, ridge = np.column_stack([np.ones(len(z)), z]), np.diag([0.0] + [2 * penalty] * x.shape[1])
    w = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ w))
        w -= np.linalg.pinv(design.T @ (design * (p * (1 - p))[:, None]) / len(y) + ridge) @ (design.T @ (p - y) / len(y) + ridge @ w)
    return means, np.where(constant, 1.0, scales), constant, w


def numpy_score(x, fit):
    means, scales, constant, w = fit
    z = np.where(constant, 0.0, (np.where(np.isnan(x), means, x) - means) / scales)
    return 1 / (1 + np.exp(-(w[0] + z @ w[1:])))


def test_fit_equals_numpy_with_gaps_and_constants(spark):
    rng = np.random.default_rng(4)
    x = rng.normal([5, -300, 0.01], [2, 90, 0.002], (500, 3))
    y = (rng.random(500) < 1 / (1 + np.exp(-(x[:, 0] - 7)))).astype(int)
    x[rng.random(x.shape) < 0.1] = np.nan
    x = np.column_stack([x, np.full(500, 3.3), np.full(500, np.nan)])
    rows = [(int(t), *[None if np.isnan(v) else float(v) for v in r]) for t, r in zip(y, x)]
    table = spark.createDataFrame(rows, "label int, a double, b double, c double, d double, e double").repartition(5)
    model = fit_logistic(table, list("abcde"), "label", 0.005)
    got = sorted(r[0] for r in table.select(model.probability()).collect())
    assert got == pytest.approx(sorted(numpy_score(x, numpy_fit(x, y, 0.005))), abs=1e-9)
    assert fit_logistic(table.where("label = 1"), ["a"], "label", 0.005) is None


def test_churn_risks_equal_numpy(spark, sf_small):
    clean = panel_cleaning.rule_cleaned_panel(spark, sf_small).toPandas().sort_values(["customer_id", "month"])
    clean["tenure"] = clean["month"] - clean["month_of_joining"] + 1
    after = clean.groupby("customer_id")[["month", "churn_value"]].shift(-1)
    x = clean[list(predictions.CHURN_FEATURES)].to_numpy(float)
    learn = ((clean["churn_value"] == 0) & (after["month"] == clean["month"] + 1)).to_numpy()
    fit = numpy_fit(x[learn], after["churn_value"].to_numpy(float)[learn], predictions.PENALTY)
    now = (after["month"].isna() & (clean["churn_value"] == 0)).to_numpy()
    want = dict(zip(zip(clean["customer_id"][now], clean["month"][now]), numpy_score(x[now], fit)))
    got = {(r["customer_id"], r["month"]): r["churn_probability"] for r in predictions.churn_risk_scores_job(spark, sf_small).collect()}
    assert got.keys() == want.keys() and got == pytest.approx(want, abs=1e-8)
    values = predictions.predictive_cltv_job(spark, sf_small).collect()
    assert {(r["customer_id"], r["month"]) for r in values} == want.keys()
    for r in values:
        assert r["predicted_cltv"] == pytest.approx(r["total_arpu"] * 0.1 / want[r["customer_id"], r["month"]], rel=1e-6)


def test_only_new_customers_get_a_potential(spark):
    rng = np.random.default_rng(9)
    names = ("loyal", "churned", "retained", "new_customer", None)
    rows = []
    for k in range(300):
        segment = names[k % 5]
        for month in (2, 1):
            rows.append((f"c{k}", month, segment, *(rng.normal(3 if segment == "loyal" and month == 1 else 0, 2, 4)).tolist(), int(rng.integers(1, 6)), 3))
    schema = "customer_id string, month int, customer_segment string, total_arpu double, total_recharge double, outgoing_call_usage double, data_usage double, satisfaction_score int, num_services int"
    got = {r[0]: r[1] for r in predictions.new_customer_potential(spark.createDataFrame(rows, schema)).collect()}
    first = [r for r in rows if r[1] == 1]
    x, segments = np.array([r[3:] for r in first], float), np.array([str(r[2]) for r in first])
    learn, new = np.isin(segments, ["loyal", "churned", "retained"]), segments == "new_customer"
    fit = numpy_fit(x[learn], (segments[learn] == "loyal").astype(float), predictions.PENALTY)
    assert got == pytest.approx(dict(zip([r[0] for r, n in zip(first, new) if n], numpy_score(x[new], fit))), abs=1e-9)
