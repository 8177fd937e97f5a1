"""Queries whose result cannot be stated in SQL, checked against brute force or properties."""

from __future__ import annotations

import time

import numpy as np
import pytest

from custlens.plans import lifetime_value, panel_cleaning, panel_profile
from custlens.plans.panel_profile import QUANTILE_COLUMNS
from tests.oracle import run_sql


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not available")
    return path


def test_approx_quantiles_are_values_within_rank_bound(spark, data_dir):
    panel = panel_cleaning.raw_panel(spark, data_dir)
    got = panel_profile.approx_quantile_table_job(spark, data_dir).collect()
    values = {c: np.sort(np.array([r[c] for r in panel.select(c).collect() if r[c] is not None])) for c in QUANTILE_COLUMNS}
    for r in got:
        v = values[r["column_name"]]
        assert r["n"] == len(v)
        if not len(v):
            assert r["value"] is None
            continue
        assert r["value"] in set(v.tolist())
        lo = np.searchsorted(v, r["value"], side="left")
        hi = np.searchsorted(v, r["value"], side="right")
        target = r["p"] * len(v)
        assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def _by_key(df, cols):
    return {(r["customer_id"], r["month"]): r for r in df.select("customer_id", "month", *cols).collect()}


def test_usage_imputation_fills_only_gaps(spark, data_dir):
    clean = panel_cleaning.rule_cleaned_panel(spark, data_dir)
    cols = panel_cleaning.columns_to_impute(clean)
    before = _by_key(clean, cols)
    after = _by_key(panel_cleaning.impute_panel_usage_job(spark, data_dir), cols)
    assert before.keys() == after.keys()
    for k, row in before.items():
        for c in cols:
            if row[c] is None:
                assert after[k][c] is not None and np.isfinite(after[k][c])
            else:
                assert after[k][c] == row[c]


def test_arpu_imputation_only_where_it_applies(spark, data_dir):
    cols = ["arpu_4g", "arpu_5g", "data_arpu_applicable"]
    before = _by_key(panel_cleaning.rule_cleaned_panel(spark, data_dir), cols)
    after = _by_key(panel_cleaning.impute_panel_arpu_job(spark, data_dir), cols)
    assert before.keys() == after.keys()
    for k, row in before.items():
        for c in ("arpu_4g", "arpu_5g"):
            if row[c] is not None:
                assert after[k][c] == row[c]
            elif row["data_arpu_applicable"]:
                assert after[k][c] is not None
            else:
                assert after[k][c] is None


def test_full_cleaning_and_value_job(spark, data_dir):
    started = time.monotonic()
    full = panel_cleaning.clean_panel_full_job(spark, data_dir)
    keys = run_sql("SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, month FROM subscriber_months)", data_dir)
    assert full.count() == int(keys.n[0])
    # The tables are tiny; planning the imputation used to take minutes.
    assert time.monotonic() - started < 120
    nulls = {c: full.where(full[c].isNull()).count() for c in ("total_rech_amt", "total_rech_data", "fb_user", "arpu_4g")}
    assert nulls == {"total_rech_amt": 0, "total_rech_data": 0, "fb_user": 0, "arpu_4g": 0}
    summary = lifetime_value.cltv_end_to_end_job(spark, data_dir)
    assert summary.count() == summary.select("customer_id").distinct().count() > 0
    segments = {r[0] for r in summary.select("customer_segment").distinct().collect()}
    assert segments <= {"new_customer", "churned_within_6_months", "loyal", "churned", "retained", None}
