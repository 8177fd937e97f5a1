"""Chained-equation imputation against an independent numpy calculation."""

from __future__ import annotations

import numpy as np
import pytest

from custlens.operators.impute import bayesian_ridge_from_moments, iterative_impute


def bayesian_ridge_direct(x: np.ndarray, y: np.ndarray, iters: int = 300, tol: float = 1e-3):
    """Evidence-maximising ridge on explicit rows (SVD of the centred design)."""
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    n = len(y)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    ev = s ** 2
    alpha, lam = 1.0 / (np.var(yc) + np.finfo(float).eps), 1.0
    old = None
    for _ in range(iters):
        w = np.linalg.solve(xc.T @ xc + (lam / alpha) * np.eye(x.shape[1]), xc.T @ yc)
        rss = float(np.sum((yc - xc @ w) ** 2))
        gamma = float(np.sum(alpha * ev / (lam + alpha * ev)))
        lam = (gamma + 2e-6) / (float(w @ w) + 2e-6)
        alpha = (n - gamma + 2e-6) / (rss + 2e-6)
        if old is not None and np.sum(np.abs(old - w)) < tol:
            break
        old = w
    w = np.linalg.solve(xc.T @ xc + (lam / alpha) * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ w, w


def test_ridge_from_moments_matches_rows():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=200)
    z = np.hstack([np.ones((200, 1)), x])
    g = z.T @ z
    fit = bayesian_ridge_from_moments(200, g[0, 1:], y.sum(), g[1:, 1:], x.T @ y, float(y @ y))
    b0, w = bayesian_ridge_direct(x, y)
    assert fit.intercept == pytest.approx(b0, rel=1e-6)
    assert fit.coef == pytest.approx(w, rel=1e-6)


def numpy_mice(x: np.ndarray, sweeps: int, tol: float = 1e-3) -> np.ndarray:
    """Chained equations on a dense matrix with NaN gaps: fits on the last sweep, columns updated in turn."""
    miss = np.isnan(x)
    filled = np.where(miss, np.nanmean(x, axis=0), x)
    limit = tol * np.nanmax(np.abs(x))
    prev = filled.copy()
    for sweep in range(sweeps):
        if sweep > 0 and np.max(np.abs(filled - prev).sum(axis=1)) < limit:
            break
        new = filled.copy()
        for j in range(x.shape[1]):
            others = [k for k in range(x.shape[1]) if k != j]
            obs = ~miss[:, j]
            b0, w = bayesian_ridge_direct(filled[obs][:, others], filled[obs, j])
            pred = b0 + new[:, others] @ w
            new[miss[:, j], j] = pred[miss[:, j]]
        prev, filled = filled, new
    return filled


def test_imputation_matches_numpy_and_keeps_observed_cells(spark):
    rng = np.random.default_rng(11)
    n = 300
    a = rng.normal(10, 2, n)
    b = 3 * a + rng.normal(0, 1, n)
    c = -a + 0.5 * b + rng.normal(0, 1, n)
    x = np.column_stack([a, b, c])
    x[rng.random((n, 3)) < 0.15] = np.nan
    x[0] = np.nan  # a row with every cell missing
    rows = [(i, *[None if np.isnan(v) else float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    out = {r["id"]: r for r in iterative_impute(df, ["a", "b", "c"], ["id"], max_iter=10).collect()}
    want = numpy_mice(x, sweeps=10)
    got = np.array([[out[i]["a"], out[i]["b"], out[i]["c"]] for i in range(n)])
    observed = ~np.isnan(x)
    assert np.array_equal(got[observed], x[observed])
    assert got == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_rows_outside_scope_are_untouched(spark):
    from pyspark.sql import functions as F

    rows = [(1, 1.0, 2.0, True), (2, None, 4.0, True), (3, 3.0, 6.0, True), (4, None, 8.0, False), (5, 2.0, 4.1, True)]
    df = spark.createDataFrame(rows, "id long, a double, b double, ok boolean")
    out = {r["id"]: r for r in iterative_impute(df, ["a", "b"], ["id"], where=F.col("ok")).collect()}
    assert out[4]["a"] is None and out[2]["a"] is not None
    assert len(out) == 5


def test_negatively_correlated_columns_beat_the_mean(spark):
    rng = np.random.default_rng(3)
    cov = np.full((4, 4), -0.31 * 100) + np.eye(4) * 131
    full = rng.multivariate_normal(np.full(4, 50.0), cov, 2000)
    gaps = rng.random(full.shape) < [0.15, 0.15, 0.15, 0.0]
    rows = [(i, *[None if g else float(v) for v, g in zip(r, m)]) for i, (r, m) in enumerate(zip(full, gaps))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    got = {r["id"]: r for r in iterative_impute(df, ["a", "b", "c", "d"], ["id"]).collect()}
    filled = np.array([[got[i][c] for c in "abcd"] for i in range(len(full))])
    means = np.nanmean(np.where(gaps, np.nan, full), axis=0)
    error = np.sqrt(np.mean((filled - full)[gaps] ** 2))
    assert error < np.sqrt(np.mean((means - full)[gaps] ** 2))


def test_many_columns_plan_quickly(spark, tmp_path):
    columns = [f"c{j}" for j in range(30)]
    rng = np.random.default_rng(5)
    rows = [(i, *[None if rng.random() < 0.05 else float(v) for v in rng.normal(size=30)]) for i in range(300)]
    spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in columns)).write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide"))
    out = iterative_impute(wide, columns, ["id"], max_iter=2)
    assert out.where(" or ".join(f"{c} is null" for c in columns)).count() == 0
