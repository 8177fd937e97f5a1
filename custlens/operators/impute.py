"""Chained-equation imputation (MICE) with Bayesian ridge regressions.

Every column to impute is regressed on all the others over the rows where
it is observed, and its missing cells are replaced by the predictions;
this is repeated until the largest change of a row (sum over its cells)
falls below ``tol`` times the largest observed magnitude, or ``max_iter``
sweeps have run. Missing cells start at the column means. Each sweep fits
every column on the values of the previous sweep (a parallel, Jacobi-order
sweep), so one sweep is one pass over the data.

How it scales:

* Rows with no missing cell never change. Their Gram matrix of
  [1, x_1 .. x_d] is aggregated once.
* Each sweep reads only the incomplete rows. Inside each task numpy forms,
  for every target column, the Gram matrix of the rows where that target is
  observed; Spark sums these per-task matrices (a grouped aggregation of
  d * (d + 1) * (d + 2) / 2 numbers per task), so only d small matrices
  reach the driver, whatever the number of rows.
* The Bayesian ridge fit (MacKay's evidence updates on the eigenvalues of
  the centred Gram matrix) runs on those d x d matrices on the driver.
* The incomplete rows' starting state (key, values, missing masks) is
  written once. Each sweep replays the earlier sweeps' small coefficient
  sets on it inside the tasks, so a sweep is one pass, nothing is rewritten
  between sweeps, and the plan does not grow. The imputed values join back
  to the full rows once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.context import cut_lineage, one_row

EPS = float(np.finfo(np.float64).eps)


@dataclass
class RidgeFit:
    intercept: float
    coef: np.ndarray
    alpha: float
    lambda_: float


def bayesian_ridge_from_moments(
    n: float,
    sum_x: np.ndarray,
    sum_y: float,
    xx: np.ndarray,
    xy: np.ndarray,
    yy: float,
    max_iter: int = 300,
    tol: float = 1e-3,
    alpha_1: float = 1e-6,
    alpha_2: float = 1e-6,
    lambda_1: float = 1e-6,
    lambda_2: float = 1e-6,
) -> RidgeFit:
    """Bayesian ridge regression with intercept, from raw sums and cross-products.

    Centres the moments, then iterates the evidence updates of the noise
    precision alpha and weight precision lambda (MacKay 1992):
    w = (Sxx + lambda/alpha I)^-1 Sxy, gamma = sum(alpha e / (lambda + alpha e)),
    lambda = (gamma + 2 l1) / (w'w + 2 l2), alpha = (n - gamma + 2 a1) / (RSS + 2 a2).
    """
    mx = sum_x / n
    my = sum_y / n
    sxx = xx - n * np.outer(mx, mx)
    sxy = xy - n * mx * my
    syy = yy - n * my * my
    evals, evecs = np.linalg.eigh(sxx)
    evals = np.clip(evals, 0.0, None)
    proj = evecs.T @ sxy
    alpha = 1.0 / (syy / n + EPS)
    lam = 1.0

    def solve(alpha: float, lam: float):
        w = evecs @ (proj / (evals + lam / alpha))
        rss = max(syy - 2.0 * w @ sxy + w @ sxx @ w, 0.0)
        return w, rss

    coef_old = None
    for it in range(max_iter):
        w, rss = solve(alpha, lam)
        gamma = float(np.sum(alpha * evals / (lam + alpha * evals)))
        lam = (gamma + 2 * lambda_1) / (float(w @ w) + 2 * lambda_2)
        alpha = (n - gamma + 2 * alpha_1) / (rss + 2 * alpha_2)
        if coef_old is not None and float(np.sum(np.abs(coef_old - w))) < tol:
            break
        coef_old = w
    w, _ = solve(alpha, lam)
    return RidgeFit(intercept=float(my - mx @ w), coef=w, alpha=alpha, lambda_=lam)


Fits = dict[int, tuple[float, np.ndarray]]


def _apply_fits(x: np.ndarray, missing: np.ndarray, fits: Fits) -> np.ndarray:
    """One sweep: replace missing cells column by column, each predicted from the columns updated before it.

    Predicting all columns from the previous sweep instead can diverge.
    """
    d = x.shape[1]
    new = x.copy()
    for j, (intercept, coef) in fits.items():
        others = [k for k in range(d) if k != j]
        rows = missing[:, j]
        if rows.any():
            new[rows, j] = intercept + new[np.ix_(rows, others)] @ coef
    return new


def _replay(x: np.ndarray, missing: np.ndarray, history: list[Fits]) -> tuple[np.ndarray, np.ndarray]:
    """Values after all sweeps in ``history`` and after all but the last one."""
    prev = x
    for fits in history:
        prev, x = x, _apply_fits(x, missing, fits)
    return x, prev


def _gram_pass(d: int, history: list[Fits] | None):
    """Per-task Gram matrices of [1, x] over rows where each target is observed.

    With ``history`` (incomplete rows), the task first replays the earlier
    sweeps from the starting values, then emits, for every target column,
    the upper triangle of its Gram matrix as long rows (target, a, b, value),
    plus one row (target = -2) with the task's largest change of a row in
    the last sweep. Without it (complete rows) a single matrix (target = -1)
    is emitted.
    """
    iu = np.triu_indices(d + 1)
    per_target = history is not None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = np.zeros((d if per_target else 1, d + 1, d + 1))
        max_change = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_x"]).astype(float)
            if per_target:
                missing = np.stack(pdf["_m"]).astype(bool)
                x, prev = _replay(x, missing, history)
                change = np.abs(x - prev).sum(axis=1)
                max_change = max(max_change, float(np.max(change)))
                z = np.hstack([np.ones((len(x), 1)), x])
                for j in range(d):
                    zj = z[~missing[:, j]]
                    grams[j] += zj.T @ zj
            else:
                z = np.hstack([np.ones((len(x), 1)), x])
                grams[0] += z.T @ z
        rows_t, rows_a, rows_b, vals = [], [], [], []
        for j in range(grams.shape[0]):
            rows_t.append(np.full(len(iu[0]), j if per_target else -1))
            rows_a.append(iu[0])
            rows_b.append(iu[1])
            vals.append(grams[j][iu])
        out = pd.DataFrame(
            {
                "target": np.concatenate(rows_t).astype("int32"),
                "a": np.concatenate(rows_a).astype("int32"),
                "b": np.concatenate(rows_b).astype("int32"),
                "value": np.concatenate(vals),
            }
        )
        extra = pd.DataFrame({"target": [-2], "a": [0], "b": [0], "value": [max_change]}).astype(
            {"target": "int32", "a": "int32", "b": "int32"}
        )
        yield pd.concat([out, extra], ignore_index=True)

    return run


def _collect_grams(df: DataFrame, d: int, history: list[Fits] | None) -> tuple[dict[int, np.ndarray], float]:
    summed = (
        df.mapInPandas(_gram_pass(d, history), "target int, a int, b int, value double")
        .groupBy("target", "a", "b")
        .agg(F.sum("value").alias("value"), F.max("value").alias("peak"))
    )
    rows = summed.collect()
    grams: dict[int, np.ndarray] = {}
    max_change = 0.0
    for r in rows:
        if r["target"] == -2:
            max_change = max(max_change, r["peak"] or 0.0)
            continue
        g = grams.setdefault(r["target"], np.zeros((d + 1, d + 1)))
        g[r["a"], r["b"]] = r["value"]
        g[r["b"], r["a"]] = r["value"]
    return grams, max_change


def _final_values(cols: Sequence[str], history: list[Fits]):
    """Replay every sweep on each task's rows and return the imputed values."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf.drop(columns=["_x", "_m"])
            if pdf.empty:
                yield out.assign(**{c: np.zeros(0) for c in cols})
                continue
            x, _ = _replay(np.stack(pdf["_x"]).astype(float), np.stack(pdf["_m"]).astype(bool), history)
            for j, c in enumerate(cols):
                out[c] = x[:, j]
            yield out

    return run


def iterative_impute(
    df: DataFrame,
    cols: Sequence[str],
    key: Sequence[str],
    where: F.Column | None = None,
    max_iter: int = 10,
    tol: float = 1e-3,
) -> DataFrame:
    """Impute the nulls of ``cols`` by chained Bayesian ridge regressions.

    ``key`` identifies rows. Only rows matching ``where`` (all rows by
    default) take part in the fit and are imputed; other rows pass through
    unchanged. Observed cells never change. Returns all rows and columns of
    ``df``.
    """
    cols = list(cols)
    key = list(key)
    d = len(cols)
    if d == 0:
        return df
    scope = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    # One test of an array: a long chain of null tests multiplies in the optimizer.
    values = F.array(*[F.col(c).cast("double") for c in cols])
    any_missing = F.exists(values, lambda x: x.isNull())
    base = df.withColumn("_scope", scope).withColumn("_incomplete", F.col("_scope") & any_missing)
    untouched = base.where(~F.col("_incomplete")).drop("_scope", "_incomplete")
    incomplete = base.where(F.col("_incomplete")).drop("_scope", "_incomplete")
    fit_rows = base.where(F.col("_scope"))
    complete = base.where(F.col("_scope") & ~F.col("_incomplete"))

    stats = one_row(
        fit_rows.agg(
            *[F.avg(c).alias(f"mean{j}") for j, c in enumerate(cols)],
            *[F.max(F.abs(c)).alias(f"absmax{j}") for j, c in enumerate(cols)],
        )
    )
    means = [stats[f"mean{j}"] if stats[f"mean{j}"] is not None else 0.0 for j in range(d)]
    scale = max((stats[f"absmax{j}"] or 0.0) for j in range(d))
    threshold = tol * scale

    complete_grams, _ = _collect_grams(
        complete.select(values.alias("_x")), d, None
    )
    g_complete = complete_grams.get(-1, np.zeros((d + 1, d + 1)))

    # Narrow starting state, written once: the key, the starting values
    # (observed or column mean) and the missing masks. Each sweep replays the
    # earlier sweeps' small coefficient sets on it inside the tasks, so a
    # sweep is a single pass and nothing is rewritten between sweeps.
    state = cut_lineage(
        incomplete.select(
            *key,
            F.zip_with(values, F.array(*[F.lit(float(m)) for m in means]), lambda x, mean: F.coalesce(x, mean)).alias("_x"),
            F.transform(values, lambda x: x.isNull()).alias("_m"),
        )
    )
    view = state.select("_x", "_m")

    history: list[Fits] = []
    for sweep in range(max_iter + 1):
        grams, max_change = _collect_grams(view, d, history)
        if sweep == max_iter or (sweep > 0 and max_change < threshold):
            break
        fits: Fits = {}
        for j in range(d):
            g = g_complete + grams.get(j, np.zeros((d + 1, d + 1)))
            n = g[0, 0]
            if n < 2:
                continue
            idx = [k + 1 for k in range(d) if k != j]
            fit = bayesian_ridge_from_moments(
                n=n,
                sum_x=g[0, idx],
                sum_y=g[0, j + 1],
                xx=g[np.ix_(idx, idx)],
                xy=g[idx, j + 1],
                yy=g[j + 1, j + 1],
            )
            fits[j] = (fit.intercept, fit.coef)
        history.append(fits)

    out_schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema.fields if f.name in key),
                            *(f"`{c}` double" for c in cols)])
    state = state.mapInPandas(_final_values(cols, history), out_schema)
    imputed = incomplete.drop(*cols).join(state.select(*key, *cols), key)
    return untouched.unionByName(imputed.select(*untouched.columns))
