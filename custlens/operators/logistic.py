"""Logistic regression over a whole table, fitted by Newton steps.

Every step is one pass: the tasks sum their rows' gradients and curvatures, a
grouped aggregation adds those up, and only one small matrix reaches the driver,
whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.context import one_row, saved_rows

MAX_STEPS = 100
#: Stop when no weight moves further than this.
TOLERANCE = 1e-11


@dataclass(frozen=True)
class LogisticModel:
    """Weights of standardised features, and the figures that standardise them."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    intercept: float
    weights: tuple[float, ...]

    def probability(self) -> Column:
        """The chance of label 1 for a row; null features count as average."""
        margin = F.lit(self.intercept)
        for x, weight in zip(_standardised(self.features, self.means, self.scales), self.weights):
            margin = margin + x * F.lit(weight)
        return 1 / (1 + F.exp(-margin))


def _standardised(features: Sequence[str], means: Sequence[float], scales: Sequence[float]) -> list[Column]:
    """Centred features in units of their deviation; constant ones are 0."""
    return [
        (F.coalesce(F.col(c).cast("double"), F.lit(m)) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        for c, m, s in zip(features, means, scales)
    ]


def _sums(weights: np.ndarray):
    """Per task: its loss, gradient and curvature as numbered figures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(weights)
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            y = batch.column("y").to_numpy(zero_copy_only=False)
            x = np.column_stack([np.ones(len(y)), *[c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]])
            margin = x @ weights
            p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
            loss = (np.logaddexp(0, margin) - y * margin).sum()
            total += np.concatenate([[loss], x.T @ (p - y), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    return run


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str, penalty: float) -> LogisticModel | None:
    """Weights that minimise the mean log loss plus ``penalty`` times the sum of their squares.

    The intercept is not penalised. Null features take the mean of the others,
    and all are standardised over ``rows``. Returns None if the label (0 or 1)
    has fewer than two values.
    """
    rows = saved_rows(rows.select(F.col(label).cast("double").alias("y"), *[F.col(c).cast("double").alias(c) for c in features]), "logistic_rows")
    stats = one_row(
        rows.agg(
            F.count("*").alias("n"), F.count_distinct("y").alias("labels"),
            *[F.avg(c).alias(f"mean_{c}") for c in features],
            *[(F.var_pop(c) * F.count(c) / F.count("*")).alias(f"var_{c}") for c in features],
            *[(F.min(c) == F.max(c)).alias(f"same_{c}") for c in features],
        )
    )
    if stats["labels"] < 2:
        return None
    means = [stats[f"mean_{c}"] or 0.0 for c in features]
    scales = [0.0 if stats[f"same_{c}"] in (True, None) else stats[f"var_{c}"] ** 0.5 for c in features]
    ready = rows.select("y", *[x.alias(f"x{k}") for k, x in enumerate(_standardised(features, means, scales))])

    size = len(features) + 1
    penalties = np.array([0.0] + [2 * penalty] * len(features))
    weights, step, lowest = np.zeros(size), np.zeros(size), np.inf
    for _ in range(MAX_STEPS):
        summed = ready.mapInArrow(_sums(weights), "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        figures = np.array([r["value"] for r in sorted(summed.collect())]) / stats["n"]
        loss = figures[0] + (penalties * weights**2).sum() / 2
        if loss > lowest + 1e-12:
            # The step went too far.
            step = step / 2
            weights = weights - step
            continue
        lowest = loss
        gradient = figures[1 : 1 + size] + penalties * weights
        # A feature that is 0 everywhere has no curvature of its own without a penalty.
        step = -np.linalg.lstsq(figures[1 + size :].reshape(size, size) + np.diag(penalties), gradient, rcond=None)[0]
        weights = weights + step
        if np.abs(step).max() < TOLERANCE:
            break
    return LogisticModel(tuple(features), tuple(means), tuple(scales), float(weights[0]), tuple(weights[1:].tolist()))
