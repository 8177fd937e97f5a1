"""Column expressions used across the jobs.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Age bands: right-closed bins over these edges, with these labels.
AGE_EDGES = (0, 18, 25, 35, 50, 65, 100)
AGE_LABELS = ("<18", "18-24", "25-34", "35-49", "50-64", "65+")

# Satisfaction bands: right-closed bins over these edges, with these labels.
SATISFACTION_EDGES = (0, 2, 3, 5)
SATISFACTION_LABELS = ("Low", "Moderate", "High")

# Two-sided 95% normal quantile.
Z_95 = 1.959964

# A plain decimal number: optional leading minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def whole_minutes_between(start_micros: Column, end_micros: Column) -> Column:
    """Floor of the elapsed minutes between two epoch-microsecond values."""
    return F.floor((end_micros - start_micros) / F.lit(MICROS_PER_MINUTE))


def bucketize(
    c: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    closed: str = "right",
) -> Column:
    """Label of the bin holding ``c``; null when outside the edges or null.

    ``closed='right'`` gives bins (e0, e1], (e1, e2], ...; ``'left'`` gives
    [e0, e1), [e1, e2), ...
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    x = col_of(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        if closed == "right":
            cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        else:
            cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band(c: str | Column = "age", closed: str = "right") -> Column:
    return bucketize(c, AGE_EDGES, AGE_LABELS, closed)


def satisfaction_band(c: str | Column = "satisfaction_score") -> Column:
    return bucketize(c, SATISFACTION_EDGES, SATISFACTION_LABELS)


def strict_sum(cols: Sequence[str | Column]) -> Column:
    """Sum in which any null operand makes the result null."""
    return reduce(lambda a, b: a + b, [col_of(c) for c in cols])


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum across columns that skips nulls; all null gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(col_of(c), F.lit(0.0)) for c in cols])


def yes_flag(c: str | Column) -> Column:
    """1 for the text 'Yes', 0 for anything else, null included."""
    return F.when(col_of(c) == F.lit("Yes"), F.lit(1)).otherwise(F.lit(0))


def parse_plain_decimal(c: str | Column) -> Column:
    """Parse text holding a plain decimal number after trimming white space.

    Returns null for anything that is not such a number, so the result can
    be used to route bad rows to a quarantine.
    """
    trimmed = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def min_max_scale(c: Column, lo: Column, hi: Column, new_min: float, new_max: float) -> Column:
    """Rescale linearly from [lo, hi] to [new_min, new_max]; null when lo equals hi."""
    span = hi - lo
    return F.when(
        span != 0,
        F.lit(float(new_min)) + F.lit(float(new_max - new_min)) * (c - lo) / span,
    )


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta function I_x(a, b), evaluated in the JVM."""
    return F.when(
        x.isNotNull() & a.isNotNull() & b.isNotNull(),
        F.call_function(
            "reflect",
            F.lit("org.apache.commons.math3.special.Beta"),
            F.lit("regularizedBeta"),
            x.cast("double"),
            a.cast("double"),
            b.cast("double"),
        ).cast("double"),
    )


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Regularized upper incomplete gamma function Q(a, x), evaluated in the JVM."""
    return F.when(
        x.isNotNull() & a.isNotNull(),
        F.call_function(
            "reflect",
            F.lit("org.apache.commons.math3.special.Gamma"),
            F.lit("regularizedGammaQ"),
            a.cast("double"),
            x.cast("double"),
        ).cast("double"),
    )
