"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("pageviews", "visitor_aliases", "transactions", "subscriber_months", "subscriber_patches")


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (bool,)):
        return v
    if isinstance(v, int):
        return v
    if v is pd.NA:
        return None
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, sorted(
        (tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr
    )


def rows_of_pandas(pdf, cols, digits=6):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is not None and not isinstance(v, (list, tuple, str)) and not hasattr(v, "tolist"):
                try:
                    if pd.isna(v):
                        v = None
                except (TypeError, ValueError):
                    pass
            if hasattr(v, "item") and not hasattr(v, "tolist") is False and getattr(v, "ndim", 1) == 0:
                v = v.item()
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6):
    cols, got = rows_of_spark(df, digits)
    expected_pdf = run_sql(sql, data_dir)
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    want = rows_of_pandas(expected_pdf, cols, digits)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _close(a, b, digits), (a, b)


def _close(a, b, digits):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
            if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=10 ** (-digits + 1)):
                return False
        elif x != y:
            return False
    return True
