"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from custlens.plans import (
    panel_statistics,
)
from tests.oracle import assert_matches_sql

# Tests whose p-values have no SQL: the statistics are compared, p-values are
# checked against known table values in test_statistics.
STATISTICS_ONLY = [
    ("welch_t_tests", panel_statistics.welch_t_tests_job, panel_statistics.WELCH_STATISTICS_SQL, ["p_value"]),
    ("chi_square_tests", panel_statistics.chi_square_tests_job, panel_statistics.CHI_SQUARE_STATISTICS_SQL,
     ["p_value", "significant"]),
    ("anova_tests", panel_statistics.anova_tests_job, panel_statistics.ANOVA_STATISTICS_SQL, ["p_value"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not available")
    return path


@pytest.mark.parametrize("name,job,sql,drop", STATISTICS_ONLY, ids=[c[0] for c in STATISTICS_ONLY])
def test_statistics_match_reference_sql(spark, data_dir, name, job, sql, drop):
    assert_matches_sql(job(spark, data_dir).drop(*drop), sql, data_dir)
