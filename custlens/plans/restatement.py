"""Restating customer value after late panel corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.context import saved_rows, scratch_dir, table_path
from custlens.plans.lifetime_value import CUSTOMER_SUMMARY_CTE, VALUE_CHAIN_CTE, customer_summary, score_customers, valued_panel
from custlens.plans.panel_cleaning import (
    CLEAN_PANEL_RULES_CTE,
    CORRECTED_COLUMNS,
    corrected_value,
    latest_correction_sql,
    latest_corrections,
    rule_cleaned_panel,
)
from custlens.sources.panel import PANEL_KEY, read_patches


def correct_clean_panel(clean: DataFrame, patches: DataFrame) -> DataFrame:
    """The rule-cleaned panel with the latest corrections written over its cells.

    Adds ``n_corrected_cells``, the corrections that a row got, equal values
    included. Unlike corrections of the raw extract, these are final: no
    repair looks at them again.
    """
    latest = latest_corrections(patches).select(*PANEL_KEY, *[corrected_value(c).alias(f"new_{c}") for c in CORRECTED_COLUMNS])
    given = [F.when(F.col(f"new_{c}").isNotNull(), 1).otherwise(0) for c in CORRECTED_COLUMNS]
    return (
        clean.join(latest, PANEL_KEY, "left")
        .withColumns({c: F.coalesce(f"new_{c}", c) for c in CORRECTED_COLUMNS} | {"n_corrected_cells": sum(given, F.lit(0))})
        .drop(*[f"new_{c}" for c in CORRECTED_COLUMNS])
    )


def restate_customer_value(clean: DataFrame, patches: DataFrame, out_dir: str) -> DataFrame:
    """Each customer's lifetime value and segment before and after the corrections.

    Corrections move the means, quantiles and ranges that all customers are
    measured by, so the whole summary is computed anew. Both versions are
    written under ``out_dir``, as ``before`` and ``restated``.
    """
    spark = clean.sparkSession
    corrected = saved_rows(correct_clean_panel(clean, patches), "corrected_panel")
    for name, panel in (("before", clean), ("restated", corrected.drop("n_corrected_cells"))):
        customer_summary(score_customers(valued_panel(panel, checkpoint=True))).write.mode("overwrite").parquet(f"{out_dir}/{name}")

    def version(name: str, suffix: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}").select(
            "customer_id", F.col("cltv").alias(f"cltv_{suffix}"), F.col("customer_segment").alias(f"segment_{suffix}")
        )

    cells = corrected.groupBy("customer_id").agg(F.sum("n_corrected_cells").alias("n_corrected_cells"))
    return version("before", "before").join(version("restated", "after"), "customer_id").join(cells, "customer_id").select(
        "customer_id", "cltv_before", "cltv_after", "segment_before", "segment_after", "n_corrected_cells"
    )


def restate_customer_value_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restate the values of ``subscriber_months`` by ``subscriber_patches`` (into a fresh folder by default)."""
    clean = saved_rows(rule_cleaned_panel(spark, data_dir), "rule_cleaned_panel")
    patches = read_patches(spark, table_path(data_dir, "subscriber_patches"))
    return restate_customer_value(clean, patches, out_dir or scratch_dir(spark, "restate_customer_value"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CORRECTIONS = ", ".join(f"CAST({latest_correction_sql(c, number=True)} AS DOUBLE) AS new_{c}" for c in CORRECTED_COLUMNS)
_CELLS = " + ".join(f"CASE WHEN new_{c} IS NULL THEN 0 ELSE 1 END" for c in CORRECTED_COLUMNS)
_CORRECTED = ", ".join(f"coalesce(new_{c}, {c}) AS {c}" for c in CORRECTED_COLUMNS)

RESTATE_CUSTOMER_VALUE_SQL = f"""
WITH {CLEAN_PANEL_RULES_CTE.replace("clean AS (", "rules AS (")},
news AS (SELECT s.*, {_CORRECTIONS} FROM rules s),
cells AS (SELECT customer_id, CAST(sum({_CELLS}) AS BIGINT) AS n_corrected_cells FROM news GROUP BY 1),
b AS (WITH clean AS (SELECT * FROM rules), {VALUE_CHAIN_CTE}, {CUSTOMER_SUMMARY_CTE} SELECT customer_id, cltv, customer_segment FROM summary),
a AS (
  WITH clean AS (SELECT * EXCLUDE ({", ".join(f"new_{c}" for c in CORRECTED_COLUMNS)}) REPLACE ({_CORRECTED}) FROM news),
  {VALUE_CHAIN_CTE}, {CUSTOMER_SUMMARY_CTE} SELECT customer_id, cltv, customer_segment FROM summary
)
SELECT customer_id, b.cltv AS cltv_before, a.cltv AS cltv_after, b.customer_segment AS segment_before,
  a.customer_segment AS segment_after, n_corrected_cells
FROM b JOIN a USING (customer_id) JOIN cells USING (customer_id)
"""
