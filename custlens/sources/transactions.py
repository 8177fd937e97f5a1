"""The raw payment feed: typed reading, validation and loading.

Amounts arrive as text. A row is valid when its time is present and its
amount, with surrounding white space removed, is a plain decimal number;
refunds are negative. Rows sharing ``transaction_id`` are exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.context import scratch_dir, table_path
from custlens.functions.columns import parse_plain_decimal

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_time", T.TimestampType()),
        T.StructField("transaction_amount", T.StringType()),
    ]
)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)


def with_validation(raw: DataFrame) -> DataFrame:
    """Adds the parsed ``amount`` and a ``reason`` that is null on valid rows.

    The time is checked first, then a missing amount, then its format.
    """
    amount = parse_plain_decimal("transaction_amount")
    text = F.col("transaction_amount")
    reason = (
        F.when(F.col("transaction_time").isNull(), F.lit("null_time"))
        .when(text.isNull(), F.lit("null_amount"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    return raw.withColumn("amount", amount).withColumn("reason", reason)


def typed_transactions(raw: DataFrame) -> DataFrame:
    """One row per valid ``transaction_id`` with the amount as a number.

    Repeats are exact copies, so any copy serves; Spark drops them with a
    map-side combine before the shuffle.
    """
    checked = with_validation(raw).where(F.col("reason").isNull())
    return checked.select(
        "transaction_id", "transaction_time", F.col("amount").alias("transaction_amount")
    ).dropDuplicates(["transaction_id"])


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    return with_validation(raw).where(F.col("reason").isNotNull()).select(
        "transaction_id", "transaction_time", "transaction_amount", "reason"
    )


def load_transactions(raw: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed table and the quarantine, replacing earlier runs."""
    typed_transactions(raw).write.mode("overwrite").parquet(typed_path)
    quarantined_transactions(raw).write.mode("overwrite").parquet(quarantine_path)
    return raw.sparkSession.read.parquet(typed_path)


def load_transactions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ``transactions`` from ``data_dir`` into ``out_dir`` (a fresh folder by default)."""
    out_dir = out_dir or scratch_dir(spark, "load_transactions")
    raw = read_transactions(spark, table_path(data_dir, "transactions"))
    return load_transactions(raw, f"{out_dir}/transactions_typed", f"{out_dir}/transactions_quarantine")


# Reference SQL (DuckDB): valid payments, one row per id, amount parsed.
VALID_TRANSACTIONS_CTE = r"""
tx AS (
  SELECT DISTINCT transaction_id, transaction_time,
    CAST(regexp_replace(transaction_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) AS transaction_amount
  FROM transactions
  WHERE transaction_time IS NOT NULL
    AND regexp_full_match(regexp_replace(transaction_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
)"""

TYPED_TRANSACTIONS_SQL = f"""
WITH {VALID_TRANSACTIONS_CTE}
SELECT transaction_id, transaction_time, transaction_amount FROM tx
"""
