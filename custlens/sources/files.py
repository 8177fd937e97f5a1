"""Reading and writing tables as files.

CSV inputs are read with a header and, preferably, a declared schema (so
ids with leading zeros stay text); an empty field is null. Tables handed
from one job to the next are written as Parquet, replacing earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header; without ``schema`` the types are inferred."""
    reader = spark.read.option("header", True).option("nullValue", "").option("emptyValue", None)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, replacing earlier output; null is written as an empty field."""
    df.write.mode("overwrite").option("header", True).csv(path)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (full overwrite) and return a DataFrame reading it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it if needed."""
    df.write.mode("append").parquet(path)
