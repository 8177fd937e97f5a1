"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. A local session
    without the setting gets a fresh folder of its own, so that tests and
    notebooks run without configuration.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="custlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a plan that reads it.

    Used where iterative jobs would otherwise grow their plans without bound.
    Reliable checkpoints survive the loss of executors.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def saved_rows(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and return a plan that reads it.

    Like ``cut_lineage``, for rows that several steps read: each of them then
    reads only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Deal ``df`` out by ``keys`` to as many tasks as ``spark.sql.shuffle.partitions`` says, or to ``partitions``.

    This number is kept. Otherwise adaptive execution joins partitions up to a
    size on disk, and rows that compress well then take many times that size in
    the memory of one task that sorts them. For tables that are known to be
    small, ``partitions=0`` leaves the number to adaptive execution.
    """
    if partitions == 0:
        return df.repartition(*keys)
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def one_row(agg: DataFrame) -> dict:
    """Fetch a global aggregate (exactly one row, a handful of scalars) as a dict.

    Used for fitted parameters such as ranges, means and quantiles: the size
    is fixed by the aggregate, not by the data.
    """
    rows = agg.take(2)
    if len(rows) != 1:
        raise ValueError("expected a one-row aggregate")
    return rows[0].asDict()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder on any Hadoop-compatible file system; empty if it is absent."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create (or replace) an empty marker file on any Hadoop-compatible file system."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()
