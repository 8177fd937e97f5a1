"""Structured Streaming over the pageview feed.

``closed_sessions`` sessionizes a pageview stream with bounded lateness:
events are de-duplicated on their id within the lateness allowance, and a
session window per visitor closes once the watermark has passed its last
event plus the inactivity gap, so each session is appended exactly once and
never revised. Events later than the allowance are dropped by the watermark.

``start_pageview_load`` ingests the feed into the clean pageview table. Each
micro-batch writes the ids that no earlier one wrote, with the values and
ingestion time of their first arrival. What was written before is looked up in
the clean table itself, where the micro-batch's ids lie, so the stream keeps no
state that grows with the feed. Invalid rows go to a quarantine with a reason.
Both sinks are checkpointed; the clean table is written per micro-batch id, so a
replayed micro-batch rewrites the same files.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custlens.context import list_names
from custlens.plans.session_store import within_ranges
from custlens.sources.pageviews import CLEAN_COLUMNS, PAGEVIEW_SCHEMA, dedupe_events, invalid_reason, is_valid

# The 30-minute rule as a session-window gap: events at most this far apart
# stay in one session, so a gap of 30 whole minutes or more starts a new one.
SESSION_GAP = "1799999999 microseconds"
LATENESS = "4 days"


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Number of state-store partitions for streams started in this block.

    A stream copies the session settings when it starts and keeps this
    number for the life of its checkpoint, so the setting is restored at once.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def pageview_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of pageview Parquet files as a stream, in arrival order."""
    reader = spark.readStream.schema(PAGEVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def closed_sessions(stream: DataFrame, gap: str = SESSION_GAP, lateness: str = LATENESS) -> DataFrame:
    """One row per closed session: visitor, first and last event time, events."""
    events = (
        stream.where(is_valid())
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    sessions = events.groupBy(F.session_window("event_time", gap).alias("w"), "anonymous_id").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return sessions.select("anonymous_id", "session_start", "session_end", "n_events")


def start_session_stream(
    stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    state_partitions: int | None = None,
    **kwargs,
) -> StreamingQuery:
    """Append closed sessions to a Parquet table, checkpointed for restarts.

    ``state_partitions`` sets the number of state-store partitions on the
    first start (later restarts keep the checkpoint's number).
    """
    writer = (
        closed_sessions(stream, **kwargs)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_partitions(stream.sparkSession, state_partitions):
        return writer.start()


def _write_first_arrivals(clean_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = dedupe_events(batch)
        numbers = [int(name.removeprefix("batch_id=")) for name in list_names(spark, clean_path) if name.startswith("batch_id=")]
        # A replayed micro-batch may find its own files.
        earlier = [f"{clean_path}/batch_id={n}" for n in numbers if n < batch_id]
        if earlier:
            written = spark.read.schema(PAGEVIEW_SCHEMA).parquet(*earlier).where(within_ranges(batch))
            first = first.join(written, "event_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")

    return write


def start_pageview_load(
    stream: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the clean-table and quarantine streams; returns both queries."""
    clean_writer = (
        stream.where(is_valid())
        .writeStream
        .foreachBatch(_write_first_arrivals(clean_path))
        .option("checkpointLocation", f"{checkpoint_root}/clean")
    )
    quarantine_writer = (
        stream.where(~is_valid())
        .withColumn("reason", invalid_reason())
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
    )
    queries = []
    for w in (clean_writer, quarantine_writer):
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def read_clean_table(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean pageview table written by ``start_pageview_load``."""
    return spark.read.schema(PAGEVIEW_SCHEMA).parquet(clean_path).select(*CLEAN_COLUMNS)
