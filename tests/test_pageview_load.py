"""Loading the pageview feed, in one run and as a stream."""

from __future__ import annotations

import datetime as dt
import os
from custlens.streaming.pageviews import pageview_stream, read_clean_table, start_pageview_load

FEED = "event_id long, anonymous_id string, event_time timestamp, url string, ingested_at timestamp"
START = dt.datetime(2025, 3, 3)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_stream_writes_each_event_once_and_keeps_no_state(spark, tmp_path):
    source, clean, quarantine, checkpoint = (str(tmp_path / name) for name in ("feed", "clean", "quarantine", "checkpoint"))
    first = [(1, "a", at(0), "/", at(2)), (1, "a", at(0), "/", at(1)), (2, None, at(0), "/", at(1)), (900, "b", at(5), "/", at(6))]
    second = [(1, "a", at(0), "/", at(3000)), (3, "b", at(7), "/x", at(3000)), (900, "b", at(5), "/", at(3001))]

    for rows in (first, second):
        # The second start goes on where the first one stopped.
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(source)
        for query in start_pageview_load(pageview_stream(spark, source), clean, quarantine, checkpoint):
            query.awaitTermination()
    got = sorted(tuple(r) for r in read_clean_table(spark, clean).collect())
    assert got == [(1, "a", at(0), "/", at(1)), (3, "b", at(7), "/x", at(3000)), (900, "b", at(5), "/", at(6))]
    assert [r["reason"] for r in spark.read.parquet(quarantine).collect()] == ["null_anonymous_id"]
    assert not os.path.exists(f"{checkpoint}/clean/state")
