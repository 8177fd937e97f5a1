"""File round trips keep types, text ids and nulls."""

from __future__ import annotations

import datetime as dt

from custlens.sources.files import append_rows, read_csv, save_table, write_csv

SCHEMA = "event_id long, anonymous_id string, event_time timestamp, url string"


def test_csv_round_trip_keeps_text_ids_and_nulls(spark, tmp_path):
    rows = [(1, "000123", dt.datetime(2022, 1, 1, 10, 0), "https://example.com/"), (2, "456", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv(spark, str(tmp_path / "csv"))
    assert dict(inferred.dtypes)["anonymous_id"] == "int"


def test_save_and_append(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", dt.datetime(2022, 1, 1), "/")], SCHEMA)
    path = str(tmp_path / "t")
    assert save_table(df, path).count() == 1
    append_rows(df, path)
    assert spark.read.parquet(path).count() == 2
    assert save_table(df, path).count() == 1
