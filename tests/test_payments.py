"""Payment loading and the rolling daily averages on hand-built feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from custlens.plans.rolling import calendar_average, daily_totals, rolling_average
from custlens.sources.transactions import quarantined_transactions, typed_transactions

SCHEMA = "transaction_id long, transaction_time timestamp, transaction_amount string"


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2021, 1, day, hour)


@pytest.fixture()
def feed(spark):
    rows = [
        (1, ts(1), "6000.00"), (2, ts(1, 23), " 418.20 "), (3, ts(2), "646.31"),
        (4, ts(3), "54.06"), (5, ts(3), "54.06"),        # id 5 repeated exactly below
        (5, ts(3), "54.06"), (6, ts(5), "-10.5"),        # refund; day 4 has no sales
        (7, None, "1.00"), (8, ts(5), None), (9, ts(5), ""), (10, ts(5), "N/A"), (11, ts(5), "12,50"),
        (12, ts(5), "1."), (13, ts(5), ".5"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_typed_and_quarantined(feed):
    typed = {r["transaction_id"]: r["transaction_amount"] for r in typed_transactions(feed).collect()}
    assert typed == {1: 6000.0, 2: 418.2, 3: 646.31, 4: 54.06, 5: 54.06, 6: -10.5}
    reasons = {r["transaction_id"]: r["reason"] for r in quarantined_transactions(feed).collect()}
    assert reasons == {7: "null_time", 8: "null_amount", 9: "bad_amount", 10: "bad_amount", 11: "bad_amount",
                       12: "bad_amount", 13: "bad_amount"}


def test_rolling_counts_rows_not_days(feed):
    out = {r["day"]: r for r in rolling_average(daily_totals(typed_transactions(feed))).collect()}
    assert out[dt.date(2021, 1, 1)]["daily_total"] == pytest.approx(6418.20)
    assert out[dt.date(2021, 1, 1)]["rolling_3day_avg"] == pytest.approx(6418.20)
    assert out[dt.date(2021, 1, 2)]["rolling_3day_avg"] == pytest.approx(3532.255)
    assert out[dt.date(2021, 1, 3)]["rolling_3day_avg"] == pytest.approx((6418.20 + 646.31 + 108.12) / 3)
    # Day 4 is missing, so day 5 averages days 2, 3 and 5.
    assert out[dt.date(2021, 1, 5)]["rolling_3day_avg"] == pytest.approx((646.31 + 108.12 - 10.5) / 3)


def test_calendar_window_skips_missing_days(feed):
    out = {r["day"]: r for r in calendar_average(daily_totals(typed_transactions(feed))).collect()}
    assert out[dt.date(2021, 1, 5)]["calendar_3day_avg"] == pytest.approx((108.12 - 10.5) / 2)
