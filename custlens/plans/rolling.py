"""Daily payment totals and their trailing averages.

The daily roll-up is a partial/final aggregation, so the data shrinks to one
row per day before anything is ordered. Only that day table, whose size is
bounded by the calendar and not by the feed, is put in one ordered window.
The rolling value for one date is computed over the whole series first and
filtered afterwards, never by pre-filtering to the target date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.context import table_path
from custlens.functions.columns import utc_day
from custlens.sources.transactions import (
    VALID_TRANSACTIONS_CTE,
    read_transactions,
    typed_transactions,
)


def daily_totals(tx: DataFrame, ts: str = "transaction_time", amount: str = "transaction_amount") -> DataFrame:
    """Sum of amounts per UTC day, refunds included."""
    return tx.groupBy(utc_day(ts).alias("day")).agg(F.sum(amount).alias("daily_total"))


def rolling_average(daily: DataFrame, n: int = 3, out: str = "rolling_3day_avg") -> DataFrame:
    """Mean over this row and the ``n - 1`` preceding rows in day order.

    Counts rows, not calendar days: a day without rows stretches the window.
    """
    w = Window.orderBy("day").rowsBetween(1 - n, 0)
    return daily.withColumn(out, F.avg("daily_total").over(w))


def calendar_average(daily: DataFrame, n: int = 3, out: str = "calendar_3day_avg") -> DataFrame:
    """Mean over the days d-n+1 .. d that have rows; missing days are left out."""
    day_no = F.unix_date(F.col("day"))
    w = Window.orderBy(day_no).rangeBetween(1 - n, 0)
    return daily.withColumn(out, F.avg("daily_total").over(w))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_transactions(read_transactions(spark, table_path(data_dir, "transactions")))


def rolling_daily_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_average(daily_totals(_typed(spark, data_dir))).select(
        "day", "daily_total", "rolling_3day_avg"
    )


TARGET_DAY = dt.date(2025, 3, 31)


def rolling_average_on_date_job(spark: SparkSession, data_dir: str, day: dt.date = TARGET_DAY) -> DataFrame:
    series = rolling_average(daily_totals(_typed(spark, data_dir)))
    return series.where(F.col("day") == F.lit(day)).select("day", "rolling_3day_avg")


def rolling_calendar_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_average(daily_totals(_typed(spark, data_dir))).select(
        "day", "daily_total", "calendar_3day_avg"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_TOTALS_CTE = """
daily AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(transaction_time) / 86400000000) AS INTEGER) AS day,
    sum(transaction_amount) AS daily_total
  FROM tx GROUP BY 1
)"""

ROLLING_DAILY_AVERAGE_SQL = f"""
WITH {VALID_TRANSACTIONS_CTE}, {DAILY_TOTALS_CTE}
SELECT day, daily_total,
  avg(daily_total) OVER (ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3day_avg
FROM daily
"""

ROLLING_AVERAGE_ON_DATE_SQL = f"""
WITH {VALID_TRANSACTIONS_CTE}, {DAILY_TOTALS_CTE},
r AS (
  SELECT day, avg(daily_total) OVER (ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3day_avg
  FROM daily
)
SELECT day, rolling_3day_avg FROM r WHERE day = DATE '{TARGET_DAY.isoformat()}'
"""

ROLLING_CALENDAR_AVERAGE_SQL = f"""
WITH {VALID_TRANSACTIONS_CTE}, {DAILY_TOTALS_CTE}
SELECT day, daily_total,
  avg(daily_total) OVER (ORDER BY day RANGE BETWEEN INTERVAL 2 DAY PRECEDING AND CURRENT ROW) AS calendar_3day_avg
FROM daily
"""
