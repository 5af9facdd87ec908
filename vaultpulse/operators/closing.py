"""Close times for daily windows and detection of late-arriving readings.

A UTC day closes when the first reading of a later day arrives. Spark's watermark advances only
between micro-batches, so the rows it drops depend on batching; this rule depends only on the data.

The daily tables have one row per calendar day regardless of fleet size, so they are safe to sort
in a single partition and to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from vaultpulse.functions.utc import DAY, floor_time


def get_daily_arrival_bounds(readings_df: DataFrame) -> DataFrame:
    """Return the first and last arrival time for each day (`window_start`)."""
    by_day = readings_df.filter("date IS NOT NULL").groupBy(
        floor_time("date", DAY).alias("window_start")
    )
    return by_day.agg(
        F.min("ingest_ts").alias("first_arrival"),
        F.max("ingest_ts").alias("last_arrival"),
    )


def with_window_close_time(arrivals_df: DataFrame) -> DataFrame:
    """Add `closed_ts` to the output of `get_daily_arrival_bounds`; it is null for the day that is still open."""
    later_days_window = Window.orderBy(desc("window_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return arrivals_df.withColumn(
        "closed_ts", F.min("first_arrival").over(later_days_window)
    )


def with_late_flag(readings_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Left join each reading to its day and set `is_late` if it arrived after that day closed."""
    windowed_df = readings_df.withColumn("window_start", floor_time("date", DAY))
    joined_df = windowed_df.join(broadcast(days_df), "window_start", "left")
    return joined_df.withColumn("is_late", expr("(ingest_ts > closed_ts) IS TRUE"))
