"""Ingestion throughput and lateness metrics, used to size the streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    timestamp_micros,
)

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, is_failure
from vaultpulse.functions.utc import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    seconds_between,
    shift_time,
    time_bucket,
)
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.quantiles import approx_quantile_aggregates
from vaultpulse.operators.windows import explode_trailing_windows, window_length
from vaultpulse.sources.storage import checkpointed
from vaultpulse.sources.tables import read_table

DELAY_QUANTILES = {"p50_delay_s": 0.5, "p95_delay_s": 0.95, "p99_delay_s": 0.99}


def compute_rate_per_minute(
    messages: DataFrame, trailing_minutes: int = 15
) -> DataFrame:
    """Return the throughput, peak per-second rate and trailing average rate for each minute with messages."""
    per_second = messages.groupBy(floor_time("ingest_ts", SECOND).alias("second")).agg(
        count("*").alias("n"), expr("sum(coalesce(octet_length(payload), 0)) AS bytes")
    )
    per_minute = per_second.groupBy(time_bucket("second", MINUTE).alias("minute")).agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.max("n").alias("peak")
    )
    current_minute_exprs = (
        expr(f"max({name}) FILTER (WHERE is_own) AS {name}")
        for name in ("n", "bytes", "peak")
    )
    exploded = explode_trailing_windows(per_minute, "minute", trailing_minutes)
    totals = (
        exploded.groupBy("minute")
        .agg(F.sum("n").alias("n_trailing"), *current_minute_exprs)
        .filter(all_not_null("n"))
    )
    return totals.select(
        timestamp_micros(col("minute") * MINUTE).alias("minute_start"),
        col("n").alias("n_messages"),
        col("bytes").alias("n_bytes"),
        (col("n") / (MINUTE // SECOND)).alias("messages_per_s"),
        col("peak").alias("peak_per_s"),
        (col("n_trailing") / (trailing_minutes * MINUTE // SECOND)).alias(
            "trailing_per_s"
        ),
    )


def compute_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Summarise ingestion delay per vault, in seconds. Delays are negative if a disk's clock is ahead."""
    delays = readings.filter(all_not_null("date", "vault_id")).withColumn(
        "delay", seconds_between("date", "ingest_ts")
    )
    return delays.groupBy("vault_id").agg(
        count("*").alias("n_events"),
        count_if(col("delay") < 0).alias("n_negative"),
        count_if(col("delay") > HOUR // SECOND).alias("n_over_hour"),
        F.min("delay").alias("min_delay_s"),
        *approx_quantile_aggregates("delay", DELAY_QUANTILES),
        F.max("delay").alias("max_delay_s"),
    )


def compute_lateness_tradeoff(
    readings: DataFrame,
    window_sizes: Sequence[str] = ("30m", "1h", "1d", "3d"),
    watermark_delays: Sequence[int] = (0, 1, 6, 24, 72),
) -> DataFrame:
    """Count the late readings that would be dropped for each window size and watermark delay (in hours).

    A window closes on arrival of the first reading with an event time at or after its end plus the delay.
    All readings in a time slot fall in the same windows, so close times are computed per slot.
    """
    slot = floor_time("date", math.gcd(HOUR, *map(window_length, window_sizes)))
    events = readings.filter(all_not_null("date")).withColumn("slot", slot)
    slots = events.groupBy("slot").agg(
        count("*").alias("n_readings"), F.min("ingest_ts").alias("first_arrival")
    )
    close_times = broadcast_if_small(
        _compute_window_close_times(checkpointed(slots), window_sizes, watermark_delays)
    )

    group_keys = ["window_size", "wait_hours"]
    first_close_times = broadcast_if_small(
        close_times.groupBy("slot").agg(F.min("closed_ts").alias("first_close"))
    )
    late_candidates = events.join(first_close_times, "slot").filter(
        "ingest_ts > first_close"
    )
    dropped = late_candidates.join(close_times, "slot").filter("ingest_ts > closed_ts")
    flagged = dropped.select(*group_keys, is_failure().eqNullSafe(True).alias("failed"))
    count_exprs = count("failed").alias("n_dropped"), count_if("failed").alias(
        "dropped_failures"
    )
    grouped = flagged.unionByName(close_times, allowMissingColumns=True).groupBy(
        *group_keys
    )
    totals = grouped.agg(F.sum("n_readings").alias("n_readings"), *count_exprs)
    return totals.withColumn("dropped_share", col("n_dropped") / col("n_readings"))


def _compute_window_close_times(
    slots: DataFrame, window_sizes: Sequence[str], watermark_delays: Sequence[int]
) -> DataFrame:
    """Return `closed_ts` per slot, window size and watermark delay. The row count is bounded by the time range."""
    lengths = {size: window_length(size) for size in window_sizes}
    window_ends = (
        struct(lit(size), shift_time(floor_time("slot", length), length))
        for size, length in lengths.items()
    )
    windows = slots.select(
        "slot", "n_readings", inline(array(*window_ends)).alias("window_size", "end")
    )
    combinations = windows.withColumn(
        "wait_hours", explode(lit(list(watermark_delays)))
    )
    close_thresholds = combinations.withColumn(
        "time", shift_time("end", col("wait_hours") * HOUR)
    )
    timeline = close_thresholds.unionByName(
        slots.selectExpr("slot AS time", "first_arrival"), allowMissingColumns=True
    )
    closed_ts = (
        F.min("first_arrival").over(Window.orderBy(desc("time"))).alias("closed_ts")
    )
    return timeline.select(
        "slot", "n_readings", "window_size", "wait_hours", closed_ts
    ).filter(all_not_null("slot"))


@query
def ingest_rate_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Report the messages and bytes ingested per minute, the throughput that the jobs must sustain."""
    return compute_rate_per_minute(read_table(spark, tables, "topic_messages"))


@query
def ingest_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate ingestion delay quantiles per vault, to help choose a watermark delay."""
    return compute_delay_quantiles(read_table(spark, tables, "disk_readings"))


@query
def window_lateness_tradeoff(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many readings and failures would be dropped as late, per window size and watermark delay."""
    return compute_lateness_tradeoff(read_table(spark, tables, "disk_readings"))
