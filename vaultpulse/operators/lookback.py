"""Aggregates over lookback windows that end at given anchor timestamps, without a range join.

A range join would pair every vault failure with days of that vault's readings. Instead, the start and end of
each window are unioned with the data points, and the sums are derived from running totals at those boundaries.
No task holds more than one minute of a key's points.

Points and anchors have a `key` and a `date`, and points also have an integer `value`. Windows include their
start and exclude their end. Results have one row per distinct anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, explode, expr, lit, when

from vaultpulse.functions.utc import HOUR, MINUTE, shift_time, time_bucket
from vaultpulse.operators.sequences import KeyedSequences, sum_before
from vaultpulse.sources.storage import staged

_SUM_COLUMNS = ("n", "total")


def compute_lookback_sums(
    points_df: DataFrame, anchors_df: DataFrame, key: str, hours: int
) -> DataFrame:
    """Return the count (`n`) and sum (`total`) of a key's points in the `hours` before each anchor."""
    sequences = KeyedSequences(
        staged(
            _totals(
                _build_lookback_events(points_df, anchors_df, key, hours), key, "date"
            ).drop("peak")
        ),
        [key],
        ["date"],
    )
    running_df = sequences.split(time_bucket("date", MINUTE)).scan(
        **{name: sum_before(col(name)) for name in _SUM_COLUMNS}
    )
    return _diff_running_sums(running_df, key, hours)


def compute_lookback_stats(
    points_df: DataFrame, anchors_df: DataFrame, key: str, hours: int
) -> DataFrame:
    """Return the `compute_lookback_sums` aggregates plus the maximum (`peak`).

    Intended for sparse keys, where few minutes contain points. A sliding window aggregates whole minutes,
    and running totals within the first and last minute correct for the partial minutes at each end.
    """
    events_df = _build_lookback_events(points_df, anchors_df, key, hours).withColumn(
        "minute", time_bucket("date", MINUTE)
    )
    joined_df = _aggregate_partial_minutes(events_df, key, hours).join(
        _aggregate_full_minutes(events_df, key, hours * HOUR // MINUTE), [key, "minute"]
    )
    sums = (
        f"zeroifnull({name}) + zeroifnull(edge_{name}) AS {name}"
        for name in _SUM_COLUMNS
    )
    return joined_df.selectExpr(key, "date", *sums, "greatest(peak, edge_peak) AS peak")


def _build_lookback_events(
    points_df: DataFrame, anchors_df: DataFrame, key: str, hours: int
) -> DataFrame:
    ends_df = anchors_df.select(key, "date", lit(True).alias("is_end"))
    starts_df = anchors_df.select(
        key,
        shift_time("date", -hours * HOUR).alias("date"),
        lit(True).alias("is_start"),
    )
    events_df = points_df.select(key, "date", "value").unionByName(
        ends_df, allowMissingColumns=True
    )
    return events_df.unionByName(starts_df, allowMissingColumns=True)


def _totals(events_df: DataFrame, *keys: str) -> DataFrame:
    return events_df.groupBy(*keys).agg(
        count("value").alias("n"),
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
        bool_or("is_end").alias("is_end"),
        bool_or("is_start").alias("is_start"),
    )


def _diff_running_sums(
    running_df: DataFrame, key: str, hours: int, *extra_aggs: Column
) -> DataFrame:
    """Subtract each window's starting running sums from its ending ones. `extra_aggs` can tell them apart by `ends`."""
    boundaries_df = running_df.filter("is_end OR is_start").withColumn(
        "ends", explode(lit([True, False]))
    )
    anchor_ts = when(col("ends"), col("date")).otherwise(
        shift_time("date", hours * HOUR)
    )
    differences = (
        expr(f"sum(if(ends, {name}, -{name})) AS {name}") for name in _SUM_COLUMNS
    )
    return (
        boundaries_df.filter("if(ends, is_end, is_start)")
        .groupBy(key, anchor_ts.alias("date"))
        .agg(*differences, *extra_aggs)
    )


def _aggregate_full_minutes(events_df: DataFrame, key: str, minutes: int) -> DataFrame:
    """Aggregate the `minutes` before each window's end minute. Sums include the start minute; `peak` excludes it."""
    window = Window.partitionBy(key).orderBy("minute")
    sums = {
        name: F.sum(name).over(window.rangeBetween(-minutes, -1))
        for name in _SUM_COLUMNS
    }
    peak = F.max("peak").over(window.rangeBetween(1 - minutes, -1))
    return (
        _totals(events_df, key, "minute")
        .withColumns({**sums, "peak": peak})
        .filter("is_end")
    )


def _aggregate_partial_minutes(events_df: DataFrame, key: str, hours: int) -> DataFrame:
    """Compute per-anchor corrections: add the partial end minute and subtract start-minute points before the window."""
    minute_window = Window.partitionBy(key, "minute")
    preceding_window = minute_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = minute_window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {name: F.sum(name).over(preceding_window) for name in _SUM_COLUMNS}
    running_cols |= {
        "peak": F.max("peak").over(preceding_window),
        "onward_peak": F.max("peak").over(remaining_window),
    }
    running_df = _totals(events_df, key, "minute", "date").withColumns(running_cols)
    corrections_df = _diff_running_sums(
        running_df, key, hours, expr("max(if(ends, peak, onward_peak)) AS peak")
    )
    aliases = {name: f"edge_{name}" for name in (*_SUM_COLUMNS, "peak")}
    return corrections_df.withColumnsRenamed(aliases).withColumn(
        "minute", time_bucket("date", MINUTE)
    )
