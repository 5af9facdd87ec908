"""Approximate distinct counts of active disks per vault, using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    xxhash64,
)

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null
from vaultpulse.functions.utc import utc_day
from vaultpulse.operators.windows import explode_trailing_windows
from vaultpulse.streaming.job import UpsertJob, run_on_readings
from vaultpulse.streaming.progress import observe_input_latency

# A sketch has 2**13 registers: at most 8 kB, with a standard error of 1.2%.
SKETCH_BITS = 13
WEEK_DAYS = 7

_KEYS = ("event_day", "vault_id")


class ActiveDisksJob(UpsertJob):
    """Maintains one sketch per day and vault. Weekly counts union the daily sketches to avoid rescanning readings."""

    def __init__(self, readings: DataFrame, folder: str):
        valid_df = observe_input_latency(
            readings.filter(all_not_null("date", "vault_id", "serial_number"))
        )
        # Hash the serial number first, because sketches ignore empty strings.
        sketch = hll_sketch_agg(xxhash64("serial_number"), SKETCH_BITS).alias("sketch")
        daily_df = valid_df.groupBy(utc_day("date").alias("event_day"), "vault_id").agg(
            count("*").alias("n_events"), sketch
        )
        super().__init__("active_disks", daily_df, folder)
        self.table = self.output_table(
            "active_disk_sketches", schema.dataframe_ddl(daily_df), keys=_KEYS
        )

    def results(self) -> DataFrame:
        daily_df = self.table.read().withColumn(
            "disks_1d", _estimate_distinct_count(col("sketch"))
        )
        daily_aggs = (
            expr(f"max({name}) FILTER (WHERE is_own) AS {name}")
            for name in ("n_events", "disks_1d")
        )
        by_week = explode_trailing_windows(daily_df, "event_day", WEEK_DAYS).groupBy(
            *_KEYS
        )
        return by_week.agg(
            *daily_aggs,
            _estimate_distinct_count(hll_union_agg("sketch")).alias("disks_7d"),
        ).filter(all_not_null("n_events"))


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union forces a register-only estimate, which is independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


@query
def active_disks_estimate_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the different disks of each vault per day and trailing week, without keeping serial numbers."""
    return run_on_readings(spark, tables, ActiveDisksJob).results()
