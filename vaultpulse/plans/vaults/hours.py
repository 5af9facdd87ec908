"""Additional power-on hours reports: per-disk quartiles, sketch rollups, and an audit of approximation error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    lit,
    struct,
    when,
)

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null
from vaultpulse.functions.utc import DAY, MINUTE, floor_time
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.quantiles import (
    SKETCH_SIZE,
    approx_quantile_aggregates,
    rank_distinct_values,
)
from vaultpulse.operators.windows import GLOBAL, WINDOW_KEYS, with_windows
from vaultpulse.plans.vaults.questions import (
    QUARTILES,
    HoursQuartilesQuery,
    five_number_summary,
)
from vaultpulse.schema import HOURS
from vaultpulse.sources.batch_table import publish
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table

SUMMARY_INTERVAL = 30 * MINUTE

_DAY_KEYS = ["window_start", "vault_id"]


def _filter_with_daily_window(
    readings: DataFrame, window_query: HoursQuartilesQuery
) -> DataFrame:
    return readings.filter(window_query.counts()).withColumn(
        "window_start", floor_time("date", DAY)
    )


def compute_latest_reading_quartiles(
    readings: DataFrame, window_query: HoursQuartilesQuery = HoursQuartilesQuery()
) -> DataFrame:
    """Compute daily quartiles from each disk's latest reading that day, to avoid bias from reporting frequency."""
    disk_groups = (
        _filter_with_daily_window(readings, window_query)
        .filter(all_not_null("serial_number"))
        .groupBy(*_DAY_KEYS, "serial_number")
    )
    latest_df = disk_groups.agg(F.max(struct("date", HOURS))[HOURS].alias("hours"))
    return latest_df.groupBy(*_DAY_KEYS).agg(
        count("*").alias("n_disks"), *five_number_summary(col("hours"))
    )


def summarise_hours(
    readings: DataFrame, window_query: HoursQuartilesQuery = HoursQuartilesQuery()
) -> DataFrame:
    """Build a bounded-size summary per vault and half hour that can be merged without the source readings."""
    summary_start = floor_time("date", SUMMARY_INTERVAL).alias("summary_start")
    return (
        readings.filter(window_query.counts())
        .groupBy(summary_start, "vault_id")
        .agg(
            count("*").alias("n_events"),
            F.min(HOURS).cast("double").alias("min_s9"),
            F.max(HOURS).cast("double").alias("max_s9"),
            kll_sketch_agg_float(HOURS, SKETCH_SIZE).alias("sketch"),
        )
    )


def roll_up_summaries(
    summaries: DataFrame, window_sizes: Sequence[str] = ("1h", "1d", GLOBAL)
) -> DataFrame:
    """Merge `summarise_hours` output into min, max and quartiles for windows that are multiples of 30 minutes."""
    vault_groups = with_windows(summaries, window_sizes, "summary_start").groupBy(
        *WINDOW_KEYS, "vault_id"
    )
    probabilities = lit(list(QUARTILES.values()))
    merged_df = vault_groups.agg(
        F.sum("n_events").alias("n_events"),
        count("*").alias("n_summaries"),
        F.min("min_s9").alias("min_s9"),
        F.max("max_s9").alias("max_s9"),
        kll_sketch_get_quantile_float(
            kll_merge_agg_float("sketch", SKETCH_SIZE), probabilities
        ).alias("estimates"),
    )
    quartile_cols = (
        col("estimates")[index].cast("double").alias(name)
        for index, name in enumerate(QUARTILES)
    )
    return merged_df.select(
        *WINDOW_KEYS,
        "vault_id",
        "n_events",
        "n_summaries",
        "min_s9",
        *quartile_cols,
        "max_s9",
    )


def audit_quartile_estimates(
    readings: DataFrame, window_query: HoursQuartilesQuery = HoursQuartilesQuery()
) -> DataFrame:
    """Compare approximate and exact daily quartiles, and count the values that fall between the two."""
    hours_df = _filter_with_daily_window(readings, window_query).withColumn(
        "value", col(HOURS).cast("double")
    )
    estimates = hours_df.groupBy(*_DAY_KEYS).agg(
        count("*").alias("n_events"), *approx_quantile_aggregates("value", QUARTILES)
    )
    quartile_structs = (
        struct(
            lit(int(100 * probability)).alias("percentile"),
            col(name).alias("estimate_s9"),
        )
        for name, probability in QUARTILES.items()
    )
    ranked_values = rank_distinct_values(hours_df, _DAY_KEYS, "value").join(
        broadcast_if_small(estimates), _DAY_KEYS
    )
    comparison_df = ranked_values.select("*", inline(array(*quartile_structs)))

    target_rank = expr("(percentile * n_events + 99) div 100")
    below_exact = col("n_below") + col("count") < target_rank
    above_exact = col("n_below") >= target_rank
    value = col("value")
    estimate = col("estimate_s9")
    is_between = (below_exact & (value > estimate)) | (above_exact & (value < estimate))
    exact_quartile = F.min(when(~below_exact, value))
    return comparison_df.groupBy(*_DAY_KEYS, "percentile", "n_events").agg(
        exact_quartile.alias("exact_s9"),
        F.min(estimate).alias("estimate_s9"),
        F.abs(F.min(estimate) - exact_quartile).alias("abs_error"),
        F.sum(when(is_between, col("count")).otherwise(0)).alias("n_between"),
    )


@query
def hours_quartiles_per_disk(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily quartiles of power-on hours with each disk counted once, however often it reports."""
    return compute_latest_reading_quartiles(read_table(spark, tables, "disk_readings"))


@query
def hours_summary_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Write half-hour summaries of power-on hours and roll them up into longer windows."""
    summaries = summarise_hours(read_table(spark, tables, "disk_readings"))
    return roll_up_summaries(publish(summaries, create_work_folder(spark, "summaries")))


@query
def hours_estimate_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact daily quartiles of power-on hours and measure the error of the estimates."""
    return audit_quartile_estimates(read_table(spark, tables, "disk_readings"))
