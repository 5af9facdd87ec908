"""Disk failure rates by model and by age and temperature, and survival curves over observed lifetimes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    product,
    when,
)

from vaultpulse.catalog import query
from vaultpulse.functions.readings import (
    DAYS_PER_YEAR,
    all_not_null,
    annual_failure_pct,
    first_failure_time,
    is_failure,
)
from vaultpulse.functions.utc import utc_day
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.sources.tables import read_table

HOURS_PER_DAY = 24
MAX_PLAUSIBLE_HOURS = 1_000_000
TEMPERATURE_BIN_WIDTH = 5


def compute_failure_rate_by_model(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the annualised failure rate per model. A disk-day present in both inputs is counted once.

    Each disk's days are packed into 64-bit bitmaps to reduce data volume before the first shuffle.
    """
    columns = "model", "serial_number", "date", "failure"
    combined = archive.select(*columns).unionByName(
        readings.withColumn("date", utc_day("date")).select(*columns)
    )
    day_bitmaps = (
        combined.filter(all_not_null("model", "serial_number", "date"))
        .groupBy("model", "serial_number", expr("shiftright(unix_date(date), 6)"))
        .agg(
            expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days"),
            bool_or(is_failure()).alias("failed"),
        )
    )
    disk_stats = day_bitmaps.groupBy("model", "serial_number").agg(
        F.sum(bit_count("days")).alias("n_days"), bool_or("failed").alias("failed")
    )
    model_stats = disk_stats.groupBy("model").agg(
        count("*").alias("n_disks"),
        F.sum("n_days").alias("disk_days"),
        count_if("failed").alias("failed_disks"),
    )
    return model_stats.withColumn(
        "annual_failure_pct", annual_failure_pct("failed_disks", "disk_days")
    )


def compute_failure_rate_by_age_and_temperature(readings: DataFrame) -> DataFrame:
    """Compute the annualised failure rate by age in years and temperature bin. Unknown values get their own bin."""
    valid_hours = when(col(HOURS).between(0, MAX_PLAUSIBLE_HOURS), col(HOURS))
    disk_days = (
        readings.filter(all_not_null("date", "serial_number"))
        .groupBy("serial_number", utc_day("date"))
        .agg(
            floor(F.max(valid_hours) / (DAYS_PER_YEAR * HOURS_PER_DAY))
            .cast("int")
            .alias("age_years"),
            (
                floor(F.max(TEMPERATURE) / TEMPERATURE_BIN_WIDTH)
                * TEMPERATURE_BIN_WIDTH
            ).alias("temp_band"),
            bool_or(is_failure()).alias("failed"),
        )
    )
    bin_stats = disk_days.groupBy("age_years", "temp_band").agg(
        count("*").alias("disk_days"), count_if("failed").alias("failed_days")
    )
    return bin_stats.withColumn(
        "annual_failure_pct", annual_failure_pct("failed_days", "disk_days")
    )


def compute_observed_lifetimes(archive: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per disk with a `failed` flag and `n_days` from first observation to failure or last observation."""
    by_disk = archive.filter(all_not_null("date", "serial_number", "model")).groupBy(
        "model", "serial_number"
    )
    n_days = datediff(coalesce(first_failure_time(), F.max("date")), F.min("date")) + 1
    return by_disk.agg(
        first_failure_time().isNotNull().alias("failed"),
        n_days.alias("n_days"),
        *extra_aggs,
    )


def compute_survival_curves(archive: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve per model. Window functions run over one row per duration, not per disk."""
    durations = (
        compute_observed_lifetimes(archive)
        .groupBy("model", "n_days")
        .agg(
            count_if("failed").alias("n_failed"),
            count_if(~col("failed")).alias("n_censored"),
        )
    )
    model_window = Window.partitionBy("model")
    at_risk = F.sum(col("n_failed") + col("n_censored")).over(
        model_window.orderBy(desc("n_days"))
    )
    risk_table = durations.select(
        "model", "n_days", at_risk.alias("n_at_risk"), "n_failed", "n_censored"
    )
    return risk_table.withColumn(
        "survival",
        product(expr("1 - n_failed / n_at_risk")).over(model_window.orderBy("n_days")),
    )


@query
def model_failure_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compare disk models by annualised failure rate, combining historical and streamed readings."""
    return compute_failure_rate_by_model(
        read_table(spark, tables, "smart_archive"),
        read_table(spark, tables, "disk_readings"),
    )


@query
def failure_rate_by_band(spark: SparkSession, tables: str) -> DataFrame:
    """Show how the failure rate varies with disk age and temperature."""
    return compute_failure_rate_by_age_and_temperature(
        read_table(spark, tables, "disk_readings")
    )


@query
def disk_survival_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the fraction of disks of each model that survive a given number of observed days."""
    return compute_survival_curves(read_table(spark, tables, "smart_archive"))
