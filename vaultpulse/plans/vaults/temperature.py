"""Additional vault temperature reports: running statistics, data coverage, and sigma-clipped baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null
from vaultpulse.functions.utc import utc_day
from vaultpulse.operators import moments
from vaultpulse.operators.clipping import clip_outliers
from vaultpulse.plans.vaults.questions import TemperatureQuery
from vaultpulse.schema import TEMPERATURE
from vaultpulse.sources.tables import read_table


def compute_running_totals(
    readings: DataFrame, window_query: TemperatureQuery = TemperatureQuery()
) -> DataFrame:
    """Compute each vault's cumulative statistics as of each day, using a window over daily aggregates."""
    daily_groups = readings.filter(window_query.counts()).groupBy(
        "vault_id", utc_day("date").alias("as_of_day")
    )
    daily_stats = daily_groups.agg(
        count("*").alias("n_day_events"),
        F.min("date").alias("first_ts"),
        *moments.moment_aggregates(TEMPERATURE),
    )
    cumulative_window = Window.partitionBy("vault_id").orderBy("as_of_day")
    return moments.compute_running_moments(
        daily_stats, ["vault_id"], "as_of_day"
    ).select(
        "vault_id",
        "as_of_day",
        "n_day_events",
        F.min("first_ts").over(cumulative_window).alias("first_ts"),
        F.sum("n_day_events").over(cumulative_window).alias("n_events"),
        moments.mean().alias("mean_s194"),
        moments.sample_stddev().alias("stddev_s194"),
    )


def coverage(readings: DataFrame) -> DataFrame:
    """Count readings with a null temperature, and disks that never report one, per vault and model."""
    disk_stats = (
        readings.filter(all_not_null("vault_id", "model"))
        .groupBy("vault_id", "model", "serial_number")
        .agg(
            count("*").alias("n_rows"),
            count(TEMPERATURE).alias("n_values"),
            F.sum(TEMPERATURE).alias("total"),
        )
    )
    return disk_stats.groupBy("vault_id", "model").agg(
        expr("sum(n_rows) AS n_events"),
        expr("sum(n_rows - n_values) AS n_missing"),
        expr("sum(n_rows - n_values) / sum(n_rows) AS missing_share"),
        expr("count(serial_number) AS n_disks"),
        expr("count(serial_number) FILTER (WHERE n_values = 0) AS n_blind_disks"),
        expr("try_divide(sum(total), sum(n_values)) AS mean_s194"),
    )


def compute_clipped_baseline(readings: DataFrame, n_stddevs: int = 3) -> DataFrame:
    """Compute temperature statistics per vault after iterative sigma clipping at `n_stddevs` from the mean."""
    clipped_stats = clip_outliers(
        readings.filter(all_not_null("vault_id", TEMPERATURE)),
        "vault_id",
        TEMPERATURE,
        n_stddevs,
    )
    return clipped_stats.selectExpr(
        "vault_id",
        "n_values",
        "n_kept",
        "n_passes AS n_rounds",
        "mean AS mean_s194",
        "deviation AS stddev_s194",
        "int(least) AS min_s194",
        "int(greatest) AS max_s194",
    )


@query
def temperature_running_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vault's cumulative temperature statistics as of the end of each day."""
    return compute_running_totals(read_table(spark, tables, "disk_readings"))


@query
def temperature_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Show per vault and model how many readings lack a temperature and how many disks never report one."""
    return coverage(read_table(spark, tables, "disk_readings"))


@query
def temperature_clipped_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vault's baseline temperature by iteratively removing outliers (sensor faults, overheating)."""
    return compute_clipped_baseline(read_table(spark, tables, "disk_readings"))
