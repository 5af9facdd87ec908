"""Additional vault failure rankings: peak day, failure rate, cumulative, and day-over-day changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
)

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, is_failure
from vaultpulse.functions.utc import utc_day
from vaultpulse.operators.ranking import rank_top_vaults, with_failed_disks
from vaultpulse.operators.windows import GLOBAL, WINDOW_KEYS, with_windows
from vaultpulse.plans.vaults.questions import FailureRankingQuery
from vaultpulse.sources.storage import checkpointed
from vaultpulse.sources.tables import read_table

# The z-score for a 95% confidence interval.
CONFIDENCE_Z = 1.96


def rank_by_peak_daily_failures(
    readings: DataFrame, window_sizes: Sequence[str] = ("3d", GLOBAL)
) -> DataFrame:
    """Rank vaults by peak daily failures in each whole-day window, and list the peak day's failed disks."""
    disk_failures = (
        FailureRankingQuery(["1d"])
        .totals(readings)
        .withColumnRenamed("window_start", "day")
        .drop("window_size")
    )
    daily_failures = disk_failures.groupBy("day", "vault_id").agg(
        F.sum("failures").alias("failures")
    )
    vault_groups = with_windows(daily_failures, window_sizes, "day").groupBy(
        *WINDOW_KEYS, "vault_id"
    )
    peaks = vault_groups.agg(
        min_by("day", struct(-col("failures"), "day")).alias("day"),
        F.max("failures").alias("failures"),
        F.sum("failures").alias("window_failures"),
    )
    ranked_df = with_failed_disks(
        rank_top_vaults(peaks, WINDOW_KEYS).drop("failures"),
        disk_failures,
        ["day", "vault_id"],
    )
    peak_cols = utc_day("day").alias("peak_day"), col("failures").alias("peak_failures")
    return ranked_df.select(
        *WINDOW_KEYS, "rank", "vault_id", *peak_cols, "failed_disks", "window_failures"
    )


def rank_by_failure_rate(readings: DataFrame, z: float = CONFIDENCE_Z) -> DataFrame:
    """Rank vaults by disk failure rate, since raw failure counts favour the largest vault.

    The ranking uses `least_share`, the lower bound of the Wilson (1927) score interval, so that a
    small sample such as one failure in two disks does not rank first either.
    """
    disk_groups = readings.filter(all_not_null("vault_id", "serial_number")).groupBy(
        "vault_id", "serial_number"
    )
    vault_groups = disk_groups.agg(bool_or(is_failure()).alias("failed")).groupBy(
        "vault_id"
    )
    disk_counts = vault_groups.agg(
        count("*").alias("n_disks"), count_if("failed").alias("n_failed")
    ).filter("n_failed > 0")
    n, n_failed = col("n_disks"), col("n_failed")
    margin = z * sqrt(n_failed * (1 - n_failed / n) + z**2 / 4)
    rates = disk_counts.withColumns(
        {
            "failed_share": n_failed / n,
            "least_share": (n_failed + z**2 / 2 - margin) / (n + z**2),
        }
    )
    return rank_top_vaults(rates, [], by="least_share").select("rank", *rates.columns)


def _count_daily_failures(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return failure counts per day and vault, and the distinct days with readings, from a single scan."""
    failed_vault_id = when(is_failure(), col("vault_id")).alias("vault_id")
    groups = readings.filter(all_not_null("date")).groupBy(
        utc_day("date").alias("day"), failed_vault_id
    )
    daily_counts = checkpointed(groups.agg(count("*").alias("failures")))
    return (
        daily_counts.filter(all_not_null("vault_id")),
        daily_counts.select("day").distinct(),
    )


def compute_cumulative_ranking(readings: DataFrame) -> DataFrame:
    """Rank vaults by cumulative failures as of the end of each day that has readings.

    A vault can only enter the ranking on a day it has a failure, and must then be in the top N of the
    vaults with failures that day. Only those candidates are forward-filled to later days, so the size
    of all downstream steps is bounded by the date range rather than by the number of vaults.
    """
    daily_failures, days = _count_daily_failures(readings)
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_number_cols = {
        "day_no": row_number().over(day_window),
        "last_day_no": count("*").over(unbounded_window).cast("int"),
    }
    calendar_df = broadcast(days.withColumns(day_number_cols))

    vault_window = Window.partitionBy("vault_id").orderBy("day")
    running_totals = daily_failures.withColumns(
        {
            "day_failures": col("failures"),
            "failures": F.sum("failures").over(vault_window),
        }
    )
    candidates = rank_top_vaults(running_totals, ["day"]).join(calendar_df, "day")
    validity_ranges = candidates.withColumn(
        "until_no", coalesce(lead("day_no").over(vault_window) - 1, "last_day_no")
    )
    forward_filled_df = validity_ranges.selectExpr(
        "vault_id",
        "failures",
        "day_failures",
        "posexplode(sequence(day_no, until_no)) AS (days_since, day_no)",
    )
    ranked_df = rank_top_vaults(forward_filled_df, ["day_no"]).join(
        calendar_df, "day_no"
    )
    return ranked_df.selectExpr(
        "day AS as_of_day",
        "rank",
        "vault_id",
        "failures",
        "if(days_since = 0, day_failures, 0) AS day_failures",
    )


def compute_ranking_changes(readings: DataFrame) -> DataFrame:
    """Compare each vault's daily failure rank with its rank on the previous calendar day."""
    daily_failures, days = _count_daily_failures(readings)
    vault_window = Window.partitionBy("vault_id").orderBy("day")
    is_consecutive_day = datediff("day", lag("day").over(vault_window)).eqNullSafe(1)
    lagged_df = rank_top_vaults(daily_failures, ["day"]).withColumns(
        {
            "previous_rank": when(is_consecutive_day, lag("rank").over(vault_window)),
            "stays": datediff(lead("day").over(vault_window), "day").eqNullSafe(1),
        }
    )
    streak_start = F.max(when(col("previous_rank").isNull(), col("day"))).over(
        vault_window
    )
    ranked_df = lagged_df.withColumn("streak_days", datediff("day", streak_start) + 1)
    exited_df = lagged_df.filter("NOT stays").selectExpr(
        "day + 1 AS day", "vault_id", "rank AS previous_rank", "0 AS streak_days"
    )
    movement_sql = """
        CASE WHEN rank IS NULL THEN 'left'
             WHEN previous_rank IS NULL THEN 'entered'
             WHEN rank < previous_rank THEN 'up'
             WHEN rank > previous_rank THEN 'down'
             ELSE 'same' END AS movement
    """
    combined_df = ranked_df.unionByName(
        exited_df.join(days, "day", "left_semi"), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        "day AS event_day",
        "vault_id",
        "rank",
        "previous_rank",
        "failures",
        movement_sql,
        "streak_days",
    )


@query
def failure_ranking_peak_day(spark: SparkSession, tables: str) -> DataFrame:
    """Rank vaults by peak daily failure count, in three-day windows and over all time."""
    return rank_by_peak_daily_failures(read_table(spark, tables, "disk_readings"))


@query
def failure_ranking_running(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the top ten vaults by cumulative failures as of the end of each day."""
    return compute_cumulative_ranking(read_table(spark, tables, "disk_readings"))


@query
def failure_ranking_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Report which vaults enter, leave, rise or fall in the daily failure ranking."""
    return compute_ranking_changes(read_table(spark, tables, "disk_readings"))


@query
def failure_ranking_by_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Rank vaults by disk failure rate to normalise for vault size."""
    return rank_by_failure_rate(read_table(spark, tables, "disk_readings"))
