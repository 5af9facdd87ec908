"""Restate the daily temperature statistics published at window close to include late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vaultpulse.operators.closing import (
    get_daily_arrival_bounds,
    with_window_close_time,
    with_late_flag,
)
from vaultpulse.plans.vaults.questions import TemperatureQuery
from vaultpulse.schema import TEMPERATURE
from vaultpulse.sources.batch_table import BatchTable
from vaultpulse.sources.storage import checkpointed

DAY_KEYS = ["window_start", "vault_id"]
_DAILY_SCHEMA = (
    "window_start timestamp, vault_id int, closed_ts timestamp, first_ts timestamp, n_events bigint, "
    "mean_s194 double, stddev_s194 double"
)


def open_daily_table(spark: SparkSession, folder: str) -> BatchTable:
    """Open the table to which the `temperature_at_expiry` job publishes closed daily windows."""
    return BatchTable(spark, folder, _DAILY_SCHEMA, keys=DAY_KEYS, csv=True)


def _aggregate_closed_days(
    readings: DataFrame, window_query: TemperatureQuery
) -> DataFrame:
    """Aggregate statistics per closed day and vault, excluding (`at_close`) and including (`now`) late readings."""

    def build_stats_sql(predicate: str) -> str:
        return f"""struct(
            min(date) FILTER (WHERE {predicate}) AS first_ts,
            count_if({predicate}) AS n_events,
            avg({TEMPERATURE}) FILTER (WHERE {predicate}) AS mean_s194,
            stddev_samp({TEMPERATURE}) FILTER (WHERE {predicate}) AS stddev_s194
        )"""

    flagged_df = with_late_flag(
        readings.filter(window_query.counts()),
        with_window_close_time(get_daily_arrival_bounds(readings)),
    )
    daily_groups = flagged_df.filter("closed_ts IS NOT NULL").groupBy(
        *DAY_KEYS, "closed_ts"
    )
    return daily_groups.agg(
        expr(build_stats_sql("NOT is_late")).alias("at_close"),
        expr(build_stats_sql("true")).alias("now"),
    )


def restate_days(
    readings: DataFrame,
    table: BatchTable,
    window_query: TemperatureQuery = TemperatureQuery(),
) -> DataFrame:
    """Upsert recomputed daily statistics into `table`, and return the rows corrected by late readings.

    Only rows that are missing or have a lower published count are written, so reruns are idempotent.
    They are written as amendments, so the publishing job can run concurrently without overriding them.
    """
    daily_stats = checkpointed(_aggregate_closed_days(readings, window_query))
    published_df = table.read().selectExpr(*DAY_KEYS, "n_events AS n_published")
    comparison_df = daily_stats.select(*DAY_KEYS, "closed_ts", "now.*").join(
        published_df, DAY_KEYS, "left"
    )
    updates_df = checkpointed(
        comparison_df.filter("n_events > zeroifnull(n_published)")
    )
    if not updates_df.isEmpty():
        table.amend(updates_df)
    return daily_stats.filter("now.n_events > at_close.n_events").selectExpr(
        *DAY_KEYS,
        "if(at_close.n_events = 0, 'inserted', 'updated') AS action",
        "at_close.n_events AS published_events",
        "at_close.mean_s194 AS published_mean",
        "now.n_events",
        "now.mean_s194",
        "now.stddev_s194",
    )
