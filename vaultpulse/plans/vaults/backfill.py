"""Batch backfill of the three windowed queries from a raw export, for days that no stream has processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultpulse.catalog import query
from vaultpulse.plans.raw.cleaning import typed_readings
from vaultpulse.plans.vaults.questions import (
    FailureRankingQuery,
    HoursQuartilesQuery,
    WindowQuery,
    TemperatureQuery,
)
from vaultpulse.sources.csv_files import replace_csv
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table


def backfill_query(
    window_query: WindowQuery, raw_df: DataFrame, folder: str
) -> DataFrame:
    """Write the query's results to its output channel under `folder`, replacing any previous backfill.

    All window sizes are computed in one pass over `raw_df`. The CSV output is partitioned by window size.
    """
    result_df = window_query.answer(typed_readings(raw_df))
    return replace_csv(
        result_df, f"{folder}/{window_query.channel}/backfill", split_by="window_size"
    )


def _backfill_from_tables(
    window_query: WindowQuery, spark: SparkSession, tables: str
) -> DataFrame:
    return backfill_query(
        window_query,
        read_table(spark, tables, "smart_raw"),
        create_work_folder(spark, "backfill"),
    )


@query
def backfill_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute vault temperature statistics for all three window sizes from the raw export."""
    return _backfill_from_tables(TemperatureQuery(), spark, tables)


@query
def backfill_failure_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the top ten vaults by failure count for all three window sizes from the raw export."""
    return _backfill_from_tables(FailureRankingQuery(), spark, tables)


@query
def backfill_hours_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the quartiles of power-on hours for all three window sizes from the raw export."""
    return _backfill_from_tables(HoursQuartilesQuery(), spark, tables)
