"""Streaming temperature, failure ranking and power-on hours queries over all stored readings, by window size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vaultpulse.catalog import query
from vaultpulse.functions.utc import DAY
from vaultpulse.operators.windows import GLOBAL
from vaultpulse.plans.vaults.questions import (
    FailureRankingQuery,
    HoursQuartilesQuery,
    PooledHoursQuartilesQuery,
    WindowQuery,
    TemperatureQuery,
)
from vaultpulse.streaming.job import (
    run_all_in_arrival_order,
    run_in_arrival_order,
    run_on_readings,
)
from vaultpulse.streaming.windows.jobs import forgetful_jobs, window_job
from vaultpulse.streaming.windows.lateness import LatenessPolicy


def _compute_final_results(
    window_query: WindowQuery, spark: SparkSession, tables: str
) -> DataFrame:
    """Run the query over all stored readings and return the final results without constant window columns."""
    # Ranking cost scales with the data in the windows a batch touches. It uses few readings, so sort its backlog.
    is_ranking = isinstance(window_query, FailureRankingQuery)
    run_job = (
        partial(run_in_arrival_order, used=window_query.counts())
        if is_ranking
        else run_on_readings
    )
    results = run_job(spark, tables, partial(window_job, window_query)).results()
    if len(window_query.sizes) > 1:
        return results
    return results.drop(
        "window_size", *(["window_start"] if GLOBAL in window_query.sizes else [])
    )


@query
def temperature_1d_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean and standard deviation of temperatures for vaults 1000 to 1120, per day."""
    return _compute_final_results(TemperatureQuery(["1d"]), spark, tables)


@query
def temperature_3d_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean and standard deviation of temperatures for vaults 1000 to 1120, per 3-day window."""
    return _compute_final_results(TemperatureQuery(["3d"]), spark, tables)


@query
def temperature_global_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean and standard deviation of temperatures for vaults 1000 to 1120, over all time."""
    return _compute_final_results(TemperatureQuery([GLOBAL]), spark, tables)


@query
def temperature_watermark_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate daily vault temperatures with bounded state, quarantining readings two days late or a day early."""
    window_query = TemperatureQuery(["1d"])
    make_jobs = partial(forgetful_jobs, window_query, lateness=LatenessPolicy(2 * DAY))
    _, aggregation_job = run_all_in_arrival_order(
        spark, tables, make_jobs, used=window_query.counts()
    )
    return aggregation_job.results().drop("window_size")


@query
def failure_ranking_1d_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the ten vaults with the most failures per day, with their failed disks."""
    return _compute_final_results(FailureRankingQuery(["1d"]), spark, tables)


@query
def failure_ranking_3d_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the ten vaults with the most failures per 3-day window, with their failed disks."""
    return _compute_final_results(FailureRankingQuery(["3d"]), spark, tables)


@query
def failure_ranking_global_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a running ranking of the ten vaults with the most failures over all time, with their failed disks."""
    return _compute_final_results(FailureRankingQuery([GLOBAL]), spark, tables)


@query
def hours_quartiles_30m_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the min, max and quartiles of power-on hours for vaults 1090 to 1120, per 30-minute window."""
    return _compute_final_results(HoursQuartilesQuery(["30m"]), spark, tables)


@query
def hours_quartiles_1h_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the min, max and quartiles of power-on hours for vaults 1090 to 1120, per hour."""
    return _compute_final_results(HoursQuartilesQuery(["1h"]), spark, tables)


@query
def hours_quartiles_1d_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the min, max and quartiles of power-on hours for vaults 1090 to 1120, per day."""
    return _compute_final_results(HoursQuartilesQuery(["1d"]), spark, tables)


@query
def hours_quartiles_pooled_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the min, max and quartiles of power-on hours pooled over vaults 1090 to 1120, in three window sizes."""
    return _compute_final_results(PooledHoursQuartilesQuery(), spark, tables)
