"""Fit Weibull lifetimes per disk model, by maximum likelihood with left truncation and right censoring.

For a shape k, the optimal scale s satisfies s^k = exposure(k) / failures, where exposure(k) is the
sum of exit^k - entry^k over all disks. The resulting profile log-likelihood is concave in k. Optimising
it directly would scan the disks once per candidate k. Instead, a single pass groups the log ages into
narrow bins and sums their powers about each bin centre. This gives a Taylor series of exposure(k),
accurate to double precision for every allowed k, in a few hundred numbers per term.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from numpy.polynomial import polynomial
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, struct

from vaultpulse.catalog import query
from vaultpulse.plans.disks.reliability import (
    HOURS_PER_DAY,
    MAX_PLAUSIBLE_HOURS,
    compute_observed_lifetimes,
)
from vaultpulse.schema import HOURS
from vaultpulse.sources.tables import read_table

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHAPE_RANGE = (0.1, 10.0)
MIN_FAILURES = 3

_BIN_WIDTH = 1 / 16
_NUM_SERIES_TERMS = 13
_BISECTION_STEPS = 50


def _aggregate_age_bins(archive: DataFrame) -> DataFrame:
    """Compute signed power sums per model and log-age bin, adding exit terms and subtracting entry terms."""
    plausible_readings = archive.where(col(HOURS).between(1, MAX_PLAUSIBLE_HOURS))
    disks = compute_observed_lifetimes(
        plausible_readings,
        F.min(struct("date", HOURS))[HOURS].cast("double").alias("entry"),
    )
    endpoints = disks.selectExpr(
        "model",
        f"stack(2, ln(entry), -1, false, ln(entry + {HOURS_PER_DAY}D * n_days), 1, failed) AS (log_age, sign, failed)",
    )
    binned = endpoints.withColumn(
        "centre", rint(col("log_age") / _BIN_WIDTH) * _BIN_WIDTH
    )
    power_sums = ", ".join(
        f"sum(sign * pow(log_age - centre, {power}))"
        for power in range(_NUM_SERIES_TERMS)
    )
    return binned.groupBy("model", "centre").agg(
        expr(f"array({power_sums}) AS powers"),
        expr("count_if(sign = 1) AS n_disks"),
        expr("count_if(failed) AS n_failed"),
        expr("sum(if(failed, log_age, 0)) AS failed_log_ages"),
    )


def _maximise_likelihood(bins: pd.DataFrame, num_failures: int) -> tuple[float, float]:
    """Find shape and scale by bisection on the likelihood gradient, centring on the mean log age at failure."""
    mean_log_age = bins["failed_log_ages"].sum() / num_failures
    centres = bins["centre"].to_numpy() - mean_log_age
    coeffs = (
        np.stack(bins["powers"].to_list())
        / [math.factorial(power) for power in range(_NUM_SERIES_TERMS)]
    ).T
    derivative_coeffs = polynomial.polyder(coeffs)

    def compute_exposure_and_derivative(shape: float) -> tuple[float, float]:
        weights = np.exp(shape * centres)
        series_values = polynomial.polyval(shape, coeffs)
        return weights @ series_values, weights @ (
            centres * series_values + polynomial.polyval(shape, derivative_coeffs)
        )

    low, high = SHAPE_RANGE
    for _ in range(_BISECTION_STEPS):
        shape = (low + high) / 2
        exposure, derivative = compute_exposure_and_derivative(shape)
        low, high = (shape, high) if exposure > shape * derivative else (low, shape)
    shape = high if high == SHAPE_RANGE[1] else low
    return shape, math.exp(
        mean_log_age
        + math.log(compute_exposure_and_derivative(shape)[0] / num_failures) / shape
    )


def _fit_weibull(bins: pd.DataFrame) -> pd.DataFrame:
    num_failures = int(bins["n_failed"].sum())
    shape, scale = (
        _maximise_likelihood(bins, num_failures)
        if num_failures >= MIN_FAILURES
        else (None, None)
    )
    result = {
        "n_disks": bins["n_disks"].sum(),
        "n_failed": num_failures,
        "shape": shape,
        "scale_hours": scale,
    }
    return pd.DataFrame([{"model": bins["model"].iloc[0], **result}])


def fit_lifetimes(archive: DataFrame) -> DataFrame:
    """Return each model's Weibull shape and scale (in power-on hours), or nulls if it has too few failures."""
    output_schema = "model string, n_disks bigint, n_failed bigint, shape double, scale_hours double"
    return (
        _aggregate_age_bins(archive)
        .groupBy("model")
        .applyInPandas(_fit_weibull, output_schema)
    )


@query
def disk_lifetime_weibull(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per disk model, accounting for left truncation and right censoring."""
    return fit_lifetimes(read_table(spark, tables, "smart_archive"))
