"""Impute missing temperatures as the fleet mean plus additive vault, model and disk effects.

Each effect is the mean residual after the preceding effects, shrunk toward zero when few
readings support it. An unknown vault, model or disk has an effect of zero.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.quantiles import rank_distinct_values
from vaultpulse.schema import TEMPERATURE
from vaultpulse.sources.storage import checkpointed, materialise_with_metrics, staged
from vaultpulse.sources.tables import read_table

log = logging.getLogger(__name__)

FACTORS = ("vault_id", "model", "serial_number")
# Temperatures outside this range are sensor faults and have no predictive value.
PLAUSIBLE_TEMPERATURE_RANGE = (1, 100)
# Pseudo-count: each effect is fitted as if this many extra readings had a residual of zero.
SHRINKAGE = 0.5
# One in this many readings is held out for evaluation.
HOLD_OUT_EVERY = 10


class ImputationResult(NamedTuple):
    estimates: DataFrame
    held_out_error: float | None
    median_error: float | None


def _add_effect(df: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    joined = df.join(effects, factor, "left")
    return joined.withColumn("estimate", expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )


def _fit_effects(group_stats: DataFrame) -> dict[str, DataFrame]:
    """Fit one table of effects per factor, from group statistics that include an initial `estimate`."""
    effect = F.sum(expr("total - n * estimate")) / (F.sum("n") + SHRINKAGE)
    effects = {}
    for factor in FACTORS:
        effects[factor] = broadcast_if_small(
            group_stats.groupBy(factor).agg(effect.alias("effect"))
        )
        group_stats = _add_effect(group_stats, factor, effects[factor])
    return effects


def _aggregate_by_factors(training: DataFrame) -> DataFrame:
    """Return the count and sum of plausible temperatures, and the unfiltered min and max, per factor combination."""
    plausible_temperature = when(
        col(TEMPERATURE).between(*PLAUSIBLE_TEMPERATURE_RANGE), col(TEMPERATURE)
    )
    bounds = F.min(TEMPERATURE).alias("least"), F.max(TEMPERATURE).alias("greatest")
    return training.groupBy(*FACTORS).agg(
        count(plausible_temperature).alias("n"),
        F.sum(plausible_temperature).alias("total"),
        *bounds,
    )


def _compute_median_temperature(training: DataFrame) -> float | None:
    """Return the exact median of all training temperatures, including sensor faults."""
    bins = rank_distinct_values(
        training.select(col(TEMPERATURE).cast("bigint")), [], TEMPERATURE
    )
    bins, metrics = materialise_with_metrics(bins, checkpointed, n=F.sum("count"))
    lower_rank = ((metrics["n"] or 0) - 1) // 2
    upper_rank = (metrics["n"] or 0) // 2
    return (
        bins.filter(f"n_below <= {upper_rank} AND n_below + count > {lower_rank}")
        .agg(avg(TEMPERATURE))
        .first()[0]
    )


def impute_temperatures(readings: DataFrame) -> ImputationResult:
    """Estimate the missing and the held-out temperatures.

    Also returns the mean absolute error on the holdout set, for the model and for a median baseline.
    """
    temperature = col(TEMPERATURE)
    is_training = temperature.isNotNull() & (col("reading_id") % HOLD_OUT_EVERY != 0)
    # Hash the factor values: they may be long, and are only used as grouping and join keys.
    hashed = readings.withColumns(
        {name: when(all_not_null(name), xxhash64(name)) for name in FACTORS}
    )
    fleet_exprs = {
        "least": F.min("least"),
        "greatest": F.max("greatest"),
        "mean": try_divide(F.sum("total"), F.sum("n")),
    }
    group_stats, fleet_stats = materialise_with_metrics(
        _aggregate_by_factors(hashed.filter(is_training)), checkpointed, **fleet_exprs
    )
    fleet_min, fleet_max, fleet_mean = (
        lit(fleet_stats[name]).cast("double") for name in fleet_exprs
    )

    to_impute = hashed.filter(~is_training).withColumn("estimate", fleet_mean)
    for factor, effects in _fit_effects(
        group_stats.withColumn("estimate", fleet_mean)
    ).items():
        to_impute = _add_effect(to_impute, factor, effects)
    estimates = to_impute.select(
        "reading_id",
        temperature.isNotNull().alias("held_out"),
        temperature.alias("actual_s194"),
        least(greatest("estimate", fleet_min), fleet_max).alias("estimate_s194"),
    )
    median = _compute_median_temperature(hashed.filter(is_training))
    predictions = {
        "held_out_error": col("estimate_s194"),
        "median_error": lit(median).cast("double"),
    }
    mae_exprs = {
        name: avg(F.abs(col("actual_s194") - prediction))
        for name, prediction in predictions.items()
    }
    staged_estimates, metrics = materialise_with_metrics(estimates, staged, **mae_exprs)
    return ImputationResult(staged_estimates, **metrics)


@query
def temperature_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing temperatures, and evaluate the estimates on held-out readings."""
    estimates, model_mae, baseline_mae = impute_temperatures(
        read_table(spark, tables, "disk_readings")
    )
    log.info(
        "mean absolute error on held-out readings: %s, against %s for the median",
        model_mae,
        baseline_mae,
    )
    return estimates
