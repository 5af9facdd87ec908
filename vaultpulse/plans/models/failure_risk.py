"""Predict the risk that a disk fails within a week, using logistic regression on its error counters.

A case is one disk-day before the disk's first failure. The last weeks of the history are held out,
and training ends early enough that they cannot leak into the labels of training cases.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, expr, floor, lag, lit

from vaultpulse.catalog import query
from vaultpulse.plans.archive.attributes import aggregate_daily_counters
from vaultpulse.schema import ERROR_COUNTERS
from vaultpulse.sources.storage import checkpointed, materialise_with_metrics, staged
from vaultpulse.sources.tables import read_table

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
HOLDOUT_DAYS = 14
# Lookback periods for the counter growth features, in reported days.
GROWTH_DAYS = (2, 7)
# For the ROC curve, risk scores that match to this many decimal places count as ties.
RISK_DECIMALS = 5

_GROWTH_FEATURES = {
    f"{name}_growth_{days}": (name, days)
    for name in ERROR_COUNTERS
    for days in GROWTH_DAYS
}
FEATURES = (*ERROR_COUNTERS, *_GROWTH_FEATURES)


class RiskMetrics(NamedTuple):
    n_cases: int
    n_failing: int
    brier_score: float | None
    area_under_roc: float | None


def build_risk_dataset(archive: DataFrame) -> DataFrame:
    """Return one row per disk and day, with point-in-time `FEATURES`, a `label` and an `is_case` flag."""
    disk_window = Window.partitionBy("serial_number").orderBy("date")
    growth_columns = {
        feature: col(name).cast("double") - lag(name, days).over(disk_window)
        for feature, (name, days) in _GROWTH_FEATURES.items()
    }
    first_failure = F.min("failed_date").over(
        disk_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    disk_days = aggregate_daily_counters(archive).withColumns(
        {**growth_columns, "days_left": datediff(first_failure, "date")}
    )
    return disk_days.selectExpr(
        "serial_number",
        "date",
        "bigint(unix_date(date)) AS day_no",
        *(f"log1p(greatest({name}, 0)) AS {name}" for name in FEATURES),
        f"(days_left <= {HORIZON_DAYS}) IS TRUE AS label",
        "(days_left > 0) IS NOT FALSE AS is_case",
    )


def _fit_risk_model(cases: DataFrame) -> Column:
    """Fit the model and return its scoring expression. Duplicates are common, so they collapse to weighted rows."""
    count_exprs = {"cases": F.sum("count"), "failing": expr("sum(if(label, count, 0))")}
    weighted_cases, metrics = materialise_with_metrics(
        cases.groupBy(*FEATURES, "label").count(), checkpointed, **count_exprs
    )
    if not metrics["failing"] or metrics["failing"] == metrics["cases"]:
        return lit(1.0 if metrics["failing"] else 0.0)
    columns = {
        "features": array_to_vector(array(*FEATURES)),
        "label": col("label").cast("double"),
    }
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        weighted_cases.withColumns(columns)
    )
    terms = " + ".join(
        f"{name} * {weight!r}D"
        for name, weight in zip(FEATURES, model.coefficients.tolist())
    )
    return expr(f"1 / (1 + exp(-({terms} + {model.intercept!r}D)))")


def score_holdout_days(archive: DataFrame) -> DataFrame:
    """Train on earlier days, and return the predicted `risk` and true `label` of the latest labelled cases."""
    dataset, metrics = materialise_with_metrics(
        build_risk_dataset(archive), staged, last_day=F.max("day_no")
    )
    cases = dataset.filter("is_case")
    holdout_end = (metrics["last_day"] or 0) - HORIZON_DAYS
    holdout_start = holdout_end - HOLDOUT_DAYS + 1
    risk = _fit_risk_model(cases.filter(col("day_no") < holdout_start - HORIZON_DAYS))
    holdout = cases.filter(col("day_no").between(holdout_start, holdout_end))
    return holdout.select("serial_number", "date", "label", risk.alias("risk"))


def evaluate_risk_scores(predictions: DataFrame) -> RiskMetrics:
    """Compute case counts, the Brier score and ROC AUC. The AUC is None unless both classes are present."""
    score_bins = predictions.groupBy(
        floor(col("risk") * 10**RISK_DECIMALS).alias("level")
    ).agg(
        count_if("label").alias("failing"),
        count_if(~col("label")).alias("sound"),
        expr("sum(pow(risk - int(label), 2)) AS squared_error"),
    )
    # A positive case outranks all negatives in lower score bins; ties within its own bin count as half.
    negatives_below = F.sum("sound").over(Window.orderBy("level")) - col("sound") / 2
    metrics = score_bins.withColumn("outranked", negatives_below).selectExpr(
        "zeroifnull(sum(failing + sound))",
        "zeroifnull(sum(failing))",
        "sum(squared_error) / sum(failing + sound)",
        "try_divide(sum(failing * outranked), double(sum(failing)) * sum(sound))",
    )
    return RiskMetrics(*metrics.first())


@query
def failure_risk_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model to predict disk failure within a week, and score the holdout period."""
    predictions = score_holdout_days(read_table(spark, tables, "smart_archive"))
    log.info("on the held-out days: %s", evaluate_risk_scores(predictions))
    return predictions
