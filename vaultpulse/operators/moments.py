"""Compact aggregation state for count, mean and standard deviation that can be stored and merged.

The state holds the count, the sum, and `m2`, the sum of squared deviations from the mean. Merging
follows Chan, Golub and LeVeque (1983) and, unlike a raw sum of squares, is numerically stable
when the mean is large relative to the standard deviation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, var_pop

MOMENTS_SCHEMA = "n_values bigint, total double, m2 double"


def moment_aggregates(value_col: Column | str) -> list[Column]:
    """Return aggregate expressions that compute the state of a group's non-null values."""
    value = (col(value_col) if isinstance(value_col, str) else value_col).cast("double")
    return [
        count(value).alias("n_values"),
        coalesce(F.sum(value), lit(0.0)).alias("total"),
        coalesce(var_pop(value) * count(value), lit(0.0)).alias("m2"),
    ]


def repeated_value_moments(value_col: str, count_col: str) -> list[Column]:
    """Return the state columns for a nullable value repeated `count_col` times."""
    return [
        expr(f"if({value_col} IS NULL, 0, {count_col}) AS n_values"),
        expr(f"coalesce(double({value_col}) * {count_col}, 0) AS total"),
        lit(0.0).alias("m2"),
    ]


def mean() -> Column:
    return expr("try_divide(total, n_values)")


def sample_stddev() -> Column:
    return expr("CASE WHEN n_values > 1 THEN sqrt(m2 / (n_values - 1)) END")


def merge_moments(
    states_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge a small number of partial states into one per key, also computing `extra_aggs`."""
    window = Window.partitionBy(*keys)
    overall_mean = try_divide(
        F.sum("total").over(window), F.sum("n_values").over(window)
    )
    between_group_m2 = coalesce(
        col("n_values") * F.pow(mean() - overall_mean, 2), lit(0.0)
    )
    adjusted_df = states_df.withColumn("m2", col("m2") + between_group_m2)
    return adjusted_df.groupBy(*keys).agg(
        *extra_aggs, *(F.sum(name).alias(name) for name in ("n_values", "total", "m2"))
    )


def compute_running_moments(
    states_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Compute cumulative moments by merging each state with all preceding states for its key."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_preceding = F.sum("n_values").over(preceding_window).cast("double")
    delta = mean() - try_divide(F.sum("total").over(preceding_window), n_preceding)
    weight = try_divide(n_preceding * col("n_values"), n_preceding + col("n_values"))
    increments_df = states_df.withColumn(
        "m2", col("m2") + coalesce(F.pow(delta, 2) * weight, lit(0.0))
    )
    return increments_df.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("n_values", "total", "m2")
        }
    )
