"""Iterative sigma clipping of integer values: remove outliers until none remain.

Rows are first aggregated into a distributed histogram per key. The retained values always form a range, so
each pass is a single aggregation over the bins of the keys that have not yet converged. Sums use exact
decimal arithmetic, so a value exactly on the threshold is always retained.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, rint, try_multiply

from vaultpulse.sources.storage import checkpointed, materialise_with_metrics


def clip_outliers(df: DataFrame, key: str, value_col: str, n_sigma: int) -> DataFrame:
    """Return `n_values`, `n_passes` and summary statistics of the retained values for each key.

    Each pass removes all values more than `n_sigma` sample standard deviations from the mean, and `n_passes`
    counts only passes that removed a value. The `key` and `value_col` columns must not contain nulls.
    """
    histograms_df = checkpointed(
        df.groupBy(key, col(value_col).cast("bigint").alias("value")).count()
    )
    unconverged_df = _summarise_bins(histograms_df.groupBy(key)).withColumn(
        "n_values", col("n_kept")
    )
    converged_dfs = []
    while True:
        bins_df = histograms_df.join(unconverged_df, key).filter(
            expr("value BETWEEN least AND greatest") & _is_within_deviations(n_sigma)
        )
        stats_df = _summarise_bins(
            bins_df.groupBy(key, "n_values", col("n_kept").alias("n_before"))
        )
        is_converged = col("n_kept") == col("n_before")
        stats_df, metrics = materialise_with_metrics(
            stats_df, checkpointed, n_unsettled=count_if(~is_converged)
        )
        converged_dfs.append(
            stats_df.filter(is_converged).withColumn(
                "n_passes", lit(len(converged_dfs))
            )
        )
        if not metrics["n_unsettled"]:
            break
        unconverged_df = stats_df.filter(~is_converged)
    return functools.reduce(DataFrame.unionByName, converged_dfs).selectExpr(
        key,
        "n_values",
        "n_passes",
        "n_kept",
        "double(centre * n_kept + total) / n_kept AS mean",
        "sqrt(try_divide(double(squares) - pow(total, 2) / n_kept, n_kept - 1)) AS deviation",
        "least",
        "greatest",
    )


def _to_decimal(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("decimal(38, 0)")


def _summarise_bins(bins: GroupedData) -> DataFrame:
    """Compute count, min, max, and the sums of deviations and squared deviations from the rounded mean (`centre`)."""
    weighted = _to_decimal("count") * col("value")
    count = F.sum("count")
    total = F.sum(weighted)
    sum_squares = F.sum(weighted * col("value"))
    centre = _to_decimal(rint(total.cast("double") / count))
    return bins.agg(
        count.alias("n_kept"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        centre.alias("centre"),
        (total - centre * count).alias("total"),
        (sum_squares - 2 * centre * total + centre * centre * count).alias("squares"),
    )


def _is_within_deviations(n_sigma: int) -> Column:
    """Check (value - mean)^2 <= n_sigma^2 * variance, multiplied by n^2 * (n - 1) with the n^2 terms on one side.

    Only that side can overflow a decimal. If it does, its magnitude exceeds the other's, so its sign gives the result.
    """
    n = _to_decimal("n_kept")
    total = col("total")
    deviation = col("value") - col("centre")
    margin = (
        n_sigma**2 * col("squares")
        - (n - 1) * deviation * deviation
        + 2 * deviation * total
    )
    rhs = 2 * deviation * total * n + (n - 1 + n_sigma**2 * n) * total * total
    return coalesce(try_multiply(margin, n * n) >= rhs, margin > 0)
