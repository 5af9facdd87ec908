"""Approximate quantiles from bounded, mergeable summaries, and value ranks for exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    log2,
    percentile_approx,
    signum,
    zeroifnull,
)

from vaultpulse.operators.sequences import KeyedSequences, sum_before

# Each estimate is an actual value from the group, with a rank error of at most 0.1% of the group size.
ACCURACY = 1_000
# A KLL sketch of this size retains at most about 4,000 values and has a rank error of about 0.2%.
SKETCH_SIZE = 1_280

_BLOCKS_PER_DOUBLING = 16


def approx_quantile_aggregates(
    value: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one aggregate expression per named quantile. Spark computes a single summary for all of them."""
    estimates = percentile_approx(value, list(quantiles.values()), ACCURACY)
    return [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(quantiles)
    ]


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct finite value per group, with its `count` and the number of rows below it (`n_below`).

    Values are counted in blocks of similar magnitude to avoid sorting an entire group.
    """
    magnitude = signum(value_col) * floor(
        log2(F.abs(value_col) + 1) * _BLOCKS_PER_DOUBLING
    )
    histograms = KeyedSequences(df.groupBy(*keys, value_col).count(), keys, [value_col])
    return histograms.split(zeroifnull(magnitude.cast("int"))).scan(
        n_below=sum_before(col("count"))
    )
