"""Distributions of historical SMART attributes and their correlation with failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    get,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    last,
    lit,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from vaultpulse.catalog import query
from vaultpulse.functions.readings import (
    all_not_null,
    first_failure_time,
    finite_or_null,
)
from vaultpulse.operators.columns import (
    aggregate_columns,
    unpivot_non_null,
    group_by_column_name,
)
from vaultpulse.operators.quantiles import SKETCH_SIZE
from vaultpulse.schema import ERROR_COUNTERS, HOURS, SMART_ATTRIBUTES
from vaultpulse.sources.storage import checkpointed
from vaultpulse.sources.tables import read_table

SUMMARY_QUANTILES = {
    "min_value": 0.0,
    "p50": 0.5,
    "p90": 0.9,
    "p99": 0.99,
    "max_value": 1.0,
}
# Number of salt buckets that spread the first stage of merging a model's sketches across tasks.
MERGE_SHARES = 256
# With an offset up to this magnitude, a double retains ten digits of precision for the variation around it.
LARGE_VALUE_THRESHOLD = 1e6


def _cast_attributes_to_double(archive: DataFrame, key: str) -> DataFrame:
    """Select `key` and the SMART attributes cast to double, with non-finite values replaced by null."""
    cast_exprs = (f"double({name}) AS {name}" for name in SMART_ATTRIBUTES)
    return archive.withColumn(HOURS, finite_or_null(HOURS)).selectExpr(key, *cast_exprs)


def compute_attribute_quantiles(archive: DataFrame) -> DataFrame:
    """Compute counts, exact min and max, and approximate median and upper quantiles per model and attribute.

    A sketch tracks its count, min and max exactly, so only zeros are counted separately. There are few
    models and every task produces sketches for each, so the sketches are merged in two stages.
    """
    numeric_df = _cast_attributes_to_double(
        archive.filter(all_not_null("model")), "model"
    )
    partial_sketches = aggregate_columns(
        numeric_df.withColumn("share", spark_partition_id() % MERGE_SHARES).groupBy(
            "model", "share"
        ),
        SMART_ATTRIBUTES,
        "attribute",
        sketch=f"kll_sketch_agg_double({{0}}, {SKETCH_SIZE})",
        n_zero="count_if({0} = 0)",
    )
    merge_aggs = kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.sum(
        "n_zero"
    ).alias("n_zero")
    sketches = partial_sketches.groupBy("model", "attribute").agg(*merge_aggs)
    non_empty = sketches.withColumn(
        "n_values", kll_sketch_get_n_double("sketch")
    ).filter("n_values > 0")
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit(list(SUMMARY_QUANTILES.values()))
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(SUMMARY_QUANTILES)
    )
    return non_empty.select("model", "attribute", "n_values", "n_zero", *quantile_cols)


def _compute_class_moments(unpivoted: DataFrame, offset: Column) -> DataFrame:
    """Compute moments per attribute, with one row for failed readings and one for healthy readings."""
    by_class = unpivoted.withColumn("excess", col("value") - offset).groupBy(
        "place", "failure"
    )
    return by_class.agg(
        count("*").alias("n"),
        F.min("value").alias("least"),
        avg("value").alias("mean"),
        avg("excess").alias("excess"),
        expr("var_pop(excess) * count(*) AS m2"),
    )


def compute_failure_correlation(archive: DataFrame) -> DataFrame:
    """Compute each attribute's mean for failed and healthy readings, and its Pearson correlation with failure.

    Summing very large values with low variance loses precision. If the first pass finds a very large
    minimum, a second pass recomputes the moments after subtracting each attribute's minimum.
    """
    unpivoted = unpivot_non_null(
        _cast_attributes_to_double(archive.filter("failure IN (0, 1)"), "failure"),
        SMART_ATTRIBUTES,
        "failure",
    )
    moments = checkpointed(_compute_class_moments(unpivoted, lit(0.0)))
    minima = dict(moments.groupBy("place").min("least").collect())
    if any(abs(minimum) > LARGE_VALUE_THRESHOLD for minimum in minima.values()):
        offsets = lit(
            [minima.get(index, 0.0) for index in range(len(SMART_ATTRIBUTES))]
        )
        moments = _compute_class_moments(unpivoted, get(offsets, "place"))
    attribute_stats = group_by_column_name(moments, SMART_ATTRIBUTES, "attribute").agg(
        expr("sum(if(failure = 1, n, 0)) AS n_failed"),
        expr("sum(if(failure = 0, n, 0)) AS n_sound"),
        expr("max(mean) FILTER (WHERE failure = 1) AS mean_failed"),
        expr("max(mean) FILTER (WHERE failure = 0) AS mean_sound"),
        expr("sum(if(failure = 1, excess, -excess)) AS gap"),
        expr("sum(m2) AS within"),
        expr("count(n) = 2 AND (sum(m2) > 0 OR min(least) < max(least)) AS both_vary"),
    )
    # With two classes, the squared correlation is the between-class sum of squares divided by the total.
    signed_sqrt_ssb = expr(
        "gap * sqrt(try_divide(double(n_failed) * n_sound, n_failed + n_sound))"
    )
    correlation = try_divide(
        signed_sqrt_ssb, sqrt(signed_sqrt_ssb * signed_sqrt_ssb + col("within"))
    )
    with_correlation = attribute_stats.withColumn(
        "correlation", when(col("both_vary"), correlation)
    )
    return with_correlation.drop("gap", "within", "both_vary")


def aggregate_daily_counters(archive: DataFrame) -> DataFrame:
    """Return one row per disk and day with the maximum of each error counter, and `failed_date` if it failed.

    The rows per disk are bounded by the number of days regardless of duplicates, so downstream
    windows can safely partition by disk.
    """
    by_disk_day = archive.filter(all_not_null("date", "serial_number")).groupBy(
        "serial_number", "date"
    )
    return by_disk_day.agg(
        *(F.max(name).alias(name) for name in ERROR_COUNTERS),
        first_failure_time().alias("failed_date"),
    )


def compute_counter_growth(archive: DataFrame) -> DataFrame:
    """Return the error counters that increased on each disk, with the days from first increase to failure."""
    preceding_window = (
        Window.partitionBy("serial_number")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    increase_flags = {
        f"{name}_rose": col(name) > last(name, ignorenulls=True).over(preceding_window)
        for name in ERROR_COUNTERS
    }
    counters = aggregate_columns(
        aggregate_daily_counters(archive)
        .withColumns(increase_flags)
        .groupBy("serial_number"),
        ERROR_COUNTERS,
        "counter_name",
        first_value="min_by({0}, date) FILTER (WHERE {0} IS NOT NULL)",
        last_value="max_by({0}, date) FILTER (WHERE {0} IS NOT NULL)",
        n_rises="int(count_if({0}_rose))",
        first_rise_date="min(date) FILTER (WHERE {0}_rose)",
        failed_date="min(failed_date)",
    )
    return counters.filter("n_rises > 0").withColumn(
        "warning_days", datediff("failed_date", "first_rise_date")
    )


@query
def smart_attribute_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the typical range of every SMART attribute for each model, as a basis for alert thresholds."""
    return compute_attribute_quantiles(read_table(spark, tables, "smart_archive"))


@query
def smart_failure_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how strongly each SMART attribute correlates with failure, to choose which ones to stream."""
    return compute_failure_correlation(read_table(spark, tables, "smart_archive"))


@query
def smart_counter_growth(spark: SparkSession, tables: str) -> DataFrame:
    """List the disks whose error counters increased, with the lead time before failure."""
    return compute_counter_growth(read_table(spark, tables, "smart_archive"))
