"""Sort readings by event time for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null
from vaultpulse.functions.utc import (
    MINUTE,
    replay_delay,
    seconds_between,
    time_bucket,
    utc_day,
)
from vaultpulse.operators.sequences import (
    KeyedSequences,
    max_before,
    number_presorted_rows,
)
from vaultpulse.session import CONCURRENT_WRITERS, default_settings
from vaultpulse.sources.batch_table import publish
from vaultpulse.sources.storage import staged, create_work_folder
from vaultpulse.sources.tables import read_table


def write_partitioned_by_day(readings: DataFrame, folder: str) -> DataFrame:
    """Write readings sorted by event time and partitioned by day, and return them with row numbers.

    Rows with a null `date` are dropped. `replay_no` is the global row number and `day_no` is the row
    number within a day. Range partitioning on a unique key spreads skewed timestamps such as midnight
    across tasks, and the row numbers are derived from the sizes of the written partitions.
    """
    sort_cols = ["event_day", "date", asc_nulls_last("serial_number"), "reading_id"]
    dated_df = readings.filter(all_not_null("date")).withColumn(
        "event_day", utc_day("date")
    )
    position_cols = {
        "part": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    sorted_df = (
        dated_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
    )
    # Disable concurrent writers: row order is only guaranteed when a task writes one partition at a time.
    with default_settings(readings.sparkSession, {CONCURRENT_WRITERS: "0"}):
        published_df = publish(sorted_df, folder, split_by="event_day")
    numbered_df = number_presorted_rows(
        published_df,
        ["event_day", "part"],
        "position",
        replay_no=[],
        day_no=["event_day"],
    )
    return numbered_df.drop(*position_cols)


def compute_event_time_gaps(readings: DataFrame) -> DataFrame:
    """Return each distinct event time with its gap to the previous one, sorting minute buckets in parallel."""
    event_times = staged(
        readings.filter(all_not_null("date"))
        .groupBy("date")
        .agg(count("*").alias("n_readings"))
    )
    lagged_df = (
        KeyedSequences(event_times, [], ["date"])
        .split(time_bucket("date", MINUTE))
        .scan(previous=max_before(col("date")))
    )
    gap_cols = {
        "gap_s": seconds_between("previous", "date"),
        "replay_delay_s": replay_delay("previous", "date"),
    }
    return lagged_df.withColumns(gap_cols).drop("previous")


@query
def readings_replay_order(spark: SparkSession, tables: str) -> DataFrame:
    """Sort all readings by event time and partition them by day for replay."""
    numbered_df = write_partitioned_by_day(
        read_table(spark, tables, "disk_readings"), create_work_folder(spark, "ordered")
    )
    return numbered_df.select(
        "reading_id", "replay_no", "event_day", "day_no", "date", "serial_number"
    )


@query
def event_time_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the gaps between consecutive event times and the replay delay for each."""
    return compute_event_time_gaps(read_table(spark, tables, "disk_readings"))
