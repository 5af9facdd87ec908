"""Consumers of the input topic."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    format_string,
    lit,
    raise_error,
    unix_micros,
    when,
    zeroifnull,
)

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.utc import seconds_between
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.screening import OUTCOME, accepted, quarantined
from vaultpulse.sources.batch_table import BatchTable
from vaultpulse.sources.replay import Replay
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table, table_path
from vaultpulse.sources.topics import EPOCH, Topic
from vaultpulse.streaming.ingestion.decoding import decode_readings, screen_messages
from vaultpulse.streaming.job import AppendJob, UpsertJob
from vaultpulse.streaming.progress import observe_input_latency

_PARTITIONS, _OFFSETS = 2**16, 2**47
_OFFSET_SCHEMA = "partition_no bigint, start_offset bigint, n_skipped bigint, n_consumed bigint, committed_offset bigint"


def topic_readings(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Read a topic as the standard readings stream, deriving `reading_id` from each message's partition and offset.

    The ID supports 65,536 partitions of 2**47 offsets each. A message outside that range fails the job.
    """
    in_range = col("partition_no").between(0, _PARTITIONS - 1) & col(
        "offset_no"
    ).between(-_OFFSETS, _OFFSETS - 1)
    error_message = format_string(
        "partition %d, offset %d does not fit a reading_id", "partition_no", "offset_no"
    )
    range_error = raise_error(error_message)
    reading_id = when(
        in_range, col("offset_no") * _PARTITIONS + col("partition_no")
    ).otherwise(range_error)
    readings_df = decode_readings(topic.subscribe(spark, folder))
    return readings_df.select(
        reading_id.alias("reading_id"),
        "ingest_ts",
        *schema.READING_COLUMNS,
        "entered_ts",
    )


class DecodeJob(AppendJob):
    """Stores a topic's messages as typed readings and quarantines those that cannot be decoded.

    The readings stream is also registered as the temporary view `view`, so that other jobs can
    read it with `spark.table` or query it in SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        view: str = "topic_readings",
    ):
        validated_df = screen_messages(topic.subscribe(spark, folder))
        accepted(validated_df).createOrReplaceTempView(view)
        group_key = topic.group_key
        super().__init__(
            f"decode_{group_key}",
            validated_df,
            folder,
            f"decoded/{group_key}",
            partition_by=[OUTCOME],
        )

    def results(self) -> DataFrame:
        return accepted(super().results()).drop("entered_ts")

    def undecodable(self) -> DataFrame:
        quarantined_df = quarantined(super().results())
        return quarantined_df.selectExpr(
            "partition_no", "offset_no", "ingest_ts", "reason", "original AS payload"
        )


class OffsetTrackingJob(UpsertJob):
    """Tracks a consumer group's skipped and consumed message counts and committed offset per partition."""

    def __init__(self, spark: SparkSession, topic: Topic, folder: str):
        by_partition = observe_input_latency(topic.scan(spark, folder)).groupBy(
            "partition_no"
        )
        offsets_df = by_partition.agg(
            expr("max(start_offset) AS start_offset"),
            expr("count_if(NOT is_consumed) AS n_skipped"),
            expr("count_if(is_consumed) AS n_consumed"),
            expr("max(if(is_consumed, offset_no, start_offset)) AS committed_offset"),
        )
        super().__init__(f"positions_{topic.group_key}", offsets_df, folder)
        self.table = self.add_output(_open_offset_table(spark, topic, self.folder))


def _open_offset_table(spark: SparkSession, topic: Topic, folder: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{folder}/positions/{topic.group_key}",
        _OFFSET_SCHEMA,
        keys=["partition_no"],
    )


def compute_consumer_lag(
    spark: SparkSession, topic: Topic, folder: str, groups: Sequence[str]
) -> DataFrame:
    """Compute consumer lag per group and partition from the offsets saved in `folder`, without advancing them.

    The topic is scanned once for all groups. Offsets may have gaps, so lag is measured by counting messages.
    """
    offset_tables = {
        group: _open_offset_table(spark, replace(topic, group=group), folder)
        for group in groups
    }
    group_offset_dfs = (
        table.read().withColumn("group_id", lit(group))
        for group, table in offset_tables.items()
    )
    offsets_df = broadcast_if_small(
        functools.reduce(DataFrame.unionByName, group_offset_dfs)
    )
    join_keys = ["group_id", "partition_no"]
    messages_df = (
        topic.read(spark)
        .withColumn("group_id", explode(lit(list(offset_tables))))
        .join(offsets_df, join_keys, "left")
    )
    is_pending = expr("committed_offset IS NULL OR offset_no > committed_offset")
    lag_seconds = seconds_between(
        F.min(when(is_pending, col("ingest_ts"))), F.max("ingest_ts")
    )
    return messages_df.groupBy(*join_keys).agg(
        zeroifnull(F.max("n_consumed")).alias("n_consumed"),
        F.max("committed_offset").alias("committed_offset"),
        F.max("offset_no").alias("end_offset"),
        count_if(is_pending).alias("lag_messages"),
        zeroifnull(lag_seconds).alias("lag_s"),
    )


def _get_arrival_midpoint(messages_df: DataFrame) -> int:
    """Return the midpoint between the earliest and latest `ingest_ts`, in epoch microseconds."""
    arrival_micros = unix_micros("ingest_ts")
    min_micros, max_micros = messages_df.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    return 0 if min_micros is None else (min_micros + max_micros) // 2


@query
def topic_decode_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Expose the input topic's CSV messages as a typed, named streaming view."""
    topic = Topic(table_path(tables, "topic_messages"))
    return (
        DecodeJob(spark, topic, create_work_folder(spark, "decode"))
        .catch_up()
        .results()
    )


@query
def topic_tail_from_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Report the progress of a consumer that starts from the latest offsets halfway through the topic's history."""
    start = EPOCH + timedelta(
        microseconds=_get_arrival_midpoint(read_table(spark, tables, "topic_messages"))
    )
    topic = Topic(table_path(tables, "topic_messages"), group="tail", start=start)
    return (
        OffsetTrackingJob(spark, topic, create_work_folder(spark, "tail"))
        .catch_up()
        .results()
    )


@query
def topic_consumer_group_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Report the lag of two consumer groups: one paused halfway through the topic's history, and one live."""
    folder = create_work_folder(spark, "groups")
    messages_df = read_table(spark, tables, "topic_messages").drop("payload")
    first_half_df = messages_df.filter(
        unix_micros("ingest_ts") <= _get_arrival_midpoint(messages_df)
    )
    midpoint_offsets_df = broadcast_if_small(
        first_half_df.groupBy("partition_no").agg(F.max("offset_no").alias("held"))
    )
    sliced_df = messages_df.join(
        midpoint_offsets_df, "partition_no", "left"
    ).withColumn("slice", expr("if(offset_no <= held, 0, 1)"))
    replay = Replay(sliced_df.drop("held"), folder)
    groups = ["paused", "live"]
    topic = Topic(replay.inbox)
    deliveries = replay.deliveries()
    for group in groups:
        next(deliveries, None)
        OffsetTrackingJob(spark, replace(topic, group=group), folder).catch_up()
    return compute_consumer_lag(spark, topic, folder, groups)
