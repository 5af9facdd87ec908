"""Message topics backed by Kafka or by a folder of Parquet files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, timestamp_micros

from vaultpulse import schema
from vaultpulse.sources.batch_table import BatchTable
from vaultpulse.sources.tables import stream_folder

EARLIEST = "earliest"
LATEST = "latest"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_START_OFFSET_SCHEMA = "partition_no bigint, start_offset bigint"


def group_key(group: str) -> str:
    """Escape a consumer group ID for use as a folder name."""
    return re.sub(r"[^A-Za-z0-9-]", lambda match: f"~{ord(match[0]):x}~", group)


@dataclass(frozen=True)
class Topic:
    """A message source and the starting offsets of a consumer group.

    If `brokers` is set, `name` is a Kafka topic, which requires Spark's Kafka connector package.
    Otherwise it is a folder path. `start` is 'earliest', 'latest', or a timezone-aware datetime,
    meaning the latest offsets as of that time. It applies only to a group's first run: later runs
    resume where the group stopped. Concurrent jobs each need their own group. `options`
    are passed to the connector unchanged, for example
    'kafka.security.protocol' or 'maxOffsetsPerTrigger'.
    """

    name: str
    brokers: str | None = None
    group: str = "vaultpulse"
    start: str | datetime = EARLIEST
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        is_tz_aware = isinstance(self.start, datetime) and self.start.tzinfo is not None
        if not is_tz_aware and self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r}, {LATEST!r} or a time with a zone, not {self.start!r}"
            )

    @property
    def group_key(self) -> str:
        return group_key(self.group)

    def consumer_options(self) -> dict[str, str]:
        options = self._connection() | {
            "subscribe": self.name,
            "kafka.group.id": self.group,
        }
        if isinstance(self.start, str):
            return options | {"startingOffsets": self.start}
        starting_timestamp_ms = (self.start - EPOCH) // timedelta(milliseconds=1) + 1
        return options | {
            "startingTimestamp": str(starting_timestamp_ms),
            "startingOffsetsByTimestampStrategy": LATEST,
        }

    def send(self, messages_df: DataFrame) -> None:
        """Publish each row's `payload` to the Kafka topic."""
        writer = messages_df.selectExpr("payload AS value").write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""
        if not self.brokers:
            return spark.read.schema(schema.TOPIC_MESSAGE_SCHEMA).parquet(
                self.name, recursiveFileLookup=True
            )
        options = replace(self, start=EARLIEST).consumer_options()
        # Drop the group ID so that a full scan does not interfere with the group's consumers.
        del options["kafka.group.id"]
        return kafka_records_to_messages(
            spark.read.format("kafka").options(**options).load()
        ).drop("entered_ts")

    def subscribe(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the stream of messages that the group consumes."""
        return (
            self.scan(spark, folder)
            .filter("is_consumed")
            .drop("start_offset", "is_consumed")
        )

    def scan(self, spark: SparkSession, folder: str) -> DataFrame:
        """Stream all messages the group receives, with `start_offset` and an `is_consumed` flag for those after it."""
        if self.brokers:
            messages_df = kafka_records_to_messages(
                spark.readStream.format("kafka")
                .options(**self.consumer_options())
                .load()
            )
        else:
            messages_df = stream_folder(
                spark, self.name, schema.TOPIC_MESSAGE_SCHEMA, nested=True
            )
        if self.brokers or self.start == EARLIEST:
            messages_df = messages_df.withColumn(
                "start_offset", lit(None).cast("bigint")
            )
        else:
            # Small enough to broadcast: one row per topic partition.
            messages_df = messages_df.join(
                broadcast(self._start_offsets(spark, folder)), "partition_no", "left"
            )
        return messages_df.withColumn(
            "is_consumed", expr("start_offset IS NULL OR offset_no > start_offset")
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def _start_offsets(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the last offset to skip in each partition, persisted on the first run and never updated."""
        offset_table = BatchTable(
            spark, f"{folder}/start_offsets/{self.group_key}", _START_OFFSET_SCHEMA
        )
        skipped_df = self.read(spark)
        if self.start != LATEST:
            start_micros = (self.start - EPOCH) // timedelta(microseconds=1)
            skipped_df = skipped_df.filter(
                col("ingest_ts") <= timestamp_micros(lit(start_micros))
            )
        offset_table.replace(
            skipped_df.groupBy("partition_no").agg(
                F.max("offset_no").alias("start_offset")
            ),
            batch=0,
        )
        return offset_table.read()


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the topic message schema."""
    return records_df.selectExpr(
        "cast(partition AS bigint) AS partition_no",
        "offset AS offset_no",
        "timestamp AS ingest_ts",
        "cast(value AS string) AS payload",
        "timestamp AS entered_ts",
    )
