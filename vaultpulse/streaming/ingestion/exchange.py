"""Pass readings from ingestion to the streaming jobs as binary Avro messages in the typed record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when, year

from vaultpulse.catalog import query
from vaultpulse.functions import avro_binary
from vaultpulse.functions.text import parse_time
from vaultpulse.functions.utc import format_timestamp_millis, utc_day
from vaultpulse.operators.columns import with_columns_evaluated_once
from vaultpulse.operators.screening import (
    OUTCOME,
    accepted,
    first_failed_check,
    quarantined,
    outcome_columns,
)
from vaultpulse.plans.readings.exchange import screen_readings
from vaultpulse.schema import READING_COLUMNS
from vaultpulse.sources.avro import RECORD_DEFINITIONS
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import stream_table
from vaultpulse.streaming.job import AppendJob

_RECORD = RECORD_DEFINITIONS["typed_reading"]


def encode_records(readings_df: DataFrame) -> DataFrame:
    """Replace each reading's fields with an Avro `payload`, or with a rejection reason if they violate the schema."""
    metadata_columns = [
        name for name in readings_df.columns if name not in READING_COLUMNS
    ]
    date_range_reason = first_failed_check(
        date_range=~year(utc_day("date")).between(1, 9999)
    )
    validated_df = screen_readings(readings_df).withColumns(
        {
            "reason": coalesce("reason", date_range_reason),
            "fields": struct(*READING_COLUMNS),
        }
    )
    payload = when(col("reason").isNull(), avro_binary.encode_record(*_RECORD)).alias(
        "payload"
    )
    return with_columns_evaluated_once(
        validated_df, date=format_timestamp_millis("date")
    ).select(*metadata_columns, payload, *outcome_columns(col("fields")))


def screen_records(messages_df: DataFrame) -> DataFrame:
    """Decode each message's Avro `payload` into typed columns, adding a rejection reason if it is invalid."""
    decoded_df = with_columns_evaluated_once(
        avro_binary.decode_records(messages_df, "payload", *_RECORD),
        date=parse_time(col("date")),
    )
    reason = first_failed_check(
        undecodable=~col("is_decoded"), bad_date=col("date").isNull()
    )
    return decoded_df.withColumn("reason", reason).select(
        *messages_df.columns, *READING_COLUMNS, *outcome_columns()
    )


class RecordPublishJob(AppendJob):
    """Publishes readings that conform to the schema to `channel`, and quarantines the rest in a separate partition."""

    def __init__(
        self, readings_df: DataFrame, folder: str, channel: str = "typed_records"
    ):
        super().__init__(
            f"publish_{channel}",
            encode_records(readings_df),
            folder,
            channel,
            partition_by=[OUTCOME],
        )

    def payloads(self) -> DataFrame:
        """Return the stream of valid messages published to the channel."""
        return accepted(self.published())

    def quarantine(self) -> DataFrame:
        return quarantined(super().results()).select(
            "reading_id", "reason", "original.*"
        )

    def results(self) -> DataFrame:
        return accepted(super().results()).selectExpr(
            "reading_id", "hex(payload) AS payload_hex"
        )


class RecordDecodeJob(AppendJob):
    """Stores binary messages as typed readings and quarantines those that cannot be decoded."""

    def __init__(
        self, messages_df: DataFrame, folder: str, channel: str = "typed_readings"
    ):
        super().__init__(
            f"receive_{channel}",
            screen_records(messages_df),
            folder,
            channel,
            partition_by=[OUTCOME],
        )

    def readings(self) -> DataFrame:
        """Return the stream of decoded readings that windowed jobs consume."""
        return accepted(self.published()).drop("payload")

    def undecodable(self) -> DataFrame:
        return quarantined(super().results()).select("reading_id", "reason", "payload")

    def results(self) -> DataFrame:
        return accepted(super().results()).selectExpr(
            "reading_id", "hex(payload) AS payload_hex", *READING_COLUMNS
        )


@query
def typed_record_exchange_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Publish readings as binary Avro messages in the typed record schema, and decode them on the consumer side."""
    folder = create_work_folder(spark, "exchange")
    publish_job = RecordPublishJob(
        stream_table(spark, tables, "disk_readings"), folder
    ).catch_up()
    return RecordDecodeJob(publish_job.payloads(), folder).catch_up().results()
