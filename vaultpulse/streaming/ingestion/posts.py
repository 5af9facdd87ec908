"""Parse posted 39-field text lines into typed records for the input channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, lit, rpad, split, trim, when

from vaultpulse.catalog import query
from vaultpulse.functions.csv_text import quote_csv_field, format_csv_line
from vaultpulse.functions.readings import any_empty, is_header
from vaultpulse.functions.text import (
    DECIMAL_PATTERN,
    INT_PATTERN,
    parse_time,
    parse_whole,
)
from vaultpulse.operators.columns import with_columns_evaluated_once
from vaultpulse.operators.screening import (
    OUTCOME,
    accepted,
    first_failed_check,
    quarantined,
    outcome_columns,
)
from vaultpulse.schema import (
    HOURS,
    RAW_COLUMNS,
    READING_COLUMNS,
    REQUIRED_COLUMNS,
    TEMPERATURE,
)
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import stream_table
from vaultpulse.streaming.ingestion.decoding import decode_readings
from vaultpulse.streaming.job import AppendJob

_MILLISECOND_TEXT_LENGTH = len("2024-01-01T00:00:00.000")


def screen_posts(posts: DataFrame) -> DataFrame:
    """Validate each post, replacing its `body` with an input channel `payload` or a rejection reason.

    A payload is one CSV line of the seven reading fields, with the date truncated to milliseconds. An
    unparseable temperature is left empty and does not cause a rejection.
    """
    split_posts = with_columns_evaluated_once(posts, fields=split("body", ","))
    fields = {
        name: trim(get("fields", RAW_COLUMNS.index(name))) for name in READING_COLUMNS
    }
    parsed = with_columns_evaluated_once(
        split_posts, n_fields=array_size("fields"), **fields
    )
    rejection_reason = first_failed_check(
        bad_shape=~col("n_fields").eqNullSafe(len(RAW_COLUMNS)),
        header=is_header(),
        missing=any_empty(REQUIRED_COLUMNS),
        bad_date=parse_time(col("date")).isNull(),
        bad_number=~(
            col("failure").rlike(INT_PATTERN)
            & col("vault_id").rlike(INT_PATTERN)
            & col(HOURS).rlike(DECIMAL_PATTERN)
        ),
    )
    payload = format_csv_line(
        rpad("date", _MILLISECOND_TEXT_LENGTH, "0"),
        quote_csv_field(col("serial_number")),
        quote_csv_field(col("model")),
        col("failure").try_cast("int"),
        col("vault_id").try_cast("int"),
        col(HOURS),
        parse_whole(col(TEMPERATURE)),
    )
    metadata_columns = [name for name in posts.columns if name != "body"]
    validated = parsed.withColumn("reason", rejection_reason)
    return validated.select(
        *metadata_columns,
        when(col("reason").isNull(), payload).alias("payload"),
        *outcome_columns(col("body")),
    )


class PostIngestJob(AppendJob):
    """Writes valid posts to input/outcome=accepted and invalid ones to input/outcome=quarantined, in one commit."""

    def __init__(self, posts: DataFrame, folder: str):
        super().__init__(
            "post_ingest", screen_posts(posts), folder, "input", partition_by=[OUTCOME]
        )

    def payloads(self) -> DataFrame:
        """Return the input channel's accepted payloads as a stream."""
        return accepted(self.published())

    def quarantine(self) -> DataFrame:
        return quarantined(super().results()).selectExpr(
            "post_id", "received_ts", "reason", "original AS body"
        )

    def results(self) -> DataFrame:
        """Return every post with its `status`, plus the decoded reading if the status is 'ok'."""
        readings = decode_readings(
            accepted(super().results()).select("post_id", "payload")
        )
        valid_posts = readings.select(
            "post_id", lit("ok").alias("status"), *READING_COLUMNS
        )
        return valid_posts.unionByName(
            self.quarantine().selectExpr("post_id", "reason AS status"),
            allowMissingColumns=True,
        )


@query
def post_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Parse posted lines into typed seven-field records for the input channel, rejecting invalid ones with a reason."""
    posts = stream_table(spark, tables, "listener_posts")
    return (
        PostIngestJob(posts, create_work_folder(spark, "ingest")).catch_up().results()
    )
