"""Jobs that deduplicate readings, serialise them as JSON, or write them to Kafka or the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring_index, when

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.json_text import to_json_object
from vaultpulse.functions.readings import is_finite
from vaultpulse.operators.joins import broadcast_if_small, null_safe_join
from vaultpulse.operators.periods import DAY_NO, DayRanges, day_number
from vaultpulse.schema import HOURS, READING_COLUMNS
from vaultpulse.sources.storage import staged
from vaultpulse.sources.tables import empty_dataframe
from vaultpulse.sources.topics import Topic
from vaultpulse.streaming.job import (
    AppendJob,
    ForeachBatchJob,
    run_in_arrival_order,
    run_on_readings,
)
from vaultpulse.streaming.progress import observe_input_latency


class DedupJob(ForeachBatchJob):
    """Writes each distinct reading once, no matter how late a duplicate arrives.

    A streaming `dropDuplicates` would keep every reading in state indefinitely and shuffle all of its
    duplicates to the same task. This job deduplicates map-side and anti-joins against its own output
    instead. The output is partitioned by day, and each batch reads only the days that it contains.
    """

    def __init__(
        self, readings: DataFrame, folder: str, channel: str = "readings_once"
    ):
        super().__init__(
            f"dedup_{channel}",
            observe_input_latency(readings).select(*READING_COLUMNS, day_number()),
            folder,
        )
        self._written = self.output_table(
            channel, schema.dataframe_ddl(self.source), partition_by=[DAY_NO]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = (
            self._unseen(staged(batch_df.distinct()), batch_id)
            if batch_id > 0
            else batch_df.distinct()
        )
        self._written.append(deduplicated.hint("rebalance", DAY_NO), batch_id)

    def results(self) -> DataFrame:
        return self._written.read().drop(DAY_NO)

    def _unseen(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        existing = self._written.read(batch_id, where=DayRanges.of(incoming).hold_day())
        candidate_matches = null_safe_join(
            existing,
            broadcast_if_small(incoming.select("date").distinct()),
            ["date"],
            "semi",
        )
        return null_safe_join(incoming, candidate_matches, READING_COLUMNS, "anti")


def to_json_messages(readings: DataFrame) -> DataFrame:
    """Serialise each reading as a one-line JSON object with all seven keys.

    Non-finite hours become null because JSON cannot represent them.
    """
    sanitised = readings.withColumn(HOURS, when(is_finite(HOURS), col(HOURS)))
    date_text = substring_index(substring_index("message", '"', 4), '"', -1)
    return sanitised.withColumn("message", to_json_object(*READING_COLUMNS)).select(
        "reading_id",
        "message",
        when(col("date").isNotNull(), date_text).alias("date_text"),
        expr(" + ".join(f"int({name} IS NULL)" for name in READING_COLUMNS)).alias(
            "n_null_fields"
        ),
    )


class JsonJob(AppendJob):
    """Publishes the readings as JSON messages."""

    def __init__(
        self, readings: DataFrame, folder: str, channel: str = "readings_json"
    ):
        super().__init__(
            f"json_{channel}",
            to_json_messages(observe_input_latency(readings)),
            folder,
            channel,
        )

    def payloads(self) -> DataFrame:
        return self.published().selectExpr("message AS payload")


class KafkaSinkJob(ForeachBatchJob):
    """Sends each `payload` of a stream to a Kafka topic. Delivery is at-least-once: a failure may cause duplicates."""

    def __init__(self, messages: DataFrame, folder: str, topic: Topic):
        super().__init__(
            f"kafka_{topic.name}",
            observe_input_latency(messages).select("payload"),
            folder,
        )
        self._topic = topic

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._topic.send(batch_df)

    def results(self) -> DataFrame:
        return self._topic.read(self.spark)


class PrintJob(ForeachBatchJob):
    """Prints the first rows of each batch and stores nothing. Spark's console sink would collect entire batches."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.show(truncate=False)

    def results(self) -> DataFrame:
        return empty_dataframe(self.spark, schema.dataframe_ddl(self.source))


@query
def readings_dedup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate redelivered readings so that counts and rankings include each reading once."""
    return run_in_arrival_order(
        spark, tables, DedupJob, unused=["reading_id"]
    ).results()


@query
def readings_json_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the readings as JSON messages for the consumers of an output channel."""
    return run_on_readings(spark, tables, JsonJob).results()
