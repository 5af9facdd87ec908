"""Alerts for disks that stop reporting without having failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lead, lit, struct, unix_micros

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, is_failure
from vaultpulse.functions.utc import HOUR, SECOND, time_bucket
from vaultpulse.operators.spans import with_session_no
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.sources.storage import checkpointed, materialise_with_metrics
from vaultpulse.streaming.job import ForeachBatchJob, run_in_arrival_order
from vaultpulse.streaming.progress import observe_input_latency
from vaultpulse.streaming.tracking.stretch_table import IntervalTable

_SPAN_SCHEMA = "serial_number string, start_ts timestamp, end_ts timestamp, vault_id int, failed boolean, resumed_ts timestamp"


class InactivityJob(ForeachBatchJob):
    """Maintains a table of all inactivity periods longer than `timeout_us` microseconds, whether ended or ongoing.

    The state holds each disk's activity spans (usually just one) rather than its readings. A reading,
    however late, can only extend or merge spans, and the gaps between them are the inactivity periods. A
    span takes the vault of its last reading, and is marked `failed` if the disk failed during or before it.
    """

    def __init__(self, readings: DataFrame, folder: str, timeout_us: int = 48 * HOUR):
        failed = is_failure().eqNullSafe(True).alias("failed")
        reading_spans = observe_input_latency(
            readings.filter(all_not_null("date", "serial_number"))
        ).select(
            "serial_number",
            col("date").alias("start_ts"),
            col("date").alias("end_ts"),
            "vault_id",
            failed,
        )
        super().__init__("disk_silence", reading_spans, folder)
        self._patience = timeout_us
        self._spans = IntervalTable(
            self, "silence_alerts", _SPAN_SCHEMA, "serial_number", until="resumed_ts"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_spans = _merge_spans(
            batch_df.groupBy("serial_number", time_bucket("start_ts", self._patience))
        )
        new_spans, metrics = materialise_with_metrics(
            new_spans, checkpointed, earliest=unix_micros(F.min("start_ts"))
        )
        affected_disks = new_spans.groupBy("serial_number").agg(
            F.min("start_ts").alias("since")
        )
        existing_spans = checkpointed(
            self._spans.unsettled(affected_disks, metrics["earliest"], batch_id)
        )
        sessionised = with_session_no(
            existing_spans.select(*new_spans.columns).union(new_spans),
            "serial_number",
            self._patience,
        )
        disk_window = Window.partitionBy("serial_number").orderBy("start_ts")
        window_columns = {
            "failed": bool_or("failed").over(disk_window),
            "resumed_ts": lead("start_ts").over(disk_window),
        }
        merged_spans = _merge_spans(
            sessionised.groupBy("serial_number", "session_no")
        ).withColumns(window_columns)
        self._spans.revise(existing_spans, checkpointed(merged_spans), batch_id)

    def results(self) -> DataFrame:
        """Return the inactivity alerts.

        An ongoing gap extends to the latest event time of any disk, so durations are computed on read.
        """
        spans = self._spans.read()
        max_event_time_us = (
            spans.filter("resumed_ts IS NULL")
            .agg(unix_micros(F.max("end_ts")))
            .first()[0]
        )
        gap_us = coalesce(
            unix_micros("resumed_ts"), lit(max_event_time_us)
        ) - unix_micros("end_ts")
        alerts = spans.filter((gap_us > self._patience) & ~col("failed")).withColumn(
            "silent_s", gap_us / SECOND
        )
        return alerts.selectExpr(
            "serial_number",
            "end_ts AS silent_from",
            "resumed_ts",
            "silent_s",
            "vault_id",
        )


def _merge_spans(grouped_spans: GroupedData) -> DataFrame:
    """Merge each group of spans into a single span."""
    last_reading = F.max(struct("end_ts", "vault_id")).alias("last")
    merged = grouped_spans.agg(
        F.min("start_ts").alias("start_ts"),
        last_reading,
        bool_or("failed").alias("failed"),
    )
    return merged.select("serial_number", "start_ts", "last.*", "failed")


@query
def disk_silence_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Alert on disks that stop reporting for more than two days without having reported a failure."""
    return run_in_arrival_order(
        spark, tables, InactivityJob, unused=["reading_id", "model", HOURS, TEMPERATURE]
    ).results()
