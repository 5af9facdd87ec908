"""Persistent metrics for each micro-batch of a job: input row count, duration and latency."""

from __future__ import annotations

import json
import logging
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from vaultpulse.sources import storage
from vaultpulse.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = "job string, batch bigint, started_ts timestamp, n_tuples bigint, seconds double, latency_s double"

_ENTRY_OBSERVATION = "entry"


def observe_latency(df: DataFrame, entry_time: Column | str) -> DataFrame:
    """Observe each batch's earliest `entry_time`, so `latency_s` is measured from then to the end of the batch."""
    return df.observe(
        _ENTRY_OBSERVATION, F.min(unix_millis(entry_time)).alias("earliest_ms")
    )


def observe_input_latency(df: DataFrame) -> DataFrame:
    """Measure each batch's `latency_s` from `entered_ts` and drop that column, if it is present."""
    return (
        observe_latency(df, "entered_ts").drop("entered_ts")
        if "entered_ts" in df.columns
        else df
    )


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains readings that arrived before those of an earlier batch."""


class ProgressLog:
    """Persists the progress of every batch across restarts. Spark retains only a running query's recent batches."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        self._spark = spark
        self._folder = folder
        self._job = job
        self._next_batch = 0

    def record(self, query: StreamingQuery) -> None:
        """Log and persist metrics for the batches completed since the last call."""
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId < self._next_batch:
            return
        reports = list(
            filter(
                self._is_new_batch,
                (json.loads(progress.json) for progress in query.recentProgress),
            )
        )
        entries = [self._entry(report) for report in reports]
        for entry in entries:
            throughput_text = f"{entry['n_tuples']} tuples, {entry['n_tuples'] / entry['seconds']:.0f} per s"
            latency_text = (
                ""
                if entry["latency_s"] is None
                else f", latency {entry['latency_s']:.3f} s"
            )
            log.info(
                "%s batch %d: %s%s",
                self._job,
                entry["batch"],
                throughput_text,
                latency_text,
            )
        if entries:
            storage.write_text_file(
                self._spark, self._folder, "\n".join(map(json.dumps, entries))
            )
            self._next_batch = entries[-1]["batch"] + 1
        if dropped_count := sum(
            state["numRowsDroppedByWatermark"]
            for report in reports
            for state in report["stateOperators"]
        ):
            raise OutOfOrderError(
                f"{self._job} has lost timely readings of {dropped_count} groups that it had forgotten"
            )

    def _is_new_batch(self, report: dict[str, Any]) -> bool:
        return (
            "addBatch" in report["durationMs"] and report["batchId"] >= self._next_batch
        )

    def _entry(self, report: dict[str, Any]) -> dict[str, Any]:
        duration_s = max(report["durationMs"]["triggerExecution"], 1) / 1000
        end_time_s = (
            datetime.fromisoformat(report["timestamp"]).timestamp() + duration_s
        )
        entry_time_ms = (
            report.get("observedMetrics", {})
            .get(_ENTRY_OBSERVATION, {})
            .get("earliest_ms")
        )
        return {
            "job": self._job,
            "batch": report["batchId"],
            "started_ts": report["timestamp"],
            "n_tuples": report["numInputRows"],
            "seconds": duration_s,
            "latency_s": (
                None if entry_time_ms is None else end_time_s - entry_time_ms / 1000
            ),
        }


def throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return input rows per second of processing time for each job in `folder`, per 'batch' and for the whole 'run'.

    `latency_s` is the maximum over the batches covered; it is null only if none of their rows was relevant to the job.
    """
    progress_paths = storage.glob_paths(spark, folder.rstrip("/"), "jobs/*/progress")
    batches = (
        spark.read.schema(PROGRESS_SCHEMA).json(progress_paths)
        if progress_paths
        else empty_dataframe(spark, PROGRESS_SCHEMA)
    )
    totals = batches.groupingSets([["job", "batch"], ["job"]], "job", "batch").agg(
        F.min("started_ts").alias("started_ts"),
        F.sum("n_tuples").alias("n_tuples"),
        F.sum("seconds").alias("seconds"),
        (F.sum("n_tuples") / F.sum("seconds")).alias("tuples_per_s"),
        F.max("latency_s").alias("latency_s"),
    )
    return totals.selectExpr(
        "job", "if(batch IS NULL, 'run', 'batch') AS scope", "* EXCEPT (job)"
    )
