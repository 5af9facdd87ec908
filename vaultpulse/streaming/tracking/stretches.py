"""Streaming interval detection: overheating episodes per disk and failure bursts per vault.

A late reading may extend, merge or split intervals. Both jobs update only the intervals a batch can affect,
and extend each one from its stored aggregates, so the cost does not grow with the interval's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, is_failure
from vaultpulse.functions.utc import HOUR, shift_time, time_bucket
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.sequences import KeyedSequences
from vaultpulse.operators.spans import with_session_no
from vaultpulse.plans.disks.history import transform_disk_sequences
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.sources.storage import checkpointed, materialise_with_metrics
from vaultpulse.streaming.job import ForeachBatchJob, run_in_arrival_order
from vaultpulse.streaming.progress import observe_input_latency
from vaultpulse.streaming.tracking.stretch_table import IntervalTable

_EPISODE_SCHEMA = "serial_number string, start_ts timestamp, end_ts timestamp, n_points bigint, peak_s194 int, cooled_ts timestamp"
_BURST_SCHEMA = "vault_id int, start_ts timestamp, end_ts timestamp, failures bigint"


def _materialise_with_min_time(df: DataFrame) -> tuple[DataFrame, int | None]:
    materialised_df, metrics = materialise_with_metrics(
        df, checkpointed, earliest=unix_micros(F.min("since"))
    )
    return materialised_df, metrics["earliest"]


class OverheatJob(ForeachBatchJob):
    """Detects episodes of consecutive readings at or above `threshold` degrees. Timestamp ties use the maximum.

    The job logs each disk's temperatures, and a batch reprocesses them from its earliest event time for that disk.
    An episode is reprocessed from its start only if the batch has a below-threshold reading inside it.
    """

    def __init__(self, readings: DataFrame, folder: str, threshold: int = 50):
        columns = ("serial_number", "date", TEMPERATURE)
        super().__init__(
            "overheat_episodes",
            observe_input_latency(readings.filter(all_not_null(*columns))).select(
                *columns
            ),
            folder,
        )
        self._is_hot = col(TEMPERATURE) >= threshold
        self._log = self.state_table("points", schema.dataframe_ddl(self.source))
        self._episodes = IntervalTable(
            self, self.name, _EPISODE_SCHEMA, "serial_number", until="cooled_ts"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(batch_df, batch_id)
        new_points = self._log.written_in(batch_id)
        if batch_id == 0:
            episodes = checkpointed(self._find(new_points))
            self._episodes.revise(episodes.limit(0), episodes, batch_id)
            return
        first_cool = F.min(when(~self._is_hot, col("date"))).alias("first_cool")
        by_disk = new_points.groupBy("serial_number")
        has_hot_reading = bool_or(self._is_hot).alias("adds")
        updated_disks, min_since = _materialise_with_min_time(
            by_disk.agg(F.min("date").alias("since"), first_cool, has_hot_reading)
        )
        old_episodes = checkpointed(
            self._episodes.unsettled(updated_disks, min_since, batch_id)
        )
        self._episodes.revise(
            old_episodes,
            checkpointed(
                self._revised(old_episodes, updated_disks.filter("adds"), batch_id)
            ),
            batch_id,
        )

    def results(self) -> DataFrame:
        return self._episodes.read()

    def _revised(
        self, old_episodes: DataFrame, hot_disks: DataFrame, batch_id: int
    ) -> DataFrame:
        """Recompute the affected episodes.

        An episode that starts before the reprocessed range is represented by one placeholder point.
        Its point count and end time are corrected afterwards.
        """
        episode_bounds = old_episodes.selectExpr(
            "serial_number",
            "if(first_cool <= end_ts, least(since, start_ts), since) AS since",
        )
        lower_bounds = episode_bounds.unionByName(
            hot_disks.select(*episode_bounds.columns)
        ).groupBy("serial_number")
        lower_bounds, min_since = _materialise_with_min_time(
            lower_bounds.agg(F.min("since").alias("since"))
        )
        is_recent = col("date") >= timestamp_micros(lit(min_since).cast("bigint"))
        old_points, new_points = (
            points.join(lower_bounds, "serial_number")
            .filter("date >= since")
            .drop("since")
            for points in (
                self._log.read(batch_id, is_recent),
                self._log.written_in(batch_id),
            )
        )
        old_points = checkpointed(old_points)
        carried_over = (
            old_episodes.drop("since")
            .join(lower_bounds, "serial_number")
            .filter("start_ts < since")
        )
        episodes = self._find(
            old_points.union(new_points).union(
                carried_over.select("serial_number", "start_ts", "peak_s194")
            )
        )

        reprocessed_count = count_distinct(
            when(col("date") <= col("end_ts"), col("date"))
        )
        adjustments = carried_over.join(old_points, "serial_number", "left").groupBy(
            "serial_number", "start_ts"
        )
        adjustments = adjustments.agg(
            (F.max("n_points") - 1 - reprocessed_count).alias("unread"),
            F.max("end_ts").alias("reached"),
        )
        corrected_columns = {
            "n_points": expr("n_points + zeroifnull(unread)"),
            "end_ts": greatest("end_ts", "reached"),
        }
        return (
            episodes.join(adjustments, ["serial_number", "start_ts"], "left")
            .withColumns(corrected_columns)
            .select(*episodes.columns)
        )

    def _find(self, points: DataFrame) -> DataFrame:
        hot_disks = broadcast_if_small(
            points.filter(self._is_hot).select("serial_number").distinct()
        )
        return transform_disk_sequences(
            points.join(hot_disks, "serial_number", "semi"), self._runs
        )

    def _runs(self, sequences: KeyedSequences) -> DataFrame:
        hot_points = (
            sequences.greatest(TEMPERATURE).runs(self._is_hot).filter(self._is_hot)
        )
        episodes = hot_points.groupBy("serial_number", "run_no").agg(
            F.min("date").alias("start_ts"),
            F.max("date").alias("end_ts"),
            count("*").alias("n_points"),
            F.max(TEMPERATURE).alias("peak_s194"),
            F.max("next_run").alias("cooled_ts"),
        )
        return episodes.drop("run_no")


class FailureBurstJob(ForeachBatchJob):
    """Sessionises each vault's failures into bursts, with at most `max_gap` microseconds between consecutive failures.

    Each batch is pre-aggregated into time buckets of length `max_gap`, which are merged with adjacent bursts.
    Distinct counts cannot be merged, so `results` computes them from a log of the failed disks.
    """

    def __init__(self, readings: DataFrame, folder: str, max_gap: int = 24 * HOUR):
        failures = observe_input_latency(
            readings.filter(is_failure() & all_not_null("date", "vault_id"))
        )
        bucket = time_bucket("date", max_gap).alias("period")
        events = failures.select("vault_id", bucket, "date", "serial_number", "model")
        super().__init__("failure_bursts", events, folder)
        self._max_gap = max_gap
        self._log = self.state_table("failures", schema.dataframe_ddl(self.source))
        self._bursts = IntervalTable(
            self, self.name, _BURST_SCHEMA, "vault_id", until="end_ts"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(batch_df, batch_id)
        aggs = (
            F.min("date").alias("start_ts"),
            F.max("date").alias("end_ts"),
            count("*").alias("failures"),
        )
        buckets = (
            self._log.written_in(batch_id)
            .groupBy("vault_id", "period")
            .agg(*aggs)
            .drop("period")
        )
        old_bursts = buckets.limit(0)
        if batch_id > 0:
            updated_vaults = buckets.groupBy("vault_id").agg(
                shift_time(F.min("start_ts"), -self._max_gap).alias("since")
            )
            old_bursts = checkpointed(
                self._bursts.unsettled(
                    *_materialise_with_min_time(updated_vaults), batch_id
                ).drop("since")
            )
        sessions = with_session_no(
            buckets.unionByName(old_bursts), "vault_id", self._max_gap
        )
        merged = sessions.groupBy("vault_id", "session_no").agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("failures").alias("failures"),
        )
        self._bursts.revise(
            old_bursts, checkpointed(merged.drop("session_no")), batch_id
        )

    def results(self) -> DataFrame:
        bursts = self._bursts.read()
        buckets = sequence(
            time_bucket("start_ts", self._max_gap), time_bucket("end_ts", self._max_gap)
        )
        failures = self._log.read().join(
            bursts.withColumn("period", explode(buckets)), ["vault_id", "period"]
        )
        counts = count_distinct("serial_number").alias("n_disks"), count_distinct(
            "model"
        ).alias("n_models")
        return failures.groupBy(*bursts.columns).agg(*counts)


@query
def overheat_episodes_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Detect episodes in which a disk reports consecutive temperatures of 50 degrees or more."""
    unused_columns = ("reading_id", "model", "failure", "vault_id", HOURS)
    return run_in_arrival_order(spark, tables, OverheatJob, unused_columns).results()


@query
def failure_bursts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Group each vault's failures into bursts, which may span fixed window boundaries."""
    return run_in_arrival_order(
        spark, tables, FailureBurstJob, ("reading_id", HOURS, TEMPERATURE), is_failure()
    ).results()
