"""Daily results that are published once, when the daily window closes. Only a restatement corrects them."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.readings import disk_label
from vaultpulse.operators import moments
from vaultpulse.operators.closing import (
    get_daily_arrival_bounds,
    with_window_close_time,
    with_late_flag,
)
from vaultpulse.operators.ranking import failure_ranking
from vaultpulse.plans.vaults.questions import (
    FailureRankingQuery,
    WindowQuery,
    TemperatureQuery,
)
from vaultpulse.plans.vaults.restatement import DAY_KEYS, restate_days
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.sources.tables import read_table
from vaultpulse.streaming.job import InOrderJob, run_in_arrival_order
from vaultpulse.streaming.progress import observe_input_latency

log = logging.getLogger(__name__)

_DAYS_SCHEMA = "window_start timestamp, first_arrival timestamp, last_arrival timestamp, closed_ts timestamp, due_in bigint"
_COUNTS_SCHEMA = "window_start timestamp, closed_ts timestamp, vault_id int, fate string, n bigint, first_ts timestamp"


class ExpiryJob(InOrderJob):
    """Buffers counts for the open daily window, and appends its results to CSV once it closes.

    Readings that arrive exactly at the close time are included, so a day is published only after a later
    arrival, unless `whole_instants` guarantees that the source never splits an arrival timestamp across batches.

    Readings are counted per day, vault and `value`. The `fate` column holds each count's status: 'held'
    (buffered), 'due' (published in this batch) or 'dropped' (arrived too late).
    """

    unused: Sequence[str]

    def __init__(
        self,
        question: WindowQuery,
        value: Column,
        readings: DataFrame,
        folder: str,
        whole_instants: bool,
    ):
        matched_vault_id = when(question.counts(), col("vault_id"))
        source_df = observe_input_latency(readings).select(
            "ingest_ts",
            "date",
            matched_vault_id.alias("vault_id"),
            value.alias("value"),
        )
        super().__init__(f"{question.name}_at_expiry", source_df, folder)
        self._whole_instants = whole_instants
        self._days = self.state_table("days", _DAYS_SCHEMA)
        self._tallies = self.state_table(
            "tallies",
            f"{_COUNTS_SCHEMA}, {schema.dataframe_ddl(source_df.select('value'))}",
        )
        ddl = schema.dataframe_ddl(self.summarise(self._tallies.read(before=0)))
        self.published = self.output_table(
            f"{question.channel}/at_expiry", ddl, keys=DAY_KEYS, csv=True
        )

    @abstractmethod
    def summarise(self, counts: DataFrame) -> DataFrame:
        """Aggregate the value counts of complete days into daily results."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.replace(self._advanced_days(batch_df, batch_id), batch_id)
        self._tallies.append(self._tallied(batch_df, batch_id), batch_id)
        counts = self._tallies.written_in(batch_id)
        self.published.append(self.summarise(counts.filter("fate = 'due'")), batch_id)
        log.info(
            "%s batch %d: %d readings dropped, since their day had closed",
            self.name,
            batch_id,
            _count_dropped(counts),
        )

    def results(self) -> DataFrame:
        return self.published.read()

    def dropped(self) -> int:
        """Count the readings that matched the query but were dropped for arriving after their day closed."""
        return _count_dropped(self._tallies.read())

    def _advanced_days(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return all days seen so far, each with its close time and the batch that publishes it (`due_in`)."""
        arrival_bounds = self._days.read(before=batch_id).unionByName(
            get_daily_arrival_bounds(batch_df), allowMissingColumns=True
        )
        days = arrival_bounds.groupBy("window_start").agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.min("due_in").alias("due_in"),
        )
        latest_arrival = F.max("last_arrival").over(Window.partitionBy())
        closed_ts = col("closed_ts")
        is_closed = (
            closed_ts <= latest_arrival
            if self._whole_instants
            else closed_ts < latest_arrival
        )
        return with_window_close_time(days).withColumn(
            "due_in", coalesce("due_in", when(is_closed, batch_id))
        )

    def _tallied(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        days = self._days.written_in(batch_id).select(
            "window_start", "closed_ts", "due_in"
        )
        new_counts = batch_df.filter("vault_id IS NOT NULL").withColumn("n", lit(1))
        buffered_counts = (
            self._tallies.written_in(batch_id - 1)
            .filter("fate = 'held'")
            .withColumnRenamed("first_ts", "date")
        )
        all_counts = new_counts.unionByName(
            buffered_counts.select("date", "vault_id", "value", "n"),
            allowMissingColumns=True,
        )
        due_in = col("due_in")
        status = (
            when(col("is_late") | (due_in < batch_id), "dropped")
            .when(due_in == batch_id, "due")
            .otherwise("held")
        )
        grouped = with_late_flag(all_counts, days).groupBy(
            "window_start", "closed_ts", "vault_id", "value", status.alias("fate")
        )
        return grouped.agg(F.sum("n").alias("n"), F.min("date").alias("first_ts"))


def _count_dropped(counts: DataFrame) -> int:
    return counts.filter("fate = 'dropped'").agg(F.sum("n")).first()[0] or 0


class TemperatureExpiryJob(ExpiryJob):
    """Publishes each vault's daily temperature statistics as of window close."""

    unused = ("serial_number", "model", "failure", HOURS)

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        question: TemperatureQuery = TemperatureQuery(),
        whole_instants: bool = False,
    ):
        super().__init__(question, col(TEMPERATURE), readings, folder, whole_instants)

    def summarise(self, counts: DataFrame) -> DataFrame:
        keys = ["window_start", "vault_id", "closed_ts"]
        aggs = F.min("first_ts").alias("first_ts"), F.sum("n").alias("n_events")
        merged = moments.merge_moments(
            counts.select("*", *moments.repeated_value_moments("value", "n")),
            keys,
            *aggs,
        )
        stats = moments.mean().alias("mean_s194"), moments.sample_stddev().alias(
            "stddev_s194"
        )
        return merged.select(*keys, "first_ts", "n_events", *stats)


class RankingExpiryJob(ExpiryJob):
    """Publishes each day's top vaults by failure count as of window close."""

    unused = (HOURS, TEMPERATURE)

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        question: FailureRankingQuery = FailureRankingQuery(),
        whole_instants: bool = False,
    ):
        self._length = question.length
        super().__init__(
            question,
            when(question.counts(), disk_label()),
            readings,
            folder,
            whole_instants,
        )

    def summarise(self, counts: DataFrame) -> DataFrame:
        disk_failures = counts.withColumnsRenamed({"value": "disk", "n": "failures"})
        return failure_ranking(
            disk_failures, ["window_start", "closed_ts"], self._length
        )


def _run_expiry_job(
    job_type: type[ExpiryJob], spark: SparkSession, tables: str
) -> ExpiryJob:
    return run_in_arrival_order(
        spark, tables, partial(job_type, whole_instants=True), job_type.unused
    )


@query
def temperature_at_expiry_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each day's vault temperature statistics once, when the day closes."""
    return _run_expiry_job(TemperatureExpiryJob, spark, tables).results()


@query
def failure_ranking_at_expiry_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each day's top ten vaults by failure count once, when the day closes."""
    return _run_expiry_job(RankingExpiryJob, spark, tables).results()


@query
def temperature_late_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Restate the daily temperature rows published at expiry to include late readings."""
    return restate_days(
        read_table(spark, tables, "disk_readings"),
        _run_expiry_job(TemperatureExpiryJob, spark, tables).published,
    )
