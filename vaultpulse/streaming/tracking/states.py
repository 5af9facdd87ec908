"""Current-state tables: the latest reading per disk and all-time temperature statistics per vault."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, struct

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, first_failure_time
from vaultpulse.functions.utc import day_start
from vaultpulse.operators import moments
from vaultpulse.plans.vaults.questions import TemperatureQuery
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.sources.tables import read_table
from vaultpulse.streaming.job import ForeachBatchJob, UpsertJob, run_on_readings
from vaultpulse.streaming.progress import observe_input_latency

_VAULT_STATE_SCHEMA = f"vault_id int, n_archive bigint, n_stream bigint, first_ts timestamp, {moments.MOMENTS_SCHEMA}"


def disk_states(readings: DataFrame) -> DataFrame:
    """Return the latest state per disk by event time, so a late reading never overwrites a newer one."""
    value_columns = ("reading_id", "model", "vault_id", HOURS, TEMPERATURE)
    by_disk = readings.filter(all_not_null("date", "serial_number")).groupBy(
        "serial_number"
    )
    states = by_disk.agg(
        F.min("date").alias("first_ts"),
        F.max(struct("date", "ingest_ts", *value_columns)).alias("latest"),
        count("*").alias("n_readings"),
        first_failure_time().alias("failed_ts"),
    )
    latest_exprs = (
        "latest.date AS last_ts",
        *(f"latest.{name}" for name in value_columns),
    )
    return states.selectExpr(
        "serial_number", "first_ts", *latest_exprs, "n_readings", "failed_ts"
    )


class DiskStateJob(UpsertJob):
    """Keeps `disk_states` in a table keyed by serial number. A batch writes only the disks that it holds."""

    def __init__(self, readings: DataFrame, folder: str):
        super().__init__(
            "disk_state", disk_states(observe_input_latency(readings)), folder
        )
        self.table = self.output_table(
            "disk_states", schema.dataframe_ddl(self.source), keys=["serial_number"]
        )


class TemperatureStateJob(ForeachBatchJob):
    """Merges the stream into one persisted state row per vault. Historical data is read once, by `seed`.

    The seed is stored as batch 0 of the table, so streaming batches are stored starting at 1.
    """

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        question: TemperatureQuery = TemperatureQuery(),
    ):
        self._question = question
        super().__init__("temperature_state", self._counted(readings), folder)
        self._states = self.output_table(
            "temperature_states", _VAULT_STATE_SCHEMA, keys=["vault_id"]
        )

    def seed(self, archive: DataFrame) -> Self:
        """Initialise the state from historical readings, unless the table already has a batch."""
        if self._states.next_batch() == 0:
            history = self._counted(archive).withColumn("date", day_start("date"))
            self._states.replace(
                _aggregate_vault_states(history, "n_archive", "n_stream"), 0
            )
        return self

    def has_output(self) -> bool:
        return self._states.next_batch() > 1

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch_states = _aggregate_vault_states(
            batch_df, "n_stream", "n_archive"
        ).withColumn("is_fresh", lit(True))
        merged = moments.merge_moments(
            batch_states.unionByName(
                self._states.read(before=version), allowMissingColumns=True
            ),
            ["vault_id"],
            F.sum("n_archive").alias("n_archive"),
            F.sum("n_stream").alias("n_stream"),
            F.min("first_ts").alias("first_ts"),
            bool_or("is_fresh").alias("is_fresh"),
        )
        self._states.upsert(merged.filter("is_fresh"), version)

    def results(self) -> DataFrame:
        return self._states.read().select(
            "vault_id",
            "n_archive",
            "n_stream",
            expr("n_archive + n_stream AS n_events"),
            "first_ts",
            moments.mean().alias("mean_s194"),
            moments.sample_stddev().alias("stddev_s194"),
        )

    def _counted(self, readings: DataFrame) -> DataFrame:
        return observe_input_latency(readings.filter(self._question.counts())).select(
            "vault_id", "date", TEMPERATURE
        )


def _aggregate_vault_states(
    readings: DataFrame, count_column: str, zero_count_column: str
) -> DataFrame:
    counts = count("*").alias(count_column), lit(0).alias(zero_count_column)
    return readings.groupBy("vault_id").agg(
        *counts,
        F.min("date").alias("first_ts"),
        *moments.moment_aggregates(TEMPERATURE),
    )


@query
def disk_state_upsert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table with the latest known state of every disk, handling late readings correctly."""
    return run_on_readings(spark, tables, DiskStateJob).results()


@query
def temperature_state_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Keep all-time temperature statistics current by merging the stream into the persisted historical state."""

    def create_seeded_job(readings: DataFrame, folder: str) -> TemperatureStateJob:
        return TemperatureStateJob(readings, folder).seed(
            read_table(spark, tables, "smart_archive")
        )

    return run_on_readings(spark, tables, create_seeded_job).results()
