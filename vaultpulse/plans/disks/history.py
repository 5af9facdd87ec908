"""Track changes between consecutive readings of each disk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, is_failure, is_finite
from vaultpulse.functions.utc import HOUR, MINUTE, micros_between, time_bucket
from vaultpulse.operators.screening import first_failed_check
from vaultpulse.operators.sequences import (
    KeyedSequences,
    transform_sequences,
    previous_row,
)
from vaultpulse.schema import HOURS
from vaultpulse.sources.tables import read_table

# A counter is stuck if unchanged for STUCK_HOURS, and jumps if it increases by more than elapsed time plus JUMP_HOURS.
STUCK_HOURS = 12
JUMP_HOURS = 2


def transform_disk_sequences(
    readings: DataFrame,
    transform: Callable[[KeyedSequences], DataFrame],
    *tie_breakers: str,
) -> DataFrame:
    """Do `work` on each disk's readings by date. A serial number that very many rows share is cut into minutes."""
    order = ["date", *tie_breakers]
    valid_readings = readings.filter(all_not_null("serial_number", *order))
    return transform_sequences(
        valid_readings, "serial_number", order, time_bucket("date", MINUTE), transform
    )


def build_vault_assignments(readings: DataFrame) -> DataFrame:
    """Return one row per continuous assignment of a disk to a vault; `valid_to` is null for the current one."""
    with_metrics = readings.withColumns(
        {"n_readings": lit(1), "failed": is_failure().eqNullSafe(True)}
    )
    return transform_disk_sequences(
        with_metrics, _build_assignment_intervals, "vault_id"
    )


def _build_assignment_intervals(disks: KeyedSequences) -> DataFrame:
    aggs = F.sum("n_readings").alias("n_readings"), bool_or("failed").alias("failed")
    with_runs = disks.thinned(*aggs).runs(col("vault_id"))
    return with_runs.groupBy(
        "serial_number", col("run_no").cast("int").alias("stay_no"), "vault_id"
    ).agg(
        F.min("date").alias("valid_from"),
        F.max("date").alias("last_ts"),
        F.max("next_run").alias("valid_to"),
        *aggs,
    )


def detect_hours_anomalies(readings: DataFrame) -> DataFrame:
    """Return the readings where a disk's power-on hours counter decreased, was stuck or jumped."""
    return transform_disk_sequences(
        readings.filter(is_finite(HOURS)).withColumn(
            "hours", col(HOURS).cast("double")
        ),
        _detect_sequence_anomalies,
    )


def _detect_sequence_anomalies(disks: KeyedSequences) -> DataFrame:
    with_previous = disks.greatest("hours").scan(previous=previous_row("date", "hours"))
    elapsed_hours = micros_between("previous.date", "date") / HOUR
    delta = col("hours") - col("previous.hours")
    anomaly_type = first_failed_check(
        backwards=delta < 0,
        stuck=(delta == 0) & (elapsed_hours >= STUCK_HOURS),
        jump=delta > elapsed_hours + JUMP_HOURS,
    )
    anomalies = with_previous.withColumn("kind", anomaly_type).filter(
        all_not_null("kind")
    )
    return anomalies.selectExpr(
        "serial_number",
        "date",
        "kind",
        "hours",
        "previous.date AS previous_ts",
        "previous.hours AS previous_hours",
    )


@query
def disk_vault_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build each disk's vault assignment history, so that failures can be traced across moves."""
    return build_vault_assignments(read_table(spark, tables, "disk_readings"))


@query
def disk_hours_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Find power-on hours counters that decrease, get stuck or jump, since they distort the quartiles."""
    return detect_hours_anomalies(read_table(spark, tables, "disk_readings"))
