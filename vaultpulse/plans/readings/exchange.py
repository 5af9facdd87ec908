"""Prepare typed readings for downstream systems: validate them against the record schema, or export them as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.readings import is_finite
from vaultpulse.functions.text import empty_as_null
from vaultpulse.operators.screening import OUTCOME, quarantined, outcome_columns
from vaultpulse.schema import HOURS, READING_COLUMNS, READING_TYPES, REQUIRED_COLUMNS
from vaultpulse.sources.batch_table import open_table, publish
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table, table_path


def screen_readings(readings: DataFrame) -> DataFrame:
    """Return the readings unchanged, with the fields that violate the record schema listed in `reason`.

    Required fields must be non-null, the failure flag 0 or 1, and the hours finite.
    """
    schema.require_columns(readings, READING_TYPES)
    rules = {name: col(name).isNotNull() for name in REQUIRED_COLUMNS}
    rules |= {"failure": col("failure").isin(0, 1), HOURS: is_finite(HOURS)}
    violations = concat_ws(
        ",", *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
    return readings.withColumn("reason", empty_as_null(violations)).select(
        *readings.columns, *outcome_columns()
    )


def validate_readings(readings: DataFrame, folder: str) -> DataFrame:
    """Write the valid readings and the quarantine to `folder`, and return the violations."""
    rejected = quarantined(publish(screen_readings(readings), folder, split_by=OUTCOME))
    return rejected.selectExpr(
        "reading_id",
        "ingest_ts",
        "reason AS violations",
        "size(split(reason, ',')) AS n_violations",
    )


def export_readings(readings: DataFrame, folder: str) -> DataFrame:
    """Write the readings losslessly to CSV files in `folder`, and return them as read back from those files."""
    schema.require_columns(readings, READING_TYPES)
    return publish(readings.select("reading_id", *READING_COLUMNS), folder, csv=True)


@query
def readings_record_validation(spark: SparkSession, tables: str) -> DataFrame:
    """List the readings that violate the record schema shared by the ingestion and streaming jobs."""
    readings = open_table(spark, table_path(tables, "disk_readings"))
    return validate_readings(readings, create_work_folder(spark, "validated"))


@query
def readings_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Export the readings to CSV files and read them back with their schema, preserving every value."""
    return export_readings(
        read_table(spark, tables, "disk_readings"), create_work_folder(spark, "csv")
    )
