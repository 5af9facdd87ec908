"""Clean raw string rows and cast them to typed readings.

A row is dropped if it is incomplete or an embedded header, and rejected if a required field cannot
be cast. Values that are merely suspicious, such as hours below 1, are kept; profiling reports them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from vaultpulse.catalog import query
from vaultpulse.functions.readings import any_empty, is_header
from vaultpulse.functions.text import parse_decimal, parse_int, parse_time, parse_whole
from vaultpulse.functions.utc import utc_day
from vaultpulse.operators.columns import with_columns_evaluated_once, trimmed
from vaultpulse.operators.screening import (
    OUTCOME,
    accepted,
    first_failed_check,
    outcome_columns,
)
from vaultpulse.schema import (
    ARCHIVE_TYPES,
    HOURS,
    RAW_COLUMNS,
    READING_COLUMNS,
    REQUIRED_COLUMNS,
)
from vaultpulse.sources.batch_table import publish
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table


def is_complete() -> Column:
    """Return whether a trimmed row has all required fields and is not a header."""
    return ~any_empty(REQUIRED_COLUMNS) & ~is_header()


def cast_required_columns(trimmed: DataFrame) -> DataFrame:
    """Cast the required fields of trimmed rows, and add a `reason` for the first cast that fails.

    Integers are cast first, so that a filter on vault or failure skips the other casts for most rows.
    """
    with_integers = with_columns_evaluated_once(
        trimmed, failure=parse_int(col("failure")), vault_id=parse_int(col("vault_id"))
    )
    typed = with_columns_evaluated_once(
        with_integers,
        date=parse_time(col("date")),
        s9_power_on_hours=parse_decimal(col(HOURS)),
    )
    cast_failures = {
        f"bad_{name}": col(name).isNull()
        for name in ("date", "failure", "vault_id", HOURS)
    }
    return typed.withColumn("reason", first_failed_check(**cast_failures))


def typed_readings(
    raw: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the valid rows of `raw` as typed readings, keeping the time of day and casting hours to double.

    `columns` must include the required columns. Optional columns are null unless they hold a whole number.
    `passthrough_columns` are returned unchanged.
    """
    optional_columns = [name for name in columns if name not in REQUIRED_COLUMNS]
    complete_rows = trimmed(
        raw, REQUIRED_COLUMNS, *optional_columns, *passthrough_columns
    ).filter(is_complete())
    optional_casts = {
        name: parse_whole(col(name), ARCHIVE_TYPES[name]) for name in optional_columns
    }
    return (
        cast_required_columns(complete_rows)
        .filter("reason IS NULL")
        .selectExpr(*columns, *passthrough_columns)
        .withColumns(optional_casts)
    )


def screen_raw(raw: DataFrame) -> DataFrame:
    """Cast complete rows to the six typed daily columns. Rejected rows carry their source text and a reason."""
    complete_rows = trimmed(raw, REQUIRED_COLUMNS).filter(is_complete())
    return cast_required_columns(
        complete_rows.withColumn("text", struct(*REQUIRED_COLUMNS))
    ).select(
        utc_day("date").alias("date"),
        "serial_number",
        "model",
        (col("failure") != 0).alias("failure"),
        "vault_id",
        HOURS,
        *outcome_columns(to_json("text")),
    )


def clean_raw(raw: DataFrame, folder: str) -> DataFrame:
    """Write the cleaned table and its quarantine to `folder` as Parquet, in one commit."""
    return publish(screen_raw(raw), folder, split_by=OUTCOME)


def convert_raw(raw: DataFrame, folder: str) -> DataFrame:
    """Write the valid rows to `folder` as Parquet, with all columns cast to the archive schema."""
    archive_casts = {
        "date": utc_day("date"),
        HOURS: col(HOURS).cast(ARCHIVE_TYPES[HOURS]),
    }
    return publish(typed_readings(raw, RAW_COLUMNS).withColumns(archive_casts), folder)


@query
def raw_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw export into a typed six-column daily table, and quarantine rows that cannot be cast."""
    return accepted(
        clean_raw(
            read_table(spark, tables, "smart_raw"), create_work_folder(spark, "clean")
        )
    )


@query
def raw_typed_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Convert all columns of the raw export to the archive schema."""
    return convert_raw(
        read_table(spark, tables, "smart_raw"), create_work_folder(spark, "typed")
    )
