"""Drill-down queries for the values, rows and disks counted in the data quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, trim

from vaultpulse.catalog import query
from vaultpulse.functions.readings import is_header
from vaultpulse.functions.text import (
    BELOW_ONE_PATTERN,
    FRACTIONAL_PATTERN,
    INT_PATTERN,
    parse_decimal,
    parse_time,
)
from vaultpulse.functions.utc import utc_day
from vaultpulse.operators.columns import with_columns_evaluated_once, trimmed
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.plans.raw.cleaning import is_complete, typed_readings
from vaultpulse.schema import HOURS, RAW_COLUMNS, REQUIRED_COLUMNS
from vaultpulse.sources.tables import read_table


def find_invalid_vault_ids(raw: DataFrame) -> DataFrame:
    """Return each non-integer vault id found in complete rows, with its row and distinct disk counts."""
    invalid_rows = trimmed(raw, REQUIRED_COLUMNS).filter(
        ~col("vault_id").rlike(INT_PATTERN) & is_complete()
    )
    count_exprs = count("*").alias("n_rows"), count_distinct("serial_number").alias(
        "n_disks"
    )
    return invalid_rows.groupBy(col("vault_id").alias("vault_text")).agg(*count_exprs)


def fractional_hours(raw: DataFrame) -> DataFrame:
    """Return the valid readings with fractional hours; `fraction` has the same sign as the hours."""
    readings = typed_readings(
        raw.filter(trim(HOURS).rlike(FRACTIONAL_PATTERN)), REQUIRED_COLUMNS
    )
    return readings.withColumns(
        {"date": utc_day("date"), "fraction": col(HOURS) % 1}
    ).drop("failure")


def find_suspect_disks(raw: DataFrame) -> DataFrame:
    """The disks with a dash in their serial number or a reading of less than one power-on hour."""
    data_rows = trimmed(raw, ["serial_number", "vault_id", HOURS]).filter(
        (col("serial_number") != "") & ~is_header()
    )
    parsed = with_columns_evaluated_once(data_rows, hours=parse_decimal(col(HOURS)))
    # Match on the raw string, because a value just below 1 can round to 1 as a double.
    has_low_hours = (col("hours") <= 1) & col(HOURS).rlike(BELOW_ONE_PATTERN)
    disks = parsed.groupBy("serial_number").agg(
        col("serial_number").contains("-").alias("has_dash"),
        count("*").alias("n_rows"),
        count_if(has_low_hours).alias("n_low_hours"),
        F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"),
    )
    return disks.filter("has_dash OR n_low_hours > 0")


def find_key_conflicts(raw: DataFrame) -> DataFrame:
    """Return each duplicate (day, disk) key with its row count, distinct version count and conflicting columns.

    Duplicate keys are found from the two key columns alone, so only their rows are compared on all columns.
    """
    key_columns = ["event_day", "disk"]
    keyed = with_columns_evaluated_once(
        raw, event_day=utc_day(parse_time(trim("date"))), disk=trim("serial_number")
    )
    keyed = keyed.filter("event_day IS NOT NULL AND disk != ''")
    duplicate_keys = broadcast_if_small(
        keyed.groupBy(*key_columns).count().filter("count > 1").drop("count")
    )
    duplicate_rows = trimmed(
        keyed.join(duplicate_keys, key_columns, "left_semi"), RAW_COLUMNS, "event_day"
    )
    versions = duplicate_rows.groupBy("event_day", *RAW_COLUMNS).count()
    conflicts_sql = ", ".join(
        f"if(min({name}) != max({name}), '{name}', NULL)" for name in RAW_COLUMNS
    )
    return versions.groupBy("event_day", "serial_number").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        expr(f"concat_ws(',', {conflicts_sql})").alias("differing_columns"),
    )


@query
def raw_vault_not_integer(spark: SparkSession, tables: str) -> DataFrame:
    """List the vault ids in the raw export that cannot be cast to an integer."""
    return find_invalid_vault_ids(read_table(spark, tables, "smart_raw"))


@query
def raw_fractional_hours(spark: SparkSession, tables: str) -> DataFrame:
    """List the readings with fractional power-on hours, to decide whether hours can be stored as integers."""
    return fractional_hours(read_table(spark, tables, "smart_raw"))


@query
def raw_suspect_disks(spark: SparkSession, tables: str) -> DataFrame:
    """Name the disks with a dash in their serial number or with fewer than one power-on hour."""
    return find_suspect_disks(read_table(spark, tables, "smart_raw"))


@query
def raw_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find disks with multiple raw records for a day, and distinguish exact duplicates from conflicting values."""
    return find_key_conflicts(read_table(spark, tables, "smart_raw"))
