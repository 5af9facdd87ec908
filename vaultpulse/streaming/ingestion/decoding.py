"""Decode the input topic's CSV messages into typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, trim

from vaultpulse.functions.csv_text import parse_csv_fields, unescaped
from vaultpulse.functions.text import (
    empty_as_null,
    parse_decimal,
    parse_int,
    parse_time,
)
from vaultpulse.operators.columns import with_columns_evaluated_once
from vaultpulse.operators.screening import accepted, first_failed_check, outcome_columns
from vaultpulse.schema import HOURS, READING_COLUMNS, TEMPERATURE


def _field(name: str) -> Column:
    return trim(get("fields", READING_COLUMNS.index(name)))


def _cast_fields(fields_df: DataFrame) -> DataFrame:
    """Cast CSV fields to typed columns. Filter columns are parsed first, and the rest only if a job uses them."""
    filter_columns_df = with_columns_evaluated_once(
        fields_df,
        failure=parse_int(_field("failure")),
        vault_id=parse_int(_field("vault_id")),
    )
    return with_columns_evaluated_once(
        filter_columns_df, date=parse_time(_field("date"))
    ).withColumns(
        {
            "serial_number": unescaped(empty_as_null(_field("serial_number"))),
            "model": unescaped(empty_as_null(_field("model"))),
            HOURS: parse_decimal(_field(HOURS), "float"),
            TEMPERATURE: parse_int(_field(TEMPERATURE)),
        }
    )


def screen_messages(messages: DataFrame) -> DataFrame:
    """Replace each `payload` with the seven typed reading columns, adding a rejection reason if it is invalid.

    Only the date is required; any other field that is empty or unparseable becomes null.
    """
    reason = first_failed_check(
        no_payload=col("payload").isNull(),
        broken_quoting=col("fields").isNull(),
        field_count=array_size("fields") != len(READING_COLUMNS),
        bad_date=col("date").isNull(),
    )
    metadata_columns = [name for name in messages.columns if name != "payload"]
    validated_df = _cast_fields(
        with_columns_evaluated_once(messages, fields=parse_csv_fields(col("payload")))
    ).withColumn("reason", reason)
    return validated_df.select(
        *metadata_columns, *READING_COLUMNS, *outcome_columns(col("payload"))
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and return only valid readings, for jobs that do not quarantine invalid messages themselves."""
    return accepted(screen_messages(messages))
