"""Disk reading schemas, from the raw export to the typed stream."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# The columns of a SMART export, in file order: five leading fields, then 34 attributes.
LEADING_COLUMNS = ("date", "serial_number", "model", "failure", "vault_id")
SMART_ATTRIBUTES = (
    "s1_read_error_rate",
    "s2_throughput_performance",
    "s3_spin_up_time",
    "s4_start_stop_count",
    "s5_reallocated_sector_count",
    "s7_seek_error_rate",
    "s8_seek_time_performance",
    "s9_power_on_hours",
    "s10_spin_retry_count",
    "s12_power_cycle_count",
    "s173_wear_leveling_count",
    "s174_unexpected_power_loss_count",
    "s183_sata_downshift_count",
    "s187_reported_uncorrectable_errors",
    "s188_command_timeout",
    "s189_high_fly_write_",
    "s190_airflow_temperature_cel",
    "s191_g_sense_error_rate",
    "s192_power_off_retract_count",
    "s193_load_unload_cycle_count",
    "s194_temperature_celsius",
    "s195_hardware_ecc_recovered",
    "s196_reallocated_event_count",
    "s197_current_pending_sector",
    "s198_offline_uncorrectable",
    "s199_udma_crc_error_count",
    "s200_multi_zone_error_rate",
    "s220_disk_shift",
    "s222_loaded_hours",
    "s223_load_retry_count",
    "s226_load_in_time",
    "s240_head_flying_hours",
    "s241_total_lbas_written",
    "s242_total_lbas_read",
)
RAW_COLUMNS = LEADING_COLUMNS + SMART_ATTRIBUTES

HOURS = "s9_power_on_hours"
TEMPERATURE = "s194_temperature_celsius"
ERROR_COUNTERS = (
    "s5_reallocated_sector_count",
    "s187_reported_uncorrectable_errors",
    "s197_current_pending_sector",
    "s198_offline_uncorrectable",
)

# A reading is invalid if any of these is missing; only the temperature is nullable.
REQUIRED_COLUMNS = (*LEADING_COLUMNS, HOURS)
READING_TYPES = {
    "date": "timestamp",
    "serial_number": "string",
    "model": "string",
    "failure": "int",
    "vault_id": "int",
    HOURS: "float",
    TEMPERATURE: "int",
}
READING_COLUMNS = tuple(READING_TYPES)
ARCHIVE_TYPES = {name: READING_TYPES.get(name, "bigint") for name in RAW_COLUMNS} | {
    "date": "date"
}


class SchemaError(ValueError):
    """Raised when an input's columns do not match the expected schema."""


def quoted(name: str) -> str:
    """Return the column name as a SQL identifier, backtick-quoted and escaped if necessary."""
    return (
        name
        if name.isascii() and name.isidentifier()
        else f"`{name.replace('`', '``')}`"
    )


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def dataframe_ddl(df: DataFrame) -> str:
    return to_ddl(dict(df.dtypes))


def require_columns(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise a `SchemaError` listing every expected column that is missing from `df` or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def string_columns_ddl(column_names: Iterable[str]) -> str:
    return to_ddl(dict.fromkeys(column_names, "string"))


READING_SCHEMA = to_ddl(READING_TYPES)
DELIVERED_READING_SCHEMA = f"reading_id bigint, ingest_ts timestamp, {READING_SCHEMA}"
RAW_READING_SCHEMA = string_columns_ddl(RAW_COLUMNS)
ARCHIVED_READING_SCHEMA = to_ddl(ARCHIVE_TYPES)
EXPORT_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
POST_SCHEMA = "post_id bigint, received_ts timestamp, body string"
TOPIC_MESSAGE_SCHEMA = (
    "partition_no bigint, offset_no bigint, ingest_ts timestamp, payload string"
)
