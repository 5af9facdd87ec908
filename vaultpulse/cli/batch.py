"""CLI commands for batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultpulse.catalog import all_queries
from vaultpulse.cli.commands import Commands, option
from vaultpulse.cli.output import OUTPUT_OPTIONS, deliver
from vaultpulse.operators.screening import OUTCOME, accepted
from vaultpulse.plans.archive import history, upkeep
from vaultpulse.plans.exports import audits, loading, sending
from vaultpulse.plans.raw import cleaning, profiling
from vaultpulse.plans.readings import exchange, ordering
from vaultpulse.plans.vaults import hours, restatement
from vaultpulse.plans.vaults.backfill import backfill_query
from vaultpulse.plans.vaults.questions import QUERIES
from vaultpulse.schema import (
    ARCHIVED_READING_SCHEMA,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
)
from vaultpulse.sources import avro, storage
from vaultpulse.sources.batch_table import open_table, publish
from vaultpulse.sources.export_files import read_export_csv, read_export_lines
from vaultpulse.sources.replay import estimate_slice_count
from vaultpulse.sources.tables import empty_dataframe

commands = Commands()

EXPORTS_ARG = option("exports", "a CSV export file, or a folder of them")
READINGS_ARG = option("readings", "Parquet with the columns of disk_readings")
RAW_ARG = option(
    "raw", "Parquet with the 39 text columns, such as the output of load-exports"
)
CSV_OPTION = option(
    "--csv",
    "read the raw input from CSV files that share one header",
    action="store_true",
)
OUT_ARG = option(
    "out", "the folder to write to; a later run takes the place of an earlier one"
)


def _read_raw(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    raw = read_export_csv(spark, path) if csv else open_table(spark, path)
    require_columns(raw, dict.fromkeys(REQUIRED_COLUMNS, "string"))
    return accepted(raw) if OUTCOME in raw.columns else raw


def _show_outcomes(validated_df: DataFrame) -> None:
    validated_df.groupBy(OUTCOME, "reason").count().orderBy(OUTCOME, "reason").show(
        truncate=False
    )


@commands()
def queries() -> None:
    """List the named queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__}")


@commands(
    option("name", "one of the names that 'queries' lists"),
    option("tables", "the folder that holds the tables, each as <table>.parquet"),
    *OUTPUT_OPTIONS,
)
def query(
    spark: SparkSession, name: str, tables: str, save: str | None, rows: int
) -> None:
    """Run a named query on a directory of tables."""
    if name not in all_queries():
        raise ValueError(f"there is no query {name!r}")
    deliver(all_queries()[name](spark, tables), save, rows)


@commands(EXPORTS_ARG, OUT_ARG)
def check_exports(spark: SparkSession, exports: str, out: str) -> None:
    """Check export files for header, ordering and wire-format problems, and write CSV reports."""
    lines_df = read_export_lines(spark, exports)
    checks = {
        "headers": audits.check_headers,
        "order": audits.check_order,
        "wire_damage": audits.find_wire_damage,
    }
    for name, check in checks.items():
        publish(check(lines_df), f"{out}/{name}", csv=True)


@commands(EXPORTS_ARG, OUT_ARG)
def load_exports(spark: SparkSession, exports: str, out: str) -> None:
    """Load export files into the raw text table, and quarantine malformed lines."""
    _show_outcomes(loading.load_exports(read_export_lines(spark, exports), out))


@commands(EXPORTS_ARG, OUT_ARG)
def narrow_exports(spark: SparkSession, exports: str, out: str) -> None:
    """Write the six required columns of export files as CSV, and list files missing any of them."""
    loading.narrow_exports(read_export_lines(spark, exports), out).unusable_files.show(
        truncate=False
    )


@commands(EXPORTS_ARG, option("out", "the posts appear in its folder inbox"))
def send_exports(spark: SparkSession, exports: str, out: str) -> None:
    """Publish each reading in the export files as a post for the 'ingest' and 'system' streaming jobs."""
    sending.send_exports(
        read_export_lines(spark, exports), out, estimate_slice_count(spark, exports)
    )


@commands(RAW_ARG, CSV_OPTION)
def profile_raw(spark: SparkSession, raw: str, csv: bool) -> None:
    """Print data quality metrics, null counts and inferred column types for a raw export."""
    raw_df = _read_raw(spark, raw, csv)
    profiling.log_stage_types(raw_df)
    for profile in (
        profiling.quality_report,
        profiling.null_counts,
        profiling.infer_column_types,
    ):
        profile(raw_df).show(len(RAW_COLUMNS), truncate=False)


@commands(RAW_ARG, OUT_ARG, CSV_OPTION)
def clean_raw(spark: SparkSession, raw: str, out: str, csv: bool) -> None:
    """Clean a raw export into the typed six-column table, and quarantine rows that cannot be cast."""
    _show_outcomes(cleaning.clean_raw(_read_raw(spark, raw, csv), out))


@commands(RAW_ARG, OUT_ARG, CSV_OPTION)
def convert_raw(spark: SparkSession, raw: str, out: str, csv: bool) -> None:
    """Convert a raw export to the typed 39-column archive schema."""
    cleaning.convert_raw(_read_raw(spark, raw, csv), out)


@commands(RAW_ARG, OUT_ARG, CSV_OPTION)
def backfill(spark: SparkSession, raw: str, out: str, csv: bool) -> None:
    """Backfill the three vault queries from a raw export, writing CSV to their output channels."""
    for vault_query in QUERIES:
        backfill_query(vault_query, _read_raw(spark, raw, csv), out)


@commands(
    option("archive", "the stored history; it may be the same folder as out"),
    RAW_ARG,
    OUT_ARG,
    CSV_OPTION,
)
def merge_archive(
    spark: SparkSession, archive: str, raw: str, out: str, csv: bool
) -> None:
    """Merge a raw export into the archive."""
    upkeep.merge_export(
        open_table(spark, archive), _read_raw(spark, raw, csv), out
    ).groupBy("action").count().show()


@commands(
    EXPORTS_ARG,
    option("archive", "the folder of the stored history; it is begun if there is none"),
)
def update_history(spark: SparkSession, exports: str, archive: str) -> None:
    """Load, clean and cast export files, and merge them into the archive."""
    archive_exists = storage.is_file(spark, archive) or storage.glob_paths(
        spark, archive, "{*.parquet,[^_]*/*.parquet}"
    )
    archive_df = (
        open_table(spark, archive)
        if archive_exists
        else empty_dataframe(spark, ARCHIVED_READING_SCHEMA)
    )
    merge_result = history.merge_exports_into_history(
        read_export_lines(spark, exports), archive_df, archive
    )
    merge_result.quarantine.groupBy("reason").count().orderBy("reason").show(
        truncate=False
    )


@commands(option("archive", "the stored history"))
def preview(spark: SparkSession, archive: str) -> None:
    """Print the schema and the first readings of a Parquet table."""
    upkeep.preview(spark, archive).show()


@commands(READINGS_ARG, OUT_ARG)
def validate_readings(spark: SparkSession, readings: str, out: str) -> None:
    """Write readings that conform to the record schema, and quarantine the rest."""
    exchange.validate_readings(open_table(spark, readings), out).groupBy(
        "violations"
    ).count().show(truncate=False)


@commands(READINGS_ARG, OUT_ARG)
def export_readings(spark: SparkSession, readings: str, out: str) -> None:
    """Export readings to CSV losslessly."""
    exchange.export_readings(open_table(spark, readings), out)


@commands(READINGS_ARG, OUT_ARG)
def order_readings(spark: SparkSession, readings: str, out: str) -> None:
    """Write readings partitioned by day and sorted by event time."""
    ordering.write_partitioned_by_day(open_table(spark, readings), out)


@commands(
    READINGS_ARG,
    option(
        "out",
        "the published daily table: query1_out/at_expiry in the folder of its job",
    ),
)
def restate(spark: SparkSession, readings: str, out: str) -> None:
    """Restate the published daily temperatures to include late readings, and print the corrections."""
    restatement.restate_days(
        open_table(spark, readings), restatement.open_daily_table(spark, out)
    ).show()


@commands(READINGS_ARG, OUT_ARG)
def summarise_hours(spark: SparkSession, readings: str, out: str) -> None:
    """Write a compact summary of power-on hours per vault and 30-minute window."""
    publish(hours.summarise_hours(open_table(spark, readings)), out)


@commands(option("summaries", "the output of summarise-hours"), *OUTPUT_OPTIONS)
def roll_up_hours(
    spark: SparkSession, summaries: str, save: str | None, rows: int
) -> None:
    """Compute hourly, daily and all-time quartiles of power-on hours using only the stored summaries."""
    deliver(hours.roll_up_summaries(open_table(spark, summaries)), save, rows)


@commands(
    option("record", "the record to describe", choices=list(avro.RECORD_DEFINITIONS))
)
def avro_schema(record: str) -> None:
    """Print the Avro schema of a record, for a schema registry or an ingestion tool."""
    print(avro.avro_schema(record))
