"""Read-only data quality checks to run on export files before they are loaded or sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    replace,
    size,
    split,
    substring_index,
    when,
)

from vaultpulse.catalog import query
from vaultpulse.functions.csv_text import normalize_column_names, parse_csv_fields
from vaultpulse.functions.text import parse_time
from vaultpulse.functions.utc import seconds_between
from vaultpulse.operators.columns import with_columns_evaluated_once, column_names_array
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.sequences import max_before
from vaultpulse.plans.exports.lines import (
    get_data_lines,
    get_header_lines,
    get_header_line_numbers,
    build_line_sequences,
)
from vaultpulse.schema import RAW_COLUMNS
from vaultpulse.sources.storage import staged
from vaultpulse.sources.tables import read_table


def check_headers(lines: DataFrame) -> DataFrame:
    """Report how each file's header differs from the expected schema and how often it is repeated.

    The header is split on every comma, so a stray quote is reported as part of an unknown column name.
    """
    headers = broadcast_if_small(get_header_lines(lines))
    is_header = col("line_text") == col("header_text")
    count_aggs = (count("*") - 1).alias("n_lines"), (count_if(is_header) - 1).alias(
        "n_repeated_headers"
    )
    file_stats = (
        lines.join(headers, "file_name")
        .groupBy("file_name")
        .agg(*count_aggs)
        .join(headers, "file_name")
    )

    expected_names = column_names_array(RAW_COLUMNS)
    raw_names = split("header_text", ",")
    actual_names = normalize_column_names(raw_names)
    return file_stats.select(
        "file_name",
        size(raw_names).alias("n_fields"),
        size(F.filter(raw_names, lambda name: name.contains(" "))).alias("n_renamed"),
        array_join(array_except(expected_names, actual_names), ",").alias(
            "missing_columns"
        ),
        array_join(
            F.filter(actual_names, lambda name: ~array_contains(expected_names, name)),
            ",",
        ).alias("unknown_columns"),
        (actual_names == expected_names).alias("matches_schema"),
        "n_lines",
        "n_repeated_headers",
    )


def check_order(lines: DataFrame) -> DataFrame:
    """Report how many lines in each file are out of event-time order, and their maximum lag."""
    with_header_no = lines.join(get_header_line_numbers(lines), "file_name")
    event_time = when(
        col("line_no") > col("header_no"),
        parse_time(substring_index("line_text", ",", 1)),
    )
    timestamped = staged(
        with_header_no.select("file_name", "line_no", event_time.alias("time"))
    )
    with_running_max = build_line_sequences(timestamped).scan(
        reached=max_before(col("time"))
    )
    lag_seconds = seconds_between("time", "reached")
    file_stats = with_running_max.groupBy("file_name").agg(
        count("time").alias("n_dated"),
        (count("*") - count("time") - 1).alias("n_undated"),
        count_if(lag_seconds > 0).alias("n_out_of_order"),
        greatest(F.max(lag_seconds), lit(0.0)).alias("max_lag_s"),
        F.min("time").alias("min_ts"),
        F.max("time").alias("max_ts"),
    )
    return file_stats.withColumn("is_sorted", col("n_out_of_order") == 0)


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def find_wire_damage(lines: DataFrame) -> DataFrame:
    """Return the lines that would not round-trip through the wire format.

    Posts support neither quoting nor apostrophes, and the receiver splits on every comma and trims spaces.
    """
    text = col("line_text")
    # Only quotes, apostrophes and space padding can corrupt a line, so skip parsing lines without them.
    candidates = lines.filter(text.rlike(r"""["']|(?<![^,]) | (?![^,])"""))
    data_lines = get_data_lines(candidates, get_header_line_numbers(lines))
    parsed = with_columns_evaluated_once(
        data_lines, fields=parse_csv_fields(text)
    ).filter("fields IS NOT NULL")
    line_stats = with_columns_evaluated_once(
        parsed,
        n_fields=size("fields"),
        n_wire_fields=_count_occurrences(text, ",") + 1,
        n_apostrophes=_count_occurrences(text, "'"),
        n_padded=size(
            F.filter(
                "fields", lambda field: field.startswith(" ") | field.endswith(" ")
            )
        ),
    )
    return line_stats.filter(
        "n_wire_fields > n_fields OR n_apostrophes > 0 OR n_padded > 0"
    ).drop("line_text", "fields")


@query
def export_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the header of each export file with the expected 39-column schema."""
    return check_headers(read_table(spark, tables, "export_lines"))


@query
def export_order_check(spark: SparkSession, tables: str) -> DataFrame:
    """Verify that each export file is sorted by event time, as required for replay."""
    return check_order(read_table(spark, tables, "export_lines"))


@query
def export_wire_damage(spark: SparkSession, tables: str) -> DataFrame:
    """Find the export lines that the unquoted wire format would alter or split incorrectly."""
    return find_wire_damage(read_table(spark, tables, "export_lines"))
