"""Load export files into string-typed tables. Columns are resolved by name, since headers differ between files."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    get,
    transform,
    when,
)

from vaultpulse.catalog import query
from vaultpulse.functions.csv_text import (
    normalize_column_names,
    parse_csv_fields,
    unescaped,
)
from vaultpulse.functions.text import empty_as_null
from vaultpulse.operators.columns import with_columns_evaluated_once, column_names_array
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.screening import (
    OUTCOME,
    accepted,
    first_failed_check,
    outcome_columns,
)
from vaultpulse.plans.exports.lines import get_data_lines, get_header_lines
from vaultpulse.schema import RAW_COLUMNS, REQUIRED_COLUMNS
from vaultpulse.sources.batch_table import publish
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table


class ProjectionResult(NamedTuple):
    records: DataFrame
    unusable_files: DataFrame


def _column_positions(columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column's first occurrence in the header's `names`, or -1 if absent."""
    return transform(
        column_names_array(columns),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )


def _values_at_positions() -> Column:
    """Return a line's `fields` at the indices in `places`, with null for empty or missing fields."""
    return transform(
        "places", lambda position: unescaped(empty_as_null(get("fields", position)))
    )


def _named_value_columns(columns: Sequence[str]) -> list[Column]:
    return [
        expr(f"get(values, {index}) AS {name}") for index, name in enumerate(columns)
    ]


def screen_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into the 39 string columns, or tag it with a rejection reason if it is malformed."""
    headers = get_header_lines(lines).withColumn(
        "names", normalize_column_names(parse_csv_fields(col("header_text")))
    )
    layouts = headers.withColumns(
        {"width": array_size("names"), "places": _column_positions(RAW_COLUMNS)}
    )
    data_lines = get_data_lines(
        lines, broadcast_if_small(layouts.drop("header_text", "names"))
    )
    reason = first_failed_check(
        broken_header=col("width").isNull(),
        broken_quoting=col("fields").isNull(),
        field_count=array_size("fields") != col("width"),
    )
    validated = data_lines.withColumn(
        "fields", parse_csv_fields(col("line_text"))
    ).withColumn("reason", reason)
    with_values = validated.withColumn(
        "values", when(col("reason").isNull(), _values_at_positions())
    )
    return with_values.select(
        "file_name",
        "line_no",
        *_named_value_columns(RAW_COLUMNS),
        *outcome_columns(col("line_text")),
    )


def load_exports(lines: DataFrame, folder: str) -> DataFrame:
    """Write the raw table and its quarantine to `folder` in one commit, overwriting any previous load."""
    return publish(screen_export_lines(lines), folder, split_by=OUTCOME)


def narrow_exports(lines: DataFrame, folder: str) -> ProjectionResult:
    """Write the six required columns as CSV, plus a list of the files whose header is missing any of them.

    Lines with too few or too many fields are tolerated; only empty lines and invalid quoting are skipped.
    """
    headers = get_header_lines(lines).withColumn(
        "names", coalesce(parse_csv_fields(col("header_text")), array())
    )
    missing_columns = array_join(
        array_except(column_names_array(REQUIRED_COLUMNS), "names"), ","
    )
    layouts = headers.withColumns(
        {
            "places": _column_positions(REQUIRED_COLUMNS),
            "missing_columns": missing_columns,
        }
    )
    layouts = broadcast_if_small(layouts.drop("header_text", "names"))

    data_lines = get_data_lines(lines.filter("line_text != ''"), layouts).filter(
        "missing_columns = ''"
    )
    parsed = with_columns_evaluated_once(
        data_lines, fields=parse_csv_fields(col("line_text"))
    ).filter("fields IS NOT NULL")
    records = parsed.withColumn("values", _values_at_positions()).select(
        "file_name", "line_no", *_named_value_columns(REQUIRED_COLUMNS)
    )
    unusable_files = layouts.filter("missing_columns != ''").select(
        "file_name", "missing_columns"
    )
    return ProjectionResult(
        publish(records, f"{folder}/records", csv=True),
        publish(unusable_files, f"{folder}/unusable_files", csv=True),
    )


@query
def export_bulk_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the export files into the raw table of 39 string columns, and quarantine malformed lines."""
    return accepted(
        load_exports(
            read_table(spark, tables, "export_lines"), create_work_folder(spark, "raw")
        )
    )


@query
def export_narrow_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Project the export files to the six string columns required for every reading."""
    return narrow_exports(
        read_table(spark, tables, "export_lines"), create_work_folder(spark, "narrow")
    ).records
