"""Extract header and data lines from export files represented as (file_name, line_no, line_text) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, shiftright

from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.sequences import KeyedSequences

# Order-dependent operations process each file in blocks of 2**14 lines.
_BLOCK_BITS = 14


def _get_first_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"))


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as `header_no` and `header_text`.

    The maximum header position is computed from line numbers alone, so the scan can skip nearly all line text.
    """
    max_header_no = _get_first_line_numbers(lines).agg(F.max("header_no")).first()[0]
    header_aggs = F.min("line_no").alias("header_no"), min_by(
        "line_text", "line_no"
    ).alias("header_text")
    return (
        lines.filter(col("line_no") <= lit(max_header_no))
        .groupBy("file_name")
        .agg(*header_aggs)
    )


def get_header_line_numbers(lines: DataFrame) -> DataFrame:
    """Return each file's `header_no`, with a broadcast hint if the result is small."""
    return broadcast_if_small(_get_first_line_numbers(lines))


def get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the lines after each file's header, joined with any additional columns in `headers`."""
    return (
        lines.join(headers, "file_name").filter("line_no > header_no").drop("header_no")
    )


def build_line_sequences(lines: DataFrame, sort: bool = False) -> KeyedSequences:
    """Build one sequence of lines per file, split across tasks because a single file may dominate the input."""
    return KeyedSequences(lines, ["file_name"], ["line_no"]).split(
        shiftright("line_no", _BLOCK_BITS), sort
    )
