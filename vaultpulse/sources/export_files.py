"""Readers that load CSV export files as string columns or as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultpulse.operators.sequences import number_presorted_rows
from vaultpulse.sources.storage import staged


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header as string columns. A mismatched header fails the read.

    This is the fast path, since Spark parses only the required columns. Malformed lines are parsed
    permissively; use `read_export_lines` to report them or to read files with different headers.
    """
    df = spark.read.options(
        header=True, enforceSchema=False, escape='"', recursiveFileLookup=True
    ).csv(path)
    return df.toDF(*(name.replace(" ", "_") for name in df.columns))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` as rows of `file_name`, `line_no` (1-based) and `line_text`.

    A large file is split across tasks. Lines are numbered within each split, then offset by the line
    counts of the preceding splits. The lines are materialised in between, because Spark may
    split the files differently on the next read.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS part",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    numbered_df = number_presorted_rows(
        staged(lines_df), ["file_name", "part"], "position", lines_before=["file_name"]
    )
    return numbered_df.selectExpr(
        "file_name", "lines_before + 1 AS line_no", "line_text"
    )
