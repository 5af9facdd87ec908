"""Dry-run audit of how the sender and the ingestion job would process export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit

from vaultpulse.catalog import query
from vaultpulse.functions.csv_text import (
    parse_csv_fields,
    parse_first_csv_field,
    wire_text,
)
from vaultpulse.functions.text import parse_time
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.plans.exports.lines import get_data_lines, get_header_lines
from vaultpulse.schema import RAW_COLUMNS, READING_COLUMNS
from vaultpulse.sources.tables import read_table
from vaultpulse.streaming.ingestion.posts import screen_posts


def audit_delivery(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines by delivery status (`fate`), without sending them.

    A line is 'unsent', rejected with a reason, or 'delivered'. Ingestion reads fields by position, so a line
    is 'misread' instead of 'delivered' if its header has any of the seven reading fields out of position.
    """
    header_names = parse_csv_fields(col("header_text"))
    line_text = col("line_text")
    selected_names = array(
        *(get(header_names, RAW_COLUMNS.index(name)) for name in READING_COLUMNS)
    )
    headers_df = get_header_lines(lines_df).withColumn(
        "in_place", selected_names == lit(list(READING_COLUMNS))
    )
    posts_df = get_data_lines(
        lines_df, broadcast_if_small(headers_df.drop("header_text"))
    ).withColumns(
        {
            "event_ts": parse_time(parse_first_csv_field(line_text)),
            "body": wire_text(line_text),
        }
    )
    status_expr = """
        CASE WHEN event_ts IS NULL THEN 'unsent'
             WHEN reason IS NOT NULL THEN reason
             WHEN in_place THEN 'delivered'
             ELSE 'misread' END AS fate
    """
    by_status = screen_posts(posts_df).groupBy("file_name", expr(status_expr))
    counts_df = by_status.agg(
        F.min("line_no").alias("first_line_no"), count("*").alias("n_lines")
    )
    return counts_df.withColumn(
        "share", col("n_lines") / F.sum("n_lines").over(Window.partitionBy("file_name"))
    )


@query
def export_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit delivery to the input channel, counting export lines as unsent, rejected, misread or delivered."""
    return audit_delivery(read_table(spark, tables, "export_lines"))
