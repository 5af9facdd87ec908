"""Replay stored export files to the ingestion job, as one post per reading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from vaultpulse.catalog import query
from vaultpulse.functions.csv_text import parse_first_csv_field, wire_text
from vaultpulse.functions.text import parse_time
from vaultpulse.functions.utc import replay_delay
from vaultpulse.operators.columns import with_columns_evaluated_once
from vaultpulse.operators.sequences import previous_row, sum_before
from vaultpulse.plans.exports.lines import (
    get_data_lines,
    get_header_line_numbers,
    build_line_sequences,
)
from vaultpulse.sources.replay import Replay, estimate_slice_count
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def build_export_messages(lines: DataFrame) -> DataFrame:
    """Build one message (tuple number, delay and body) per line with valid quoting and a date, in file order."""
    line_text = col("line_text")
    timestamped = with_columns_evaluated_once(
        get_data_lines(lines, get_header_line_numbers(lines)),
        event_ts=parse_time(parse_first_csv_field(line_text)),
    )
    numbered = build_line_sequences(
        timestamped.filter("event_ts IS NOT NULL"), sort=True
    ).scan(tuple_no=sum_before(lit(1)), previous=previous_row("line_no", "event_ts"))
    delay = replay_delay("previous.event_ts", "event_ts")
    return numbered.select(
        "file_name",
        "line_no",
        "tuple_no",
        "event_ts",
        delay.alias("delay_s"),
        wire_text(line_text).alias("body"),
    )


def send_exports(lines: DataFrame, folder: str, slices: int = 1) -> DataFrame:
    """Publish the messages as posts to `folder`/inbox, where the ingestion job reads them, and return them.

    Posts are delivered in file and line order, in up to `slices` batches, and `post_id` increases in that
    order. Delays are recorded but not applied. Not idempotent: every call resends the lines.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    envelope = {
        "post_id": monotonically_increasing_id(),
        "received_ts": current_timestamp(),
        "slice": floor(spark_partition_id() * (slices / num_partitions)),
    }
    replay = Replay(build_export_messages(lines).withColumns(envelope), folder)
    deliveries = list(replay.deliveries())
    sent_messages = replay.delivered().drop(*envelope)
    log.info(
        "%d tuples are in %s after %d deliveries",
        sent_messages.count(),
        replay.inbox,
        len(deliveries),
    )
    return sent_messages


@query
def export_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the export files as one text message per reading, with tuple numbers and scaled delays."""
    slices = estimate_slice_count(spark, table_path(tables, "export_lines"))
    return send_exports(
        read_table(spark, tables, "export_lines"),
        create_work_folder(spark, "posts"),
        slices,
    )
