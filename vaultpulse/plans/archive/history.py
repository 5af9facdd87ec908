"""The whole batch path: from export files through loading, cleaning and typing into the stored history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from vaultpulse.catalog import query
from vaultpulse.operators.columns import trimmed
from vaultpulse.operators.screening import accepted, quarantined
from vaultpulse.plans.archive.upkeep import deduplicate_daily_readings, upsert_history
from vaultpulse.plans.exports.loading import load_exports
from vaultpulse.plans.raw.cleaning import (
    cast_required_columns,
    is_complete,
    typed_readings,
)
from vaultpulse.schema import ARCHIVE_TYPES, HOURS, RAW_COLUMNS, REQUIRED_COLUMNS
from vaultpulse.sources.batch_table import BatchTable, publish
from vaultpulse.sources.storage import scratch, create_work_folder
from vaultpulse.sources.tables import read_table

_LINE_KEYS = ("file_name", "line_no")
_REJECTED_SCHEMA = "file_name string, line_no bigint, reason string, original string"


class LoadResult(NamedTuple):
    history: DataFrame
    quarantine: DataFrame


def _get_uncastable_rows(raw: DataFrame) -> DataFrame:
    text = trimmed(raw, REQUIRED_COLUMNS, *_LINE_KEYS).filter(is_complete())
    rejected = cast_required_columns(
        text.withColumn("text", struct(*REQUIRED_COLUMNS))
    ).filter("reason IS NOT NULL")
    return rejected.select(*_LINE_KEYS, "reason", to_json("text").alias("original"))


def merge_exports_into_history(
    lines: DataFrame, archive: DataFrame, folder: str
) -> LoadResult:
    """Write `archive` with the export lines merged in to `folder`, whose current content it may be.

    Of several lines for a disk and day, the latest wins, then that with the greatest values, then the last.
    Malformed lines and rows that cannot be cast go to `folder`/_quarantine, in place of the earlier entries
    of the same files. Each table is replaced at once, so a repeated or stopped run loses and doubles nothing.
    """
    spark = lines.sparkSession
    rejects = BatchTable(spark, f"{folder.rstrip('/')}/_quarantine", _REJECTED_SCHEMA)
    with scratch(spark):
        loaded = load_exports(lines, create_work_folder(spark, "loaded"))
        raw = accepted(loaded)
        malformed = quarantined(loaded).select(*_LINE_KEYS, "reason", "original")
        of_other_files = rejects.read().join(
            lines.select("file_name").distinct(), "file_name", "anti"
        )
        quarantine = publish(
            of_other_files.unionByName(malformed).unionByName(
                _get_uncastable_rows(raw)
            ),
            rejects.folder,
        )

        readings = typed_readings(raw, RAW_COLUMNS, _LINE_KEYS).withColumn(
            HOURS, col(HOURS).cast(ARCHIVE_TYPES[HOURS])
        )
        history = upsert_history(
            archive, deduplicate_daily_readings(readings, _LINE_KEYS)
        )
        return LoadResult(publish(history.drop("action"), folder), quarantine)


@query
def exports_to_history_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load, clean and type the export files and merge them into the stored history, then do it all again."""
    lines = read_table(spark, tables, "export_lines")
    folder = create_work_folder(spark, "history")
    first = merge_exports_into_history(
        lines, read_table(spark, tables, "smart_archive"), folder
    )
    return merge_exports_into_history(lines, first.history, folder).history
