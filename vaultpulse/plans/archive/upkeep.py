"""Preview the history table and upsert new exports into it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_from_unix_date,
    lit,
    row_number,
    struct,
    unix_date,
)

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.utc import utc_day
from vaultpulse.plans.raw.cleaning import typed_readings
from vaultpulse.schema import (
    ARCHIVE_TYPES,
    HOURS,
    RAW_COLUMNS,
    READING_COLUMNS,
    REQUIRED_COLUMNS,
    SMART_ATTRIBUTES,
)
from vaultpulse.sources.batch_table import open_table, publish
from vaultpulse.sources.storage import (
    materialise_with_metrics,
    staged,
    create_work_folder,
)
from vaultpulse.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

_MERGE_KEY = ["date", "serial_number"]


def preview(spark: SparkSession, path: str, num_rows: int = 5) -> DataFrame:
    """Log a Parquet table's schema and return its first `num_rows` readings, ordered independently of file layout."""
    archive = open_table(spark, path)
    log.info("columns of %s: %s", path, schema.dataframe_ddl(archive))
    order = [asc_nulls_last(name) for name in READING_COLUMNS]
    first_rows = archive.select(*READING_COLUMNS).orderBy(*order).limit(num_rows)
    return first_rows.select(
        row_number().over(Window.orderBy(*order)).alias("row_no"), *READING_COLUMNS
    )


def deduplicate_daily_readings(
    readings: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest typed reading per disk and day, breaking ties by the greatest values."""
    order_cols = ["time", HOURS, "failure", "vault_id", "model", *tie_breakers]
    remaining_cols = [name for name in SMART_ATTRIBUTES if name not in order_cols]
    by_disk_day = readings.withColumnRenamed("date", "time").groupBy(
        utc_day("time").alias("date"), "serial_number"
    )
    latest = by_disk_day.agg(
        F.max(struct(*order_cols, *remaining_cols)).alias("winner")
    ).select(*_MERGE_KEY, "winner.*")
    return latest.withColumn(HOURS, col(HOURS).cast(ARCHIVE_TYPES[HOURS])).selectExpr(
        *RAW_COLUMNS
    )


def upsert_history(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the history by disk and day, returning all 39 columns and each row's `action`.

    Only history rows within the date range of `updates` are joined; the rest pass through without a shuffle.
    """
    schema.require_columns(archive, ARCHIVE_TYPES)
    updates, date_range = materialise_with_metrics(
        updates, staged, first=unix_date(F.min("date")), last=unix_date(F.max("date"))
    )
    min_date, max_date = (
        date_from_unix_date(lit(date_range[bound]).cast("int"))
        for bound in ("first", "last")
    )
    is_in_range = col("date").between(min_date, max_date)

    history = archive.selectExpr(*RAW_COLUMNS)
    in_range = history.filter(is_in_range)
    out_of_range = history.filter(~is_in_range.eqNullSafe(True))
    unchanged = out_of_range.unionByName(
        in_range.join(updates, _MERGE_KEY, "left_anti")
    ).withColumn("action", lit("kept"))
    existing_keys = (
        in_range.select(*_MERGE_KEY).distinct().withColumn("action", lit("updated"))
    )
    return unchanged.unionByName(
        updates.join(existing_keys, _MERGE_KEY, "left").fillna({"action": "inserted"})
    )


def merge_export(archive: DataFrame, raw: DataFrame, output_path: str) -> DataFrame:
    """Upsert a raw export into the history and write the result to `output_path`. Missing attributes become null.

    The new table is published atomically, and the inputs are only read. `archive` may be the
    current contents of `output_path`.
    """
    schema.require_columns(raw, dict.fromkeys(REQUIRED_COLUMNS, "string"))
    aligned = raw.withColumns(
        {
            name: lit(None).cast("string")
            for name in RAW_COLUMNS
            if name not in raw.columns
        }
    )
    return publish(
        upsert_history(
            archive, deduplicate_daily_readings(typed_readings(aligned, RAW_COLUMNS))
        ),
        output_path,
    )


@query
def archive_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five readings in the history table."""
    return preview(spark, table_path(tables, "smart_archive"))


@query
def archive_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the raw export into the history table, replacing existing rows for the same disk and day."""
    archive = read_table(spark, tables, "smart_archive")
    raw = read_table(spark, tables, "smart_raw")
    return merge_export(archive, raw, create_work_folder(spark, "history")).select(
        *REQUIRED_COLUMNS, "action"
    )
