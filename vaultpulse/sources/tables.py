"""Batch and streaming readers for a fleet's Parquet tables, using their declared schemas."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from vaultpulse import schema
from vaultpulse.operators.screening import ACCEPTED, OUTCOME
from vaultpulse.session import BATCH_BYTES, get_size_limit
from vaultpulse.sources import storage, versions

TABLE_SCHEMAS = {
    "disk_readings": schema.DELIVERED_READING_SCHEMA,
    "smart_archive": schema.ARCHIVED_READING_SCHEMA,
    "smart_raw": schema.RAW_READING_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "listener_posts": schema.POST_SCHEMA,
    "topic_messages": schema.TOPIC_MESSAGE_SCHEMA,
}

# By default Spark skips files that are a week older than the newest file it has seen.
NO_FILE_EXPIRY = {"maxFileAge": "36500d"}


class NotParquetError(ValueError):
    """The input is missing or cannot be opened as Parquet."""


def table_path(tables_root: str, name: str) -> str:
    return f"{tables_root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    """Read a table. For job output, return the current version without quarantined rows."""
    path, ddl = _stored(spark, tables_root, name)
    return _drop_quarantined(spark.read.schema(ddl).parquet(path))


def _stored(spark: SparkSession, tables_root: str, name: str) -> tuple[str, str]:
    """Return the path and DDL schema of a table's current data."""
    path = versions.resolve_data_path(spark, table_path(tables_root, name))
    outcome_partitions = storage.glob_paths(spark, path, f"{OUTCOME}=*")
    return path, (
        f"{TABLE_SCHEMAS[name]}, {OUTCOME} string"
        if outcome_partitions
        else TABLE_SCHEMAS[name]
    )


def _drop_quarantined(df: DataFrame) -> DataFrame:
    return (
        df.filter(col(OUTCOME) == ACCEPTED).drop(OUTCOME)
        if OUTCOME in df.columns
        else df
    )


def open_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema inferred from its files, raising `NotParquetError` if it cannot be opened."""
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise NotParquetError(
            f"{path} is not a Parquet file or a folder of Parquet files"
        ) from error


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{ddl}>>)) LIMIT 0")


def stream_folder(
    spark: SparkSession, path: str, ddl: str, *, nested: bool = False
) -> DataFrame:
    """Stream a Parquet file or folder, recursing into subfolders if `nested` is set.

    Adds `entered_ts`, the modification time of each row's source file, from which latency is measured.
    """
    if storage.is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{storage.glob_escape(path[:-1])}[{path[-1]}]"
    options = {
        "maxBytesPerTrigger": get_size_limit(spark, BATCH_BYTES),
        "recursiveFileLookup": nested,
        **NO_FILE_EXPIRY,
    }
    df = spark.readStream.schema(ddl).options(**options).parquet(path)
    return df.withColumn("entered_ts", col("_metadata.file_modification_time"))


def stream_table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    """Stream a stored table, setting `entered_ts` to the processing time regardless of file age."""
    df = _drop_quarantined(stream_folder(spark, *_stored(spark, tables_root, name)))
    return df.withColumn("entered_ts", current_timestamp())
