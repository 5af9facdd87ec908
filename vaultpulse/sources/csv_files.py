"""CSV options and helpers for writing results and reading them back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vaultpulse.session import job_settings
from vaultpulse.sources import storage

# RFC 4180 with a header. Whitespace and line breaks in values are preserved, and timestamps are UTC.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# Later runs use this prefix to identify the files to replace.
_FILE_PREFIX = "vaultpulse-"


def csv_write_options() -> dict[str, object]:
    """Return options that write nulls as empty fields, quote empty strings and keep microsecond precision."""
    return {**_DIALECT, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def csv_read_options() -> dict[str, object]:
    """Return options that losslessly read data written with `csv_write_options`.

    Spark reads both empty fields and the `nullValue` string as null, so `nullValue` must be a sentinel
    that never occurs in the data. The default, an empty string, would turn every empty string into null.
    """
    return {
        **_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }


def replace_csv(
    rows: DataFrame, folder: str, split_by: str | None = None, aside: str | None = None
) -> DataFrame:
    """Overwrite the output in `folder` with `rows` as plain CSV that any tool can read, and read it back.

    `split_by` is an optional partition column. New files are fully staged before they replace the previous
    output. Files from other runs are archived to `aside`; files without the output prefix are left untouched.
    """
    spark = rows.sparkSession
    folder = folder.rstrip("/")
    aside = aside or f"{folder}/{storage.SUPERSEDED}"
    partition_glob = f"{split_by}=*/" if split_by else ""

    def list_csv_files(parent: str, prefix: str) -> list[list[str]]:
        paths = storage.glob_paths(spark, parent, f"{partition_glob}{prefix}*.csv")
        return [path.split("/")[-2 if split_by else -1 :] for path in paths]

    staging_folder = storage.unique_folder_name(f"{aside}/draft-")
    storage.make_folder(spark, folder)
    try:
        with job_settings(spark):
            rows.write.options(**csv_write_options()).partitionBy(
                [split_by] if split_by else []
            ).csv(staging_folder)
        for *parents, name in list_csv_files(folder, f"{_FILE_PREFIX}part-"):
            storage.remove_or_archive(
                spark, "/".join([folder, *parents, name]), "/".join([aside, *parents])
            )
        for *parents, name in list_csv_files(staging_folder, "part-"):
            storage.make_folder(spark, target := "/".join([folder, *parents]))
            storage.move(
                spark,
                "/".join([staging_folder, *parents, name]),
                storage.register_owned_path(f"{target}/{_FILE_PREFIX}{name}"),
            )
    finally:
        storage.remove_if_owned(spark, staging_folder)
    reader = spark.read.schema(rows.schema).options(
        **csv_read_options(), pathGlobFilter=f"{_FILE_PREFIX}*.csv"
    )
    return reader.csv(storage.glob_escape(folder)).select(*rows.columns)
