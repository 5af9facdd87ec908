"""Versioned output tables with idempotent writes, so a failed job can retry without data loss or duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultpulse import schema
from vaultpulse.operators.joins import null_safe_join
from vaultpulse.session import job_settings
from vaultpulse.sources import storage, versions
from vaultpulse.sources.csv_files import csv_read_options, csv_write_options
from vaultpulse.sources.tables import empty_dataframe, open_parquet
from vaultpulse.sources.versions import Version

# Compact the table into a full snapshot after this many upserts to keep reads cheap.
UPSERTS_PER_COMPACTION = 20
# Number of superseded snapshots to retain for retries and in-flight readers.
RETAINED_SNAPSHOTS = 3


class BatchTable:
    """A single-writer table written in numbered batches, each to a new folder `version=<batch>-...`.

    A batch is committed once Spark writes its `_SUCCESS` marker, and a committed batch is not
    written again. Failed writes are therefore invisible and retries are idempotent. Files are never
    overwritten, so these guarantees also hold on object stores.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        *,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        csv: bool = False,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._ddl = ddl
        self._schema = StructType.fromDDL(ddl)
        self._keys = keys
        self._partition_by = partition_by
        self._csv = csv

    def append(self, rows: DataFrame, batch: int) -> bool:
        """Append `rows`. Like `replace` and `upsert`, return False if the batch is already committed."""
        if self.has(batch):
            return False
        self._write(rows, f"{batch:010d}-changes")
        return True

    def replace(self, rows: DataFrame, batch: int) -> bool:
        """Replace the table contents by writing `rows` as a full snapshot."""
        if self.has(batch):
            return False
        self._write(rows, f"{batch:010d}-full")
        self._remove_superseded()
        return True

    def upsert(
        self,
        rows: DataFrame,
        batch: int,
        rewrite_after: int | None = UPSERTS_PER_COMPACTION,
    ) -> bool:
        """For each key in `rows`, replace all stored rows of that key with the given ones.

        Pass `rewrite_after=None` to disable compaction, which is unnecessary if batches read only a few partitions.
        """
        if batch == 0:
            return self.replace(rows, batch)
        was_written = self.append(rows, batch)
        if (
            rewrite_after is not None
            and len(versions.list_current_versions(self.spark, self.folder))
            > rewrite_after
        ):
            self._write(self.read(), f"{self.next_batch() - 1:010d}-full")
            self._remove_superseded()
        return was_written

    def amend(self, rows: DataFrame) -> None:
        """Upsert from outside the writing job. Amendments use no batch number and override all batches, even later ones."""
        self._write(
            rows,
            f"amended-{len(versions.list_amendments(self.spark, self.folder)):010d}",
        )

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current table contents, or the contents as of just before batch `before`.

        The `where` predicate is pushed down to every scan. It must evaluate the same for all versions of a key.
        """
        active_versions = versions.list_current_versions(
            self.spark, self.folder, before
        )
        if self._keys:
            active_versions += versions.list_amendments(self.spark, self.folder)
        if not self._keys or len(active_versions) < 2:
            return self._scan(active_versions).filter(where)
        changes_df = self._scan(active_versions[1:], "version").filter(where)
        latest_versions_df = changes_df.groupBy(*self._keys).agg(
            F.max("version").alias("newest")
        )
        rows = null_safe_join(
            self._scan(active_versions, "version").filter(where),
            latest_versions_df,
            self._keys,
            "left",
        )
        return rows.filter("newest IS NULL OR version = newest").drop(
            "version", "newest"
        )

    def written_in(self, batch: int, with_time: bool = False) -> DataFrame:
        """Return the rows written in `batch`. If `with_time` is set, add the file modification time as `written_ts`."""
        extra_cols = (
            ["_metadata.file_modification_time AS written_ts"] if with_time else []
        )
        return self._scan(
            versions.list_committed_versions(self.spark, self.folder, batch)[:1],
            *extra_cols,
        )

    def has(self, batch: int) -> bool:
        return bool(versions.list_committed_versions(self.spark, self.folder, batch))

    def next_batch(self) -> int:
        return (
            max(
                (
                    version.batch
                    for version in versions.list_committed_versions(
                        self.spark, self.folder
                    )
                ),
                default=-1,
            )
            + 1
        )

    def _scan(self, table_versions: Sequence[Version], *extra_cols: str) -> DataFrame:
        base_path = self.folder
        ddl = f"{self._ddl}, version string"
        if len(table_versions) == 1 and not extra_cols:
            # Omit the `version` partition column, since a published table may have a data column of that name.
            base_path = table_versions[0].folder
            ddl = self._ddl
        if table_versions:
            reader = self.spark.read.schema(ddl).option("basePath", base_path)
            reader = (
                reader.format("csv").options(**csv_read_options())
                if self._csv
                else reader.format("parquet")
            )
            rows = reader.load(
                [storage.glob_escape(version.folder) for version in table_versions]
            )
        else:
            rows = empty_dataframe(
                self.spark,
                f"{ddl}, _metadata struct<file_modification_time: timestamp>",
            )
        return rows.selectExpr(*map(schema.quoted, self._schema.names), *extra_cols)

    def _write(self, rows: DataFrame, version_name: str) -> None:
        folder = storage.unique_folder_name(f"{self.folder}/version={version_name}-")
        writer = rows.to(self._schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = (
            writer.format("csv").options(**csv_write_options())
            if self._csv
            else writer.format("parquet")
        )
        with job_settings(rows.sparkSession):
            writer.save(folder, partitionBy=list(self._partition_by) or None)

    def _remove_superseded(self) -> None:
        """Delete versions past the retention limit that this run wrote. Versions from other runs are kept."""
        committed_versions = versions.list_committed_versions(self.spark, self.folder)
        snapshots = [version for version in committed_versions if version.is_full]
        if len(snapshots) > RETAINED_SNAPSHOTS:
            for version in committed_versions:
                if version.batch < snapshots[-RETAINED_SNAPSHOTS - 1].batch:
                    storage.remove_if_owned(self.spark, version.folder)


def publish(
    rows: DataFrame, folder: str, *, split_by: str | None = None, csv: bool = False
) -> DataFrame:
    """Atomically replace the table in `folder` with `rows`, and return them as read back from storage.

    `split_by` is an optional partition column. Previous versions are deleted or archived,
    so reading the folder directly does not return duplicates.
    """
    spark = rows.sparkSession
    partition_by = [split_by] if split_by else []
    table = BatchTable(
        spark, folder, schema.dataframe_ddl(rows), partition_by=partition_by, csv=csv
    )
    previous_versions = versions.list_committed_versions(spark, table.folder)
    table.replace(rows, previous_versions[-1].batch + 1 if previous_versions else 0)
    for version in previous_versions:
        storage.remove_or_archive(
            spark, version.folder, f"{table.folder}/{storage.SUPERSEDED}"
        )
    return table.read()


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet, or the latest snapshot of a Parquet table written by `publish`."""
    data_path = versions.resolve_data_path(spark, path)
    return open_parquet(
        spark, path if data_path == path else storage.glob_escape(data_path)
    )
