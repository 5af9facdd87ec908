"""Helpers for feeding test input to streaming jobs and injecting failures."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import make_arrow_table
from vaultpulse import schema
from vaultpulse.sources.batch_table import BatchTable
from vaultpulse.sources.tables import stream_folder
from vaultpulse.streaming.job import StreamJob


class FileFeed:
    """A streaming file source that adds one Parquet file per `deliver` call."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        ddl: str = schema.DELIVERED_READING_SCHEMA,
    ):
        folder.mkdir()
        self.folder = folder
        self._spark = spark
        self._ddl = ddl
        self._files = 0

    def deliver(self, rows: Iterable[dict]) -> None:
        self._files += 1
        temp_path = self.folder / f"_{self._files}"
        pq.write_table(make_arrow_table(self._ddl, rows), temp_path)
        temp_path.rename(self.folder / f"{self._files}.parquet")

    def stream(self) -> DataFrame:
        return stream_folder(self._spark, str(self.folder), self._ddl)


def catch_up_with_crashes(make_job: Callable[[], StreamJob]) -> None:
    """Inject a crash immediately after each write, restarting the job until it completes."""
    original_write = BatchTable._write

    def write_and_crash(*args) -> None:
        original_write(*args)
        raise RuntimeError("made-up crash")

    with mock.patch.object(BatchTable, "_write", write_and_crash):
        for _ in range(10):
            try:
                make_job().catch_up()
                return
            except StreamingQueryException as error:
                if "made-up crash" not in str(error):
                    raise
    raise AssertionError("the job writes the same output again and again")


def run_with_restarts(
    feed: FileFeed, rows: list[dict], make_job: Callable[[], StreamJob]
) -> StreamJob:
    """Process `rows` in three runs, injecting crashes during the second."""
    chunk_size = len(rows) // 3
    feed.deliver(rows[:chunk_size])
    make_job().catch_up()
    feed.deliver(rows[chunk_size : 2 * chunk_size])
    catch_up_with_crashes(make_job)
    feed.deliver(rows[2 * chunk_size :])
    return make_job().catch_up()
