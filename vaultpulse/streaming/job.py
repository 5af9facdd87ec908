"""Base classes and runners for streaming jobs: starting, stopping, resuming and progress tracking."""

from __future__ import annotations

import itertools
import json
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vaultpulse import schema
from vaultpulse.functions.utc import SECOND
from vaultpulse.session import job_settings, is_local_session
from vaultpulse.sources import storage
from vaultpulse.sources.batch_table import BatchTable
from vaultpulse.sources.replay import Replay, replay_arrivals, estimate_slice_count
from vaultpulse.sources.tables import (
    NO_FILE_EXPIRY,
    read_table,
    stream_table,
    table_path,
)
from vaultpulse.streaming.progress import OutOfOrderError, ProgressLog, observe_latency

NO_DELAY_TRIGGER = "0 seconds"
POLL_SECONDS = 2

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Jobs that accept arbitrarily late readings never evict state, so it is kept on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A local file system has atomic renames and its own checksums, so Spark's safeguards only add overhead.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

Job = TypeVar("Job", bound="StreamJob")


class StreamJob(ABC):
    """A streaming query with its checkpoint and progress log in `folder`/jobs/`name` and its output under `folder`.

    A job recreated with the same folder resumes from its checkpoint. Several jobs can
    share a folder.
    """

    def __init__(self, name: str, source: DataFrame, folder: str):
        self.name = name
        self.source = source
        self.spark = source.sparkSession
        self.folder = folder.rstrip("/")
        self.home = f"{self.folder}/jobs/{name}"
        self.progress = ProgressLog(self.spark, f"{self.home}/progress", name)
        self._query: StreamingQuery | None = None
        self._outputs: list[BatchTable] = []

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured, but no checkpoint location or trigger."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def start(self, interval: str | None = NO_DELAY_TRIGGER) -> Self:
        """Start in the background, triggering every `interval`. If None, process the available input and stop."""
        if self.has_output() and not storage.glob_paths(
            self.spark, self.home, "checkpoint/offsets/*"
        ):
            # Batch IDs would restart at 0, so new batches would be mistaken for retries of those already written.
            raise ValueError(
                f"{self.name} has output but no checkpoint in {self.folder}; start it in a new folder"
            )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        with job_settings(self.spark, self._settings()):
            writer = self.writer().option(
                "checkpointLocation", f"{self.home}/checkpoint"
            )
            self._query = writer.trigger(**trigger).start()
        return self

    def is_running(self) -> bool:
        """Record progress and return whether the query is active, raising its exception if it has failed."""
        is_active = self._query.isActive
        self.progress.record(self._query)
        if error := self._query.exception():
            raise error
        return is_active

    def stop(self) -> None:
        """Stop the job. An interrupted batch is retried on the next run."""
        if self._query is not None:
            self._query.stop()
            self.progress.record(self._query)

    def catch_up(self) -> Self:
        """Process the input that has arrived since the last run, then stop."""
        run_until_caught_up([self])
        return self

    def wait(self) -> None:
        """Block until the query terminates, raising its exception if it fails."""
        while not self._query.awaitTermination(POLL_SECONDS):
            self.progress.record(self._query)

    def state_table(self, name: str, ddl: str, **options) -> BatchTable:
        """Return a state table private to this job."""
        return BatchTable(self.spark, f"{self.home}/{name}", ddl, **options)

    def output_table(self, name: str, ddl: str, **options) -> BatchTable:
        return self.add_output(
            BatchTable(self.spark, f"{self.folder}/{name}", ddl, **options)
        )

    def add_output(self, table: BatchTable) -> BatchTable:
        self._outputs.append(table)
        return table

    def has_output(self) -> bool:
        """Return whether any batch has been written."""
        return any(table.next_batch() > 0 for table in self._outputs)

    def _settings(self) -> dict[str, str]:
        if not is_local_session(self.spark):
            return _STATE_SETTINGS
        # Stateful queries do not coalesce small partitions, and each partition needs its own state store.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        disk_settings = (
            _LOCAL_DISK_SETTINGS if storage.is_local(self.spark, self.folder) else {}
        )
        return _STATE_SETTINGS | shuffle_settings | disk_settings


class ForeachBatchJob(StreamJob):
    """A job that writes each micro-batch through `foreachBatch`.

    `apply` must be idempotent and read the batch only once, since every read adds to the input row count.
    """

    output_mode = "append"

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch(self.spark):
            self.apply(batch_df, batch_id)


class InOrderJob(ForeachBatchJob):
    """A job whose results depend on `ingest_ts` order. It fails on an out-of-order batch.

    A batch may be out of order by up to `disorder` microseconds, to tolerate time skew such as that between
    topic partitions. The batch is cached, so `apply` may read it more than once.
    """

    disorder = 0
    # Columns that order rows with the same `ingest_ts`, for jobs where that order matters.
    tie_breakers: Sequence[str] = ()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self._check_order(batch_df, batch_id)
            super()._process(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def _check_order(self, batch_df: DataFrame, batch_id: int) -> None:
        saved_state = storage.read_text_files(
            self.spark, f"{self.home}/reached/{batch_id - 1}"
        )
        high_water_mark = json.loads(saved_state[0]) if saved_state else []
        sort_key = array(unix_micros("ingest_ts"), *self.tie_breakers)
        key_bounds = (
            agg_fn(sort_key) if self.tie_breakers else array(agg_fn(sort_key[0]))
            for agg_fn in (F.min, F.max)
        )
        count, min_key, max_key = batch_df.agg(
            F.count("ingest_ts"), *key_bounds
        ).first()
        if count and [min_key[0] + self.disorder, *min_key[1:]] < high_water_mark:
            lag_seconds = (high_water_mark[0] - min_key[0]) / SECOND
            raise OutOfOrderError(
                f"{self.name} refuses batch {batch_id}: it begins {lag_seconds} s before the last one ended"
            )
        high_water_mark = max(high_water_mark, max_key) if count else high_water_mark
        storage.write_text_file(
            self.spark, f"{self.home}/reached/{batch_id}", json.dumps(high_water_mark)
        )


class UpsertJob(ForeachBatchJob):
    """A streaming aggregation whose changed groups are upserted into the keyed table `self.table`."""

    output_mode = "update"
    table: BatchTable

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.write(batch_df, batch_id):
            # This retried batch is already written, but Spark commits its state only if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    def write(self, updates: DataFrame, batch_id: int) -> bool:
        return self.table.upsert(updates, batch_id)

    def results(self) -> DataFrame:
        return self.table.read()


class AppendJob(StreamJob):
    """A job that appends rows exactly once to the Parquet folder `channel`, for downstream streams to read."""

    def __init__(
        self,
        name: str,
        source: DataFrame,
        folder: str,
        channel: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(name, source, folder)
        self.channel = channel
        self._path = f"{self.folder}/{channel}"
        self._partition_by = list(partition_by)

    def writer(self) -> DataStreamWriter:
        output_df = (
            observe_latency(self.source, "entered_ts")
            if "entered_ts" in self.source.columns
            else self.source
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy(self._partition_by)
            .option("path", self._path)
        )

    def results(self) -> DataFrame:
        return self.spark.read.schema(schema.dataframe_ddl(self.source)).parquet(
            self._path
        )

    def published(self) -> DataFrame:
        """Read the channel as a stream. Only rows that this job has committed are visible."""
        storage.make_folder(self.spark, f"{self._path}/_spark_metadata")
        return (
            self.spark.readStream.schema(schema.dataframe_ddl(self.source))
            .options(**NO_FILE_EXPIRY)
            .parquet(self._path)
        )


@contextmanager
def running(
    jobs: Sequence[StreamJob], interval: str | None = NO_DELAY_TRIGGER
) -> Iterator[None]:
    """Run the jobs concurrently within the `with` block, and stop them all on exit, even after an error."""
    with ExitStack() as stack:
        for job in jobs:
            stack.callback(job.start(interval).stop)
        yield


def run_until_caught_up(jobs: Sequence[StreamJob]) -> None:
    with running(jobs, interval=None):
        for job in jobs:
            job.wait()


def run_replay(replay: Replay, jobs: Sequence[StreamJob], ahead: int = 1) -> None:
    """Deliver a replay to the jobs that read it, and let them catch up after every `ahead` slices.

    The jobs are stopped during each delivery because folder moves are not atomic on object stores.
    """
    deliveries = replay.deliveries()
    while list(itertools.islice(deliveries, ahead)):
        run_until_caught_up(jobs)


def run_until_stopped(jobs: Sequence[StreamJob], interval: str, folder: str) -> None:
    """Run jobs until one fails or `request_stop` is called for `folder`."""
    spark = jobs[0].spark
    requests_path = _stop_requests_path(folder)
    existing_requests = storage.glob_paths(spark, requests_path, "*.txt")
    with running(jobs, interval):
        while (
            all(job.is_running() for job in jobs)
            and storage.glob_paths(spark, requests_path, "*.txt") == existing_requests
        ):
            time.sleep(POLL_SECONDS)


def request_stop(spark: SparkSession, folder: str) -> None:
    """Signal the jobs currently running in `folder` to stop, regardless of which process runs them."""
    storage.write_text_file(spark, _stop_requests_path(folder), "stop")


def _stop_requests_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/jobs/stop_requests"


def run_on_readings(
    spark: SparkSession, tables: str, make_job: Callable[[DataFrame, str], Job]
) -> Job:
    """Create a job in a new work folder and stream all stored readings through it."""
    return make_job(
        stream_table(spark, tables, "disk_readings"),
        storage.create_work_folder(spark, "stream"),
    ).catch_up()


def run_all_in_arrival_order(
    spark: SparkSession,
    tables: str,
    make_jobs: Callable[[DataFrame, str], Sequence[Job]],
    unused: Sequence[str] = (),
    used: Column | str = "true",
) -> Sequence[Job]:
    """Stream the stored readings through the jobs, with arrival times strictly increasing across batches.

    Files are unordered, so a table that does not fit in one batch is replayed in slices. The slices
    contain only the rows matching the `used` predicate and omit the `unused` columns.
    """
    folder = storage.create_work_folder(spark, "stream")
    slice_count = estimate_slice_count(spark, table_path(tables, "disk_readings"))
    if slice_count == 1:
        run_until_caught_up(
            jobs := make_jobs(stream_table(spark, tables, "disk_readings"), folder)
        )
    else:
        replay = replay_arrivals(
            read_table(spark, tables, "disk_readings").filter(used).drop(*unused),
            folder,
            slice_count,
        )
        run_replay(replay, jobs := make_jobs(replay.stream(), folder))
    return jobs


def run_in_arrival_order(
    spark: SparkSession,
    tables: str,
    make_job: Callable[[DataFrame, str], Job],
    unused: Sequence[str] = (),
    used: Column | str = "true",
) -> Job:
    """Run a single job with `run_all_in_arrival_order`."""
    return run_all_in_arrival_order(
        spark, tables, lambda *args: [make_job(*args)], unused, used
    )[0]
