"""Replay stored rows as a stream, ordered by a column."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile, timestamp_millis, when

from vaultpulse import schema
from vaultpulse.functions.utc import MINUTE, time_bucket
from vaultpulse.session import BATCH_BYTES, job_settings, get_size_limit
from vaultpulse.sources import storage
from vaultpulse.sources.tables import NO_FILE_EXPIRY

# Above this slice count, shuffle first so that each task does not write a file to every slice.
_UNSHUFFLED_SLICES = 8


class Replay:
    """Writes `rows` partitioned by the integer column `slice`, then moves the slices into the `inbox` folder in order.

    A job that catches up after each delivery gets one micro-batch per slice.
    """

    def __init__(self, rows: DataFrame, folder: str):
        self.inbox = f"{folder}/inbox"
        self._spark = rows.sparkSession
        self._ddl = f"{schema.dataframe_ddl(rows.drop('slice'))}, delivered_ms bigint"
        self._waiting = f"{folder}/waiting-{uuid.uuid4().hex}"
        with job_settings(self._spark):
            rows.write.partitionBy("slice").parquet(self._waiting)
        storage.make_folder(self._spark, self.inbox)
        slice_paths = storage.glob_paths(self._spark, self._waiting, "slice=*")
        self.slices = sorted(int(path.rpartition("=")[2]) for path in slice_paths)

    @classmethod
    def in_equal_slices(
        cls, rows: DataFrame, sort_key: Column, folder: str, num_slices: int
    ) -> Replay:
        """Create a replay range-partitioned by ascending `sort_key`. Equal keys share a slice, and nulls come first.

        Rows are counted per distinct key, so use a low-cardinality key such as a minute bucket.
        """
        sliced_df = rows.withColumn(
            "slice",
            _slice_number(
                sort_key, _compute_slice_boundaries(rows, sort_key, num_slices)
            ),
        )
        return cls(
            (
                sliced_df.hint("rebalance", "slice")
                if num_slices > _UNSHUFFLED_SLICES
                else sliced_df
            ),
            folder,
        )

    def deliveries(self) -> Iterator[int]:
        """Move the next slice into the inbox on each iteration, and yield its number."""
        delivered_ms = 0
        for slice_no in self.slices:
            delivered_ms = max(delivered_ms + 1, time.time_ns() // 1_000_000)
            storage.move(
                self._spark,
                f"{self._waiting}/slice={slice_no}",
                f"{self.inbox}/delivered_ms={delivered_ms}",
            )
            yield slice_no

    def stream(self) -> DataFrame:
        """Return a stream of the delivered rows, with the delivery time as `entered_ts`."""
        df = (
            self._spark.readStream.schema(self._ddl)
            .options(**NO_FILE_EXPIRY)
            .parquet(self.inbox)
        )
        return df.withColumn("entered_ts", timestamp_millis("delivered_ms")).drop(
            "delivered_ms"
        )

    def delivered(self) -> DataFrame:
        """Return the rows delivered so far as a batch DataFrame."""
        return (
            self._spark.read.schema(self._ddl).parquet(self.inbox).drop("delivered_ms")
        )


def estimate_slice_count(spark: SparkSession, path: str, at_least: int = 1) -> int:
    """Estimate how many slices keep each micro-batch of the data at `path` within the batch size limit."""
    return max(
        at_least,
        math.ceil(
            storage.size_in_bytes(spark, path) / get_size_limit(spark, BATCH_BYTES)
        ),
    )


def replay_arrivals(rows: DataFrame, folder: str, num_slices: int) -> Replay:
    """Create a replay of a stored stream, ordered by `ingest_ts`."""
    return Replay.in_equal_slices(
        rows, time_bucket("ingest_ts", MINUTE), f"{folder}/replay", num_slices
    )


def _compute_slice_boundaries(
    rows: DataFrame, sort_key: Column, num_slices: int
) -> Sequence[int]:
    if num_slices < 2:
        return []
    quantiles = [i / num_slices for i in range(1, num_slices)]
    counts_df = rows.groupBy(sort_key.alias("position")).count()
    boundaries = counts_df.agg(percentile("position", quantiles, col("count"))).first()[
        0
    ]
    return sorted(set(map(math.floor, boundaries or ())))


def _slice_number(
    sort_key: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted `boundaries` less than `sort_key`."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_slice = _slice_number(sort_key, boundaries[mid + 1 :], offset + mid + 1)
    return when(sort_key > boundaries[mid], upper_slice).otherwise(
        _slice_number(sort_key, boundaries[:mid], offset)
    )
