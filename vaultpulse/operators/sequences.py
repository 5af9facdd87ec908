"""Skew-tolerant running totals, lag/lead and run detection over ordered rows.

A window partitioned by key sends all rows for a key to one task. To avoid that, long sequences are
split into blocks that are contiguous in sort order. Each block is its own window partition, and
values carried over from other blocks come from a second window over one summary row per block.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import staged

# Keys are hashed into NUM_BUCKETS buckets. A bucket is skewed if its row count exceeds both SKEW_FACTOR times
# the mean and HEAVY_ROWS. An undetected hot key therefore holds at most 1/8,192 of a large table.
NUM_BUCKETS = 2**16
SKEW_FACTOR = 8
HEAVY_ROWS = 10_000

_BLOCK = "_block"


@dataclass(frozen=True)
class WindowFold:
    """A window computation over preceding or following rows whose results can be merged across blocks."""

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    of_block: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> WindowFold:
    """Return a fold that sums `value` over the preceding rows (0 for the first row)."""
    return WindowFold(
        value,
        along=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows_frame(window)), lit(0)
        ),
        of_block=F.sum,
        merge=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


def max_before(value: Column) -> WindowFold:
    """Return a fold for the maximum `value` over the preceding rows (null for the first row)."""
    return WindowFold(
        value,
        lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        F.max,
        F.greatest,
    )


def previous_row(*columns: str) -> WindowFold:
    """Return a fold for the previous row's `columns` as a struct. The order columns must come first."""
    return WindowFold(
        struct(*columns),
        lambda column, window: lag(column).over(window),
        F.max,
        coalesce,
    )


def next_row(*columns: str) -> WindowFold:
    """Return a fold for the next row's `columns` as a struct. The order columns must come first."""
    return WindowFold(
        struct(*columns),
        lambda column, window: lead(column).over(window),
        F.min,
        coalesce,
    )


@dataclass(frozen=True)
class KeyedSequences:
    """One ordered sequence of rows per key. Key and order columns must be non-null."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None
    sort: bool = False

    def split(self, block: Column, sort: bool = False) -> KeyedSequences:
        """Split the sequences wherever `block` changes. It must be non-null and non-decreasing in sort order.

        With `sort`, blocks are range-partitioned instead of hash-partitioned, so scan output is fully sorted.
        """
        return replace(self, block=block, sort=sort)

    def thinned(self, *aggs: Column) -> KeyedSequences:
        """If the sequences are split, aggregate rows that tie on the order columns, since ties cannot span blocks.

        The result is materialised because every scan of split sequences reads its input twice.
        """
        if self.block is None:
            return self
        return replace(
            self, rows=staged(self.rows.groupBy(*self.keys, *self.order).agg(*aggs))
        )

    def greatest(self, value: str) -> KeyedSequences:
        """Deduplicate on the key and order columns, keeping the maximum `value`."""
        if self.block is not None:
            return self.thinned(F.max(value).alias(value))
        # Unlike an aggregation, this window shares its shuffle and sort with downstream windows.
        window = Window.partitionBy(*self.keys).orderBy(*self.order, value)
        differs_from_next = (
            ~lead(name).over(window).eqNullSafe(col(name)) for name in self.order
        )
        flagged = self.rows.withColumn(
            "_is_last", functools.reduce(operator.or_, differs_from_next)
        )
        return replace(
            self, rows=flagged.filter("_is_last").select(*self.keys, *self.order, value)
        )

    def scan(self, **folds: WindowFold) -> DataFrame:
        """Return the rows with one additional column per fold."""
        return self._scan(self._blocked(), folds).drop(_BLOCK)

    def runs(self, state: Column) -> DataFrame:
        """Number runs of consecutive rows with equal `state`, starting at 1. Tied rows must have the same state.

        Adds `run_no` and `next_run`. On a run's last row, `next_run` is the next row's first order column.
        """
        with_next = self._scan(
            self._blocked().withColumn("_state", state),
            {"_next": next_row(*self.order, "_state")},
        )
        is_run_end = ~col("_state").eqNullSafe(col("_next._state"))
        rows = self._scan(with_next, {"_ended": sum_before(is_run_end.cast("bigint"))})
        run_cols = {
            "run_no": col("_ended") + 1,
            "next_run": when(is_run_end, col("_next")[self.order[0]]),
        }
        return rows.withColumns(run_cols).drop("_state", "_next", "_ended", _BLOCK)

    def _blocked(self) -> DataFrame:
        return (
            self.rows
            if self.block is None
            else self.rows.withColumn(_BLOCK, self.block)
        )

    def _scan(self, rows: DataFrame, folds: Mapping[str, WindowFold]) -> DataFrame:
        if self.block is None:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: fold.along(fold.value, key_window)
                    for name, fold in folds.items()
                }
            )

        block_keys = [*self.keys, _BLOCK]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        by_block = rows.groupBy(*block_keys)
        summaries = by_block.agg(
            *(fold.of_block(fold.value).alias(name) for name, fold in folds.items())
        )
        carry = struct(
            *(
                fold.along(col(name), summary_window).alias(name)
                for name, fold in folds.items()
            )
        )
        joined = rows.join(
            summaries.select(*block_keys, carry.alias("_far")), block_keys
        )
        if self.sort:
            joined = joined.repartitionByRange(*block_keys)
        fold_cols = {
            name: fold.merge(fold.along(fold.value, block_window), col("_far")[name])
            for name, fold in folds.items()
        }
        return joined.withColumns(fold_cols).drop("_far")


def transform_sequences(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    block: Column,
    transform: Callable[[KeyedSequences], DataFrame],
) -> DataFrame:
    """Apply `transform` to each key's sequence, splitting the sequences of skewed keys by `block`.

    With many short sequences, such as one per disk, splitting all of them would double the cost. An initial
    pass over the key column therefore detects skewed keys, and all other keys need only one shuffle by key.
    """
    bucket = pmod(xxhash64(key), lit(NUM_BUCKETS))
    skewed_buckets = _find_skewed_buckets(rows, bucket)
    if not skewed_buckets:
        return transform(KeyedSequences(rows, [key], order))
    unskewed_result = transform(
        KeyedSequences(rows.filter(~bucket.isin(skewed_buckets)), [key], order)
    )
    return unskewed_result.unionByName(
        transform(
            KeyedSequences(
                rows.filter(bucket.isin(skewed_buckets)), [key], order
            ).split(block)
        )
    )


def _find_skewed_buckets(rows: DataFrame, bucket: Column) -> list[int]:
    """Return the skewed bucket IDs: at most `NUM_BUCKETS` / `SKEW_FACTOR`, regardless of input size."""
    bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
    large_buckets_agg = collect_list(
        when(col("count") > HEAVY_ROWS, struct("bucket", "count"))
    )
    large_buckets, total_rows = bucket_counts.agg(
        large_buckets_agg, F.sum("count")
    ).first()
    return [
        bucket_id
        for bucket_id, size in large_buckets
        if size > SKEW_FACTOR * total_rows / NUM_BUCKETS
    ]


def number_presorted_rows(
    rows: DataFrame,
    partition_cols: Sequence[str],
    position: str,
    **index_keys: Sequence[str],
) -> DataFrame:
    """Add zero-based row numbers to presorted rows without sorting them again.

    `partition_cols` identify and order the partitions within which `position` increments by one. Each
    keyword argument maps an output column to its grouping keys; numbering restarts for each group.
    """
    partition_stats = rows.groupBy(*partition_cols).agg(
        count("*").alias("_size"), F.min(position).alias("_first")
    )
    prefix_sum = sum_before(col("_size"))
    offsets = [
        (
            prefix_sum.along(
                prefix_sum.value, Window.partitionBy(*keys).orderBy(*partition_cols)
            )
            - col("_first")
        ).alias(name)
        for name, keys in index_keys.items()
    ]
    with_offsets = rows.join(
        broadcast_if_small(partition_stats.select(*partition_cols, *offsets)),
        list(partition_cols),
    )
    return with_offsets.withColumns(
        {name: col(name) + col(position) for name in index_keys}
    )
