"""Storage for time intervals that late readings can update, laid out so a batch can skip unaffected intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from vaultpulse.streaming.job import StreamJob

# Every batch reads the open intervals, so compact often to limit stale rows.
_UPSERTS_PER_COMPACTION = 4


class IntervalTable:
    """Stores intervals by `key` and `start_ts`. A reading with an event time after a row's `until` cannot change it.

    An interval is open while `until` is null. Each key has at most one open interval, stored in a keyed table.
    Closed intervals are stored in a changelog whose entries insert or retract a whole row. Filters on `until`
    can therefore be pushed down, and old files are skipped based on their statistics.
    """

    def __init__(self, job: StreamJob, name: str, ddl: str, key: str, until: str):
        self._key, self._until = key, until
        self._open = job.output_table(f"{name}/open", ddl, keys=[key])
        self._ended = job.output_table(f"{name}/ended", f"{ddl}, change bigint")

    def read(self) -> DataFrame:
        return self._rows(self._ended.read(), before=None)

    def unsettled(
        self, updated_keys: DataFrame, min_since: int | None, batch_id: int
    ) -> DataFrame:
        """Return the intervals written before `batch_id` that a key's readings at or after `since` can change.

        The result is joined with `updated_keys`. `min_since` is the minimum `since`, in microseconds.
        """
        until = col(self._until)
        recent_changes = self._ended.read(
            batch_id, where=until >= timestamp_micros(lit(min_since).cast("bigint"))
        )
        return (
            self._rows(recent_changes, batch_id)
            .join(updated_keys, self._key)
            .filter(until.isNull() | (until >= col("since")))
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the intervals in `old_df` with those in `new_df`. Both DataFrames are evaluated twice."""
        is_open = col(self._until).isNull()
        changes = new_df.withColumn("change", lit(1)).unionByName(
            old_df.select(*new_df.columns, lit(-1).alias("change"))
        )
        self._ended.append(_compute_net_changes(changes.filter(~is_open)), batch_id)
        # A row with a null `start_ts` is a tombstone for its key's open interval.
        open_updates = (
            old_df.filter(is_open)
            .select(self._key)
            .join(new_df.filter(is_open), self._key, "full")
        )
        self._open.upsert(open_updates, batch_id, _UPSERTS_PER_COMPACTION)

    def _rows(self, changes: DataFrame, before: int | None) -> DataFrame:
        return (
            _compute_net_changes(changes)
            .drop("change")
            .unionByName(self._open.read(before).filter("start_ts IS NOT NULL"))
        )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*changes.drop("change").columns)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
