"""Streaming jobs for the three window queries, each writing CSV to its own output channel."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    unix_micros,
    when,
)

from vaultpulse import schema
from vaultpulse.functions.json_text import to_json_object
from vaultpulse.functions.utc import seconds_between
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.ranking import rank_top_vaults, with_failed_disks
from vaultpulse.operators.windows import GLOBAL, WINDOW_KEYS
from vaultpulse.plans.vaults.questions import FailureRankingQuery, WindowQuery
from vaultpulse.sources.batch_table import UPSERTS_PER_COMPACTION, BatchTable
from vaultpulse.sources.storage import checkpointed
from vaultpulse.sources.tables import empty_dataframe
from vaultpulse.sources.topics import Topic
from vaultpulse.streaming.job import StreamJob, UpsertJob
from vaultpulse.streaming.progress import observe_latency
from vaultpulse.streaming.windows.lateness import DivertJob, LatenessPolicy

ENTRY_TIME_COLUMNS = _FIRST_ENTRY, _LAST_ENTRY = "first_entered_ts", "last_entered_ts"


def _entry_time_aggs(
    first_column: str = _FIRST_ENTRY, last_column: str = _LAST_ENTRY
) -> list[Column]:
    return [
        F.min(first_column).alias(_FIRST_ENTRY),
        F.max(last_column).alias(_LAST_ENTRY),
    ]


def get_results_table(
    spark: SparkSession, question: WindowQuery, folder: str
) -> BatchTable:
    """Return the output table of the job that runs `question` in `folder`."""
    results = question.answer(empty_dataframe(spark, schema.READING_SCHEMA))
    ddl = schema.to_ddl(
        dict(results.dtypes) | dict.fromkeys(ENTRY_TIME_COLUMNS, "timestamp")
    )
    # Replace a window's entire ranking so that vaults can drop out of it.
    keys = WINDOW_KEYS if isinstance(question, FailureRankingQuery) else question.keys
    return BatchTable(
        spark,
        f"{folder}/{question.channel}/{question.sizes_label}",
        ddl,
        keys=keys,
        csv=True,
    )


class WindowJob(UpsertJob):
    """Runs a window query over a stream of readings, and upserts each result whenever it changes.

    By default, arbitrarily late readings are included and window state is never evicted. With a `lateness`
    policy, only on-time readings are included, and state is kept only for windows that can still receive them.

    Every CSV row also records when its first and last readings entered the system. If `topic` is set,
    the rows are also published there as JSON, with at-least-once delivery.
    """

    topic: Topic | None = None

    def __init__(
        self,
        question: WindowQuery,
        readings: DataFrame,
        folder: str,
        lateness: LatenessPolicy | None = None,
    ):
        self.question = question
        super().__init__(
            f"{question.name}_{question.sizes_label}",
            self._changes(readings, lateness),
            folder,
        )
        self.table = self.add_output(
            get_results_table(self.spark, question, self.folder)
        )
        # The global window's result is small, so compact every batch to keep a full snapshot in the latest folder.
        self._rewrite_after = (
            1 if question.sizes_label == GLOBAL else UPSERTS_PER_COMPACTION
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            # Write times come from a batch's file timestamps, so persist them before cleanup can delete the files.
            self._write_times.append(self._times_of(batch_id - 1), batch_id - 1)
        super().apply(batch_df, batch_id)
        if self.topic is not None:
            self.topic.send(
                self.table.written_in(batch_id).select(
                    to_json_object("*").alias("payload")
                )
            )

    def write(self, updates: DataFrame, batch_id: int) -> bool:
        return self.table.upsert(updates, batch_id, self._rewrite_after)

    def results(self) -> DataFrame:
        return self.table.read().drop(*ENTRY_TIME_COLUMNS)

    def latency(self) -> DataFrame:
        """Return the seconds until the CSV write completed, for each result update that included new readings.

        `latency_s` is measured from the entry time of the result's last reading, `oldest_wait_s` from its first.
        """
        write_times = self._write_times.read().unionByName(
            self._times_of(self.table.next_batch() - 1)
        )
        by_result = write_times.groupBy(
            lit(self.question.name).alias("question"),
            *self.question.keys,
            *ENTRY_TIME_COLUMNS,
        )
        first_writes = by_result.agg(
            F.min("batch").alias("batch"), F.min("written_ts").alias("written_ts")
        )
        start_columns = {"latency_s": _LAST_ENTRY, "oldest_wait_s": _FIRST_ENTRY}
        return first_writes.withColumns(
            {
                name: seconds_between(start, "written_ts")
                for name, start in start_columns.items()
            }
        )

    def _changes(
        self, readings: DataFrame, lateness: LatenessPolicy | None
    ) -> DataFrame:
        grouped = (
            lateness.expiring_groups(readings, self.question)
            if lateness
            else self.question.groups(readings)
        )
        aggregated = grouped.agg(
            *self.question.measures(), *_entry_time_aggs("entered_ts", "entered_ts")
        )
        return observe_latency(aggregated.drop("window"), _LAST_ENTRY)

    @cached_property
    def _write_times(self) -> BatchTable:
        return self.state_table("write_times", schema.dataframe_ddl(self._times_of(-1)))

    def _times_of(self, batch_id: int) -> DataFrame:
        written_df = self.table.written_in(batch_id, with_time=True)
        return written_df.select(
            *self.question.keys,
            *ENTRY_TIME_COLUMNS,
            lit(batch_id).cast("bigint").alias("batch"),
            "written_ts",
        )


class RankingJob(WindowJob):
    """Recomputes rankings for the windows with new failures in a batch, without reading any other window.

    State is kept in two tables partitioned by window: `tallies` holds append-only failure counts per disk,
    and `standings` holds each vault's total and the failed-disk lists of ranked vaults. A list is rebuilt
    only if its vault is new to the ranking or has new failures.
    """

    question: FailureRankingQuery
    _VAULT = ("window", *WINDOW_KEYS, "vault_id")

    def write(self, updates: DataFrame, batch_id: int) -> bool:
        is_written = self._tallies.append(self._tallied(updates), batch_id)
        new_counts = self._tallies.written_in(batch_id)
        # Collects only one name per calendar window.
        windows = (
            [name for (name,) in new_counts.select("window").distinct().collect()]
            if batch_id > 0
            else None
        )
        window_filter = lit(True) if windows is None else col("window").isin(windows)
        self._standings.upsert(
            self._revised(new_counts, window_filter, batch_id), batch_id
        )
        super().write(
            self._standings.written_in(batch_id).filter("rank IS NOT NULL"), batch_id
        )
        return is_written

    def failed_disks(self) -> DataFrame:
        """Return one row per failed `disk` of the ranked vaults, with its `failures`. No task has to collect a list."""
        ranked = (
            self._standings.read()
            .filter("rank IS NOT NULL")
            .select(*self._VAULT, "rank")
        )
        disk_counts = (
            self._tallies.read()
            .drop(*WINDOW_KEYS)
            .join(broadcast_if_small(ranked), ["window", "vault_id"])
        )
        return disk_counts.groupBy(*WINDOW_KEYS, "rank", "vault_id", "disk").agg(
            F.sum("failures").alias("failures")
        )

    def _changes(
        self, readings: DataFrame, lateness: LatenessPolicy | None
    ) -> DataFrame:
        failures = (
            lateness.timely(readings, self.question) if lateness else readings
        ).filter(self.question.counts())
        return observe_latency(
            failures.select(*schema.LEADING_COLUMNS, "entered_ts"), "entered_ts"
        )

    @cached_property
    def _tallies(self) -> BatchTable:
        return self.state_table(
            "tallies",
            schema.dataframe_ddl(self._tallied(self.source)),
            partition_by=["window"],
        )

    @cached_property
    def _standings(self) -> BatchTable:
        ddl = f"{schema.dataframe_ddl(self._tallies.read(before=0).drop('disk'))}, rank int, failed_disks string"
        return self.state_table(
            "standings", ddl, keys=["window"], partition_by=["window"]
        )

    def _tallied(self, failures: DataFrame) -> DataFrame:
        aggs = *self.question.measures(), *_entry_time_aggs("entered_ts", "entered_ts")
        disk_counts = self.question.groups(failures).agg(*aggs)
        return disk_counts.withColumn(
            "window", concat_ws("_", "window_size", unix_micros("window_start"))
        )

    def _revised(
        self, new_counts: DataFrame, window_filter: Column, batch_id: int
    ) -> DataFrame:
        """Return the updated ranking state for the windows affected by this batch."""
        previous_state = self._standings.read(before=batch_id, where=window_filter)
        unchanged_list = when(count("disk") == 0, F.max("failed_disks")).alias(
            "failed_disks"
        )
        by_vault = new_counts.unionByName(
            previous_state, allowMissingColumns=True
        ).groupBy(*self._VAULT)
        totals = checkpointed(
            by_vault.agg(
                F.sum("failures").alias("failures"), *_entry_time_aggs(), unchanged_list
            )
        )

        flagged_totals = totals.withColumn("is_listed", col("failed_disks").isNotNull())
        ranked = rank_top_vaults(
            flagged_totals, ["window"], length=self.question.length
        )
        disk_counts = self._tallies.read(before=batch_id + 1, where=window_filter)
        keys_to_rebuild = ranked.filter("NOT is_listed").select("window", "vault_id")
        rebuilt = with_failed_disks(
            keys_to_rebuild, disk_counts, keys_to_rebuild.columns
        )
        rebuilt_lists = rebuilt.selectExpr(
            "window", "vault_id", "failed_disks AS gathered"
        )
        ranks = ranked.select("window", "vault_id", "rank").join(
            rebuilt_lists, keys_to_rebuild.columns, "left"
        )
        disk_list = when(col("rank").isNotNull(), coalesce("gathered", "failed_disks"))
        return totals.join(ranks, keys_to_rebuild.columns, "left").withColumn(
            "failed_disks", disk_list
        )


def window_job(
    question: WindowQuery,
    readings: DataFrame,
    folder: str,
    lateness: LatenessPolicy | None = None,
) -> WindowJob:
    """Create the streaming job for `question`."""
    job_type = RankingJob if isinstance(question, FailureRankingQuery) else WindowJob
    return job_type(question, readings, folder, lateness)


def forgetful_jobs(
    question: WindowQuery, readings: DataFrame, folder: str, lateness: LatenessPolicy
) -> list[StreamJob]:
    """Create a side-output job for the readings rejected by `lateness`, and a window job for the rest."""
    return [
        DivertJob(question, readings, folder, lateness),
        window_job(question, readings, folder, lateness),
    ]
