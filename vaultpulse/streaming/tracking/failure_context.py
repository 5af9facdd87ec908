"""Temperature statistics for the lookback window before each disk failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, is_failure
from vaultpulse.functions.utc import HOUR, shift_time
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.operators.lookback import compute_lookback_stats, compute_lookback_sums
from vaultpulse.operators.periods import DAY_NO, DayRanges, day_number
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.sources.storage import checkpointed
from vaultpulse.streaming.job import ForeachBatchJob, run_in_arrival_order
from vaultpulse.streaming.progress import observe_input_latency

_FAILURE_COLUMNS = ["reading_id", "serial_number", "date", "vault_id", DAY_NO]
_SUM_COLUMNS = ["disk_n", "disk_total", "vault_n", "vault_total"]
_CONTEXT_SCHEMA = (
    f"reading_id bigint, serial_number string, date timestamp, vault_id int, {DAY_NO} bigint, "
    "disk_n bigint, disk_total bigint, disk_peak int, vault_n bigint, vault_total bigint"
)


class FailureContextJob(ForeachBatchJob):
    """Maintains disk and vault temperature statistics for the `hours` before each failure.

    The required fields are logged to a table partitioned by day, and a new failure scans only the days in
    its lookback window. Readings that arrive after a failure are still included: each context is stored as
    partial aggregates, which later batches update incrementally from their own readings.
    """

    def __init__(self, readings: DataFrame, folder: str, hours: int = 72):
        failure_id = when(
            is_failure() & all_not_null("serial_number"), col("reading_id")
        ).alias("reading_id")
        temperature = col(TEMPERATURE).alias("value")
        dated_readings = observe_input_latency(readings.filter(all_not_null("date")))
        samples = dated_readings.select(
            failure_id, "serial_number", "date", "vault_id", day_number(), temperature
        )
        super().__init__(
            "failure_context",
            samples.filter("reading_id IS NOT NULL OR value IS NOT NULL"),
            folder,
        )
        self._hours = hours
        self._log = self.state_table(
            "points", schema.dataframe_ddl(samples), partition_by=[DAY_NO]
        )
        self._contexts = self.output_table(
            "failure_contexts",
            _CONTEXT_SCHEMA,
            keys=["reading_id"],
            partition_by=[DAY_NO],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(batch_df, batch_id)
        new_samples = self._log.written_in(batch_id)
        lookback_us = self._hours * HOUR
        failures = checkpointed(
            new_samples.filter(all_not_null("reading_id")).select(*_FAILURE_COLUMNS)
        )
        partition_filter = (
            DayRanges.of(failures).hold_day(before=lookback_us)
            if batch_id > 0
            else "true"
        )
        contexts = self._with_context(
            failures, self._log.read(batch_id + 1, partition_filter)
        )
        if batch_id > 0:
            existing_contexts = checkpointed(
                self._contexts.read(
                    batch_id, DayRanges.of(new_samples).hold_day(after=lookback_us)
                )
            )
            contexts = contexts.unionByName(
                self._added_to(existing_contexts, new_samples)
            )
        self._contexts.upsert(
            contexts.hint("rebalance", DAY_NO), batch_id, rewrite_after=None
        )

    def results(self) -> DataFrame:
        return self._contexts.read().selectExpr(
            *_FAILURE_COLUMNS[:-1],
            "disk_n",
            "try_divide(disk_total, disk_n) AS disk_mean_s194",
            "disk_peak AS disk_max_s194",
            "vault_n",
            "try_divide(vault_total, vault_n) AS vault_mean_s194",
        )

    def _added_to(self, contexts: DataFrame, samples: DataFrame) -> DataFrame:
        """Merge the samples into the existing contexts and return only the contexts that changed."""
        deltas = self._with_context(contexts.select(*_FAILURE_COLUMNS), samples).filter(
            "disk_n > 0 OR vault_n > 0"
        )
        sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        by_failure = contexts.unionByName(deltas).groupBy(*_FAILURE_COLUMNS)
        merged = by_failure.agg(
            *sums, F.max("disk_peak").alias("disk_peak"), count("*").alias("parts")
        )
        return merged.filter("parts > 1").drop("parts")

    def _with_context(self, failures: DataFrame, samples: DataFrame) -> DataFrame:
        samples = samples.filter(all_not_null("value"))
        has_vault = all_not_null("vault_id")
        disk_stats = compute_lookback_stats(
            self._before_own_failure(samples, failures),
            failures,
            "serial_number",
            self._hours,
        )
        vault_stats = compute_lookback_sums(
            samples.filter(has_vault),
            failures.filter(has_vault),
            "vault_id",
            self._hours,
        )
        disk_stats = disk_stats.withColumnsRenamed(
            {"n": "disk_n", "total": "disk_total", "peak": "disk_peak"}
        )
        vault_stats = vault_stats.withColumnsRenamed(
            {"n": "vault_n", "total": "vault_total"}
        )
        joined = failures.join(disk_stats, ["serial_number", "date"]).join(
            vault_stats, ["vault_id", "date"], "left"
        )
        return joined.fillna(0, _SUM_COLUMNS)

    def _before_own_failure(self, samples: DataFrame, failures: DataFrame) -> DataFrame:
        """Prefilter to the few samples that can fall in the lookback window of a failure of the same disk."""
        lookback_start = shift_time(F.min("date"), -self._hours * HOUR)
        time_ranges = broadcast_if_small(
            failures.groupBy("serial_number").agg(
                lookback_start.alias("since"), F.max("date").alias("until")
            )
        )
        candidates = samples.join(time_ranges, "serial_number").filter(
            "date >= since AND date < until"
        )
        return checkpointed(candidates.select("serial_number", "date", "value"))


@query
def failure_context_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each failure with disk and vault temperature statistics for the preceding three days."""
    return run_in_arrival_order(
        spark, tables, FailureContextJob, unused=["model", HOURS]
    ).results()
