"""Route readings that arrive after their daily window has closed to a side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, desc, expr, greatest

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.utc import (
    DAY,
    MINUTE,
    floor_time,
    seconds_between,
    shift_time,
    time_bucket,
)
from vaultpulse.operators.closing import with_window_close_time, with_late_flag
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import checkpointed
from vaultpulse.streaming.job import InOrderJob, run_in_arrival_order
from vaultpulse.streaming.progress import observe_input_latency

_WATERMARK_SCHEMA = "ingest_ts timestamp, latest timestamp, seen_until timestamp"


class LateReadingsJob(InOrderJob):
    """Writes each reading to sorted/arrival=on_time or to sorted/arrival=late, without a shuffle.

    A reading is late if a reading from a later day arrived strictly before it. The late_readings side
    output also records the event-time watermark at arrival. Batch boundaries may fall anywhere, even
    between rows with the same `ingest_ts`.
    """

    def __init__(self, readings: DataFrame, folder: str):
        super().__init__("late_readings", observe_input_latency(readings), folder)
        source_ddl = schema.dataframe_ddl(self.source)
        self._clock = self.state_table("clock", _WATERMARK_SCHEMA)
        self._sorted = self.output_table(
            "sorted", f"{source_ddl}, arrival string", partition_by=["arrival"]
        )
        self._late = self.output_table(
            "late_readings", f"{source_ddl}, seen_until timestamp"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_arrivals = self._past(batch_id)
        arrivals = checkpointed(
            _aggregate_arrivals(
                batch_df.select(*prior_arrivals.columns).union(prior_arrivals)
            )
        )
        daily_windows = with_window_close_time(
            arrivals.groupBy("window_start").agg(
                F.min("first_arrival").alias("first_arrival")
            )
        )
        arrival_status = expr("if(is_late, 'late', 'on_time')")
        self._sorted.append(
            with_late_flag(batch_df, daily_windows).withColumn(
                "arrival", arrival_status
            ),
            batch_id,
        )

        classified = self._sorted.written_in(batch_id)
        readings = classified.unionByName(prior_arrivals, allowMissingColumns=True)
        self._clock.replace(
            _clock(readings, _compute_minute_watermarks(arrivals, daily_windows)),
            batch_id,
        )
        self._late.append(
            classified.filter("arrival = 'late'").join(
                self._clock.written_in(batch_id), "ingest_ts"
            ),
            batch_id,
        )

    def on_time(self) -> DataFrame:
        """Return the on-time readings, unchanged."""
        return self._sorted.read().filter("arrival = 'on_time'").drop("arrival")

    def results(self) -> DataFrame:
        window_start = floor_time("date", DAY)
        late_by = seconds_between(shift_time(window_start, DAY), "seen_until")
        return self._late.read().select(
            "reading_id",
            "vault_id",
            "date",
            window_start.alias("window_start"),
            "seen_until",
            late_by.alias("late_by_s"),
        )

    def _past(self, batch_id: int) -> DataFrame:
        """Return two synthetic arrivals that summarise all earlier batches.

        Only the last watermark advance matters. One row holds the new watermark; the other holds the
        previous one, which applies to any further readings with the same `ingest_ts`.
        """
        watermark_advances = self._clock.read(before=batch_id).filter(
            "seen_until IS NULL OR latest > seen_until"
        )
        last_advance = watermark_advances.orderBy(desc("ingest_ts")).limit(1)
        previous_watermark = last_advance.select(
            shift_time("ingest_ts", -1), "seen_until"
        )
        return last_advance.selectExpr("ingest_ts", "latest AS date").union(
            previous_watermark
        )


def _with_arrival_minute(readings: DataFrame) -> DataFrame:
    return readings.filter("date IS NOT NULL").withColumn(
        "minute", time_bucket("ingest_ts", MINUTE)
    )


def _aggregate_arrivals(readings: DataFrame) -> DataFrame:
    """Return the first and last arrival and the maximum event time (`peak`) per arrival minute and event day."""
    grouped = _with_arrival_minute(readings).groupBy(
        "minute", floor_time("date", DAY).alias("window_start")
    )
    arrival_bounds = F.min("ingest_ts").alias("first_arrival"), F.max(
        "ingest_ts"
    ).alias("last_arrival")
    return grouped.agg(*arrival_bounds, F.max("date").alias("peak"))


def _compute_minute_watermarks(
    arrivals: DataFrame, daily_windows: DataFrame
) -> DataFrame:
    """Return each minute's maximum event time (`peak`), starting watermark (`reached`) and last late arrival."""
    preceding_minutes = Window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    by_minute = arrivals.join(
        daily_windows.select("window_start", "closed_ts"), "window_start"
    ).groupBy("minute")
    return by_minute.agg(
        F.max("peak").alias("peak"),
        F.max(F.max("peak")).over(preceding_minutes).alias("reached"),
        expr("max(last_arrival) FILTER (WHERE last_arrival > closed_ts) AS last_late"),
    )


def _clock(readings: DataFrame, minute_watermarks: DataFrame) -> DataFrame:
    """Compute the watermark before each `ingest_ts` that has a late reading or sets its minute's final watermark.

    Any other reading affects the result only if it is newer than the minute's starting watermark and
    precedes a late reading in that minute. The rest are filtered out before the shuffle, and each
    minute is then sorted independently.
    """
    advances_watermark = expr("reached IS NULL OR date > reached")
    is_output_row = expr("arrival = 'late'") | (
        advances_watermark & expr("date = peak")
    )
    is_relevant = is_output_row | (advances_watermark & expr("ingest_ts < last_late"))
    joined = _with_arrival_minute(readings).join(
        broadcast_if_small(minute_watermarks), "minute"
    )
    by_ingest_ts = joined.filter(is_relevant).groupBy("minute", "reached", "ingest_ts")
    flagged = by_ingest_ts.agg(
        F.max("date").alias("latest"), bool_or(is_output_row).alias("is_wanted")
    )
    preceding_rows = (
        Window.partitionBy("minute")
        .orderBy("ingest_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return flagged.withColumn(
        "seen_until", greatest("reached", F.max("latest").over(preceding_rows))
    ).filter("is_wanted")


@query
def late_readings_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Route readings that arrive after their daily window has closed to a side output, so none is silently dropped."""
    return run_in_arrival_order(spark, tables, LateReadingsJob).results()
