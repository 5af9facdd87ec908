"""End-to-end streaming pipeline connecting ingestion to the windowed queries."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from vaultpulse.catalog import query
from vaultpulse.plans.vaults.questions import QUERIES, WindowQuery, TemperatureQuery
from vaultpulse.sources.replay import replay_arrivals, estimate_slice_count
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table, stream_table, table_path
from vaultpulse.streaming.ingestion.decoding import decode_readings
from vaultpulse.streaming.ingestion.posts import PostIngestJob
from vaultpulse.streaming.job import StreamJob, run_until_caught_up
from vaultpulse.streaming.windows.jobs import WindowJob, window_job


class StreamingPipeline:
    """Turns posts into CSV results. One ingestion job writes the input channel, and one job per query reads it."""

    def __init__(
        self, posts: DataFrame, folder: str, queries: Sequence[WindowQuery] = QUERIES
    ):
        self.ingestion = PostIngestJob(posts, folder)
        readings = decode_readings(self.ingestion.payloads())
        self.questions = [
            window_job(window_query, readings, folder) for window_query in queries
        ]

    @property
    def jobs(self) -> list[StreamJob]:
        return [self.ingestion, *self.questions]

    def catch_up(self) -> StreamingPipeline:
        """Process the available posts end to end, then stop."""
        self.ingestion.catch_up()
        run_until_caught_up(self.questions)
        return self

    def summary(self) -> DataFrame:
        """Return the current result row count and event count per channel, window size and vault."""

        def read_event_counts(job: WindowJob) -> DataFrame:
            job_results = job.results().withColumnRenamed("failures", "n_events")
            return job_results.select(
                lit(job.question.channel).alias("channel"),
                "window_size",
                "vault_id",
                "n_events",
            )

        results = functools.reduce(
            DataFrame.unionByName, map(read_event_counts, self.questions)
        )
        counts = count("*").alias("n_rows"), F.sum("n_events").alias("n_events")
        return results.groupBy("channel", "window_size", "vault_id").agg(*counts)


@query
def posts_to_results_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full pipeline, from posted lines to the nine windowed results, and summarise its output."""
    return (
        StreamingPipeline(
            stream_table(spark, tables, "listener_posts"),
            create_work_folder(spark, "system"),
        )
        .catch_up()
        .summary()
    )


@query
def topic_temperature_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily temperature job from topic messages to CSV files, stopping and restarting it mid-stream."""
    folder = create_work_folder(spark, "topic")
    slice_count = estimate_slice_count(
        spark, table_path(tables, "topic_messages"), at_least=2
    )
    replay = replay_arrivals(
        read_table(spark, tables, "topic_messages"), folder, slice_count
    )
    job = window_job(TemperatureQuery(["1d"]), decode_readings(replay.stream()), folder)
    for _ in replay.deliveries():
        # Each run starts a new query, which recovers earlier state only from the checkpoint.
        job.catch_up()
    return job.results().drop("window_size")
