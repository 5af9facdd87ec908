"""Replay historical readings as a stream and count the tuples received."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, unix_date

from vaultpulse import schema
from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null
from vaultpulse.sources.replay import Replay, estimate_slice_count
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import read_table, table_path
from vaultpulse.streaming.job import UpsertJob, run_replay
from vaultpulse.streaming.progress import observe_input_latency


class TupleCountJob(UpsertJob):
    """Counts tuples per day as they are received."""

    def __init__(self, days: DataFrame, folder: str):
        counts_df = (
            observe_input_latency(days)
            .groupBy("date")
            .agg(count("*").alias("n_tuples"))
        )
        super().__init__("tuple_count", counts_df, folder)
        self.table = self.output_table(
            "tuple_counts", schema.dataframe_ddl(counts_df), keys=["date"]
        )

    def results(self) -> DataFrame:
        """Return one row per day, with the cumulative count and the replay time in seconds (one second per day)."""
        cumulative_window = Window.orderBy("date")
        return self.table.read().withColumns(
            {
                "tuples_so_far": F.sum("n_tuples").over(cumulative_window),
                "replay_s": datediff(
                    "date", F.min("date").over(cumulative_window)
                ).cast("bigint"),
            }
        )


def replay_history(archive_df: DataFrame, folder: str) -> Replay:
    """Create a day-by-day replay of readings with a non-null date. Rebalancing scales each day's file count to its size."""
    sliced_df = archive_df.filter(all_not_null("date")).select(
        *schema.READING_COLUMNS, unix_date("date").alias("slice")
    )
    return Replay(sliced_df.hint("rebalance", "slice"), f"{folder}/replay")


@query
def replay_running_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the stored history day by day, and report how many tuples have been delivered."""
    folder = create_work_folder(spark, "history")
    replay = replay_history(read_table(spark, tables, "smart_archive"), folder)
    job = TupleCountJob(replay.stream(), folder)
    num_batches = estimate_slice_count(spark, table_path(tables, "smart_archive"))
    run_replay(replay, [job], ahead=math.ceil(len(replay.slices) / num_batches))
    return job.results()
