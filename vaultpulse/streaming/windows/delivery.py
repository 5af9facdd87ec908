"""Export the current results of the three window queries as plain CSV folders."""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vaultpulse.catalog import query
from vaultpulse.operators.windows import GLOBAL
from vaultpulse.plans.vaults.questions import QUERIES
from vaultpulse.sources import storage
from vaultpulse.sources.csv_files import replace_csv
from vaultpulse.sources.replay import replay_arrivals, estimate_slice_count
from vaultpulse.sources.tables import read_table, table_path
from vaultpulse.streaming.job import run_until_caught_up
from vaultpulse.streaming.windows.jobs import (
    ENTRY_TIME_COLUMNS,
    get_results_table,
    window_job,
)


def read_current_results(
    spark: SparkSession, channels_folder: str
) -> dict[tuple[str, str], DataFrame]:
    """Read the results of the output channels under `channels_folder`, keyed by query name and window size."""
    results = {}
    for question in QUERIES:
        paths = storage.glob_paths(
            spark, channels_folder, f"{question.channel}/{{[0-9],{GLOBAL}}}*"
        )
        for sizes in (path.rpartition("/")[2].split("_") for path in paths):
            df = (
                get_results_table(
                    spark, replace(question, sizes=sizes), channels_folder
                )
                .read()
                .drop(*ENTRY_TIME_COLUMNS)
            )
            for size in sizes:
                if (question.name, size) in results:
                    raise ValueError(
                        f"two jobs in {channels_folder} answer {question.name} for the size {size}"
                    )
                size_df = df.filter(col("window_size") == size).drop("window_size")
                results[question.name, size] = (
                    size_df.drop("window_start") if size == GLOBAL else size_df
                )
    return results


def export_results(
    spark: SparkSession, channels_folder: str, output_folder: str
) -> DataFrame:
    """Overwrite `output_folder`/<query>_<size> with each current result, then read all exports back.

    Each row appears exactly once, so the folders need no merging. An interrupted export can safely be rerun.
    """
    results = read_current_results(spark, channels_folder.rstrip("/"))
    if not results:
        raise ValueError(f"no question has results in {channels_folder}")

    def export_result(key: tuple[str, str]) -> DataFrame:
        df = replace_csv(
            results[key],
            f"{output_folder}/{'_'.join(key)}",
            aside=f"{output_folder}/{storage.SUPERSEDED}",
        )
        return df.select(
            lit(key[0]).alias("question"), lit(key[1]).alias("window_size"), "*"
        )

    with ThreadPoolExecutor(len(results)) as pool:
        exported_dfs = list(pool.map(export_result, results))
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), exported_dfs
    )


@query
def results_csv_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Export the nine current results as plain CSV folders, halfway through the replay and again at the end."""
    folder = storage.create_work_folder(spark, "delivery")
    slice_count = estimate_slice_count(
        spark, table_path(tables, "disk_readings"), at_least=2
    )
    readings = read_table(spark, tables, "disk_readings").drop("reading_id")
    filtered_df = readings.filter(
        functools.reduce(
            lambda acc, condition: acc | condition,
            (question.counts() for question in QUERIES),
        )
    )
    replay = replay_arrivals(filtered_df, folder, slice_count)
    jobs = [window_job(question, replay.stream(), folder) for question in QUERIES]
    for job in jobs:
        storage.make_folder(spark, job.table.folder)
    for slice_number, _ in enumerate(replay.deliveries(), start=1):
        run_until_caught_up(jobs)
        if slice_number == len(replay.slices) // 2:
            export_results(spark, folder, f"{folder}/delivered")
    return export_results(spark, folder, f"{folder}/delivered")
