"""Latency and throughput benchmarks for the three window queries, measured by streaming the stored readings."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from vaultpulse.catalog import query
from vaultpulse.plans.vaults.questions import QUERIES
from vaultpulse.sources.storage import create_work_folder
from vaultpulse.sources.tables import stream_table
from vaultpulse.streaming.job import run_until_caught_up
from vaultpulse.streaming.progress import throughput
from vaultpulse.streaming.windows.jobs import WindowJob, window_job


def run_benchmark(spark: SparkSession, tables: str, folder: str) -> list[WindowJob]:
    """Run all queries concurrently for all their window sizes, streaming directly from the stored files."""
    jobs = [
        window_job(question, stream_table(spark, tables, "disk_readings"), folder)
        for question in QUERIES
    ]
    run_until_caught_up(jobs)
    return jobs


@query
def stream_latency_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each window result's end-to-end latency, from its readings entering the system to its output."""
    jobs = run_benchmark(spark, tables, create_work_folder(spark, "latency"))
    return functools.reduce(DataFrame.unionByName, (job.latency() for job in jobs))


@query
def stream_throughput_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each query's throughput in rows per second, per batch and over the whole run."""
    folder = create_work_folder(spark, "throughput")
    run_benchmark(spark, tables, folder)
    return throughput(spark, folder)
