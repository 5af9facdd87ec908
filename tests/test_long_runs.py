"""Check that results stay correct over many micro-batches and per-batch reads do not grow with history."""

import json
import os
import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from functools import partial

from tests.support.made_up import write_tables
from tests.support.rows import (
    assert_tables_equal,
    timestamp_at,
    run_reference_sql,
    with_reading_ids,
    make_reading,
)
from tests.support.streams import FileFeed
from vaultpulse.plans.vaults.questions import FailureRankingQuery
from vaultpulse.session import BATCH_BYTES
from vaultpulse.streaming.ingestion.publishing import DedupJob
from vaultpulse.streaming.job import run_until_caught_up
from vaultpulse.streaming.tracking.failure_context import FailureContextJob
from vaultpulse.streaming.tracking.silence import InactivityJob
from vaultpulse.streaming.tracking.stretches import FailureBurstJob, OverheatJob
from vaultpulse.streaming.windows.jobs import window_job

DAYS = 30
# Read one file per micro-batch and minimise fixed overhead, since each batch has few rows.
SETTINGS = {
    BATCH_BYTES: "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}
JOBS = {
    "readings_dedup_stream": DedupJob,
    "failure_context_stream": FailureContextJob,
    "failure_bursts_stream": FailureBurstJob,
    "overheat_episodes_stream": OverheatJob,
    "disk_silence_stream": InactivityJob,
    "failure_ranking_1d_stream": partial(window_job, FailureRankingQuery(["1d"])),
}


def make_daily_readings(day):
    """Yield a day's readings, some late or missing. One vault has ongoing failures and one disk is always overheated."""
    rng = random.Random(day)
    for disk_id in range(200):
        event_time = timestamp_at(
            day - rng.choice([0] * 8 + [1, 2]), hours=rng.randrange(0, 24, 6)
        )
        failure = int(rng.random() < 0.2 * (disk_id < 100))
        fields = {
            "serial_number": f"D{disk_id}",
            "vault_id": max(disk_id % 20, 10),
            "failure": failure,
        }
        if disk_id == 0 or rng.random() < 0.8:
            temperature = 55 if disk_id == 0 else rng.choice([30, 40, 50, 60])
            yield make_reading(
                event_time,
                degrees=temperature,
                ingest_ts=timestamp_at(day + 1),
                **fields,
            )


@contextmanager
def rows_read(spark, folder):
    """Yield counts of rows read within the block, by streaming query and batch. Populated on exit from Spark's event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    read_counts = defaultdict(Counter)
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_class(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield read_counts
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    properties_by_stage = {}
    with open(folder / "events") as log:
        for event in (
            json.loads(line)
            for line in log
            if "StageSubmitted" in line[:60] or "TaskEnd" in line[:60]
        ):
            if "Stage Info" in event:
                properties_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ]
            elif "Task Metrics" in event and "streaming.sql.batchId" in (
                properties := properties_by_stage[event["Stage ID"]]
            ):
                batch_id = int(properties["streaming.sql.batchId"])
                read_counts[properties["sql.streaming.queryId"]][batch_id] += event[
                    "Task Metrics"
                ]["Input Metrics"]["Records Read"]


def test_rows_read_per_batch_stay_bounded(spark, folder, tmp_path, subtests):
    session = spark.newSession()
    for name, value in SETTINGS.items():
        session.conf.set(name, value)
    feed = FileFeed(session, tmp_path / "readings")
    rows = []
    for day in range(DAYS):
        feed.deliver(
            daily_rows := with_reading_ids(make_daily_readings(day), first=len(rows))
        )
        os.utime(feed.folder / f"{day + 1}.parquet", (day + 1, day + 1))
        rows += daily_rows
    tables = write_tables(tmp_path / "tables", {"disk_readings": rows})
    jobs = {
        name: job_factory(feed.stream(), folder) for name, job_factory in JOBS.items()
    }
    with rows_read(spark, tmp_path) as read_counts:
        run_until_caught_up(list(jobs.values()))

    for name, job in jobs.items():
        with subtests.test(name), open(f"{job.home}/checkpoint/metadata") as metadata:
            assert_tables_equal(
                job.results().drop("window_size"), run_reference_sql(name, tables)
            )
            reads_by_batch = read_counts[json.load(metadata)["id"]]
            early_reads, final_reads = (
                sum(reads_by_batch[batch_id] for batch_id in range(start, start + 8))
                for start in (6, DAYS - 8)
            )
            assert 0 < final_reads < 1.2 * early_reads, sorted(reads_by_batch.items())
