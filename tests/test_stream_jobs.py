"""Test how streaming jobs behave across successive micro-batches."""

import json
import time
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.rows import (
    assert_rows_equal,
    assert_tables_equal,
    timestamp_at,
    run_reference_sql,
    group_rows,
    is_finite,
    index_by_key,
    with_reading_ids,
    make_reading,
    make_readings_df,
    records,
    read_table_records,
)
from tests.support.streams import FileFeed
from vaultpulse import schema
from vaultpulse.functions.utc import DAY
from vaultpulse.plans.vaults.questions import (
    QUERIES,
    FailureRankingQuery,
    TemperatureQuery,
)
from vaultpulse.schema import HOURS, READING_COLUMNS
from vaultpulse.session import BATCH_BYTES
from vaultpulse.sources.batch_table import RETAINED_SNAPSHOTS, BatchTable
from vaultpulse.sources.replay import replay_arrivals
from vaultpulse.sources.tables import read_table, table_path
from vaultpulse.sources.topics import Topic
from vaultpulse.streaming.ingestion.consumers import (
    DecodeJob,
    OffsetTrackingJob,
    topic_readings,
)
from vaultpulse.streaming.ingestion.exchange import RecordPublishJob
from vaultpulse.streaming.ingestion.late import LateReadingsJob
from vaultpulse.streaming.ingestion.publishing import (
    DedupJob,
    JsonJob,
    readings_json_messages,
)
from vaultpulse.streaming.job import run_until_caught_up, run_replay
from vaultpulse.streaming.progress import OutOfOrderError, throughput
from vaultpulse.streaming.tracking.failure_context import FailureContextJob
from vaultpulse.streaming.tracking.silence import InactivityJob
from vaultpulse.streaming.tracking.states import DiskStateJob, TemperatureStateJob
from vaultpulse.streaming.tracking.stretches import FailureBurstJob, OverheatJob
from vaultpulse.streaming.windows.active_disks import ActiveDisksJob
from vaultpulse.streaming.windows.expiry import RankingExpiryJob, TemperatureExpiryJob
from vaultpulse.streaming.windows.jobs import forgetful_jobs, window_job
from vaultpulse.streaming.windows.lateness import LatenessPolicy
from vaultpulse.streaming.windows.p_square import PSquareJob
from vaultpulse.streaming.windows.performance import (
    stream_latency_report,
    stream_throughput_report,
)


@pytest.fixture
def after(feed):
    """Provide a helper that feeds a job one more batch of rows and returns its results."""

    def process_batch(job, *rows):
        feed.deliver(with_reading_ids(rows))
        return job.catch_up().results()

    return process_batch


def message(offset, payload="2024-03-01T00:00:00.0,A,M,0,1000,5,30"):
    return {
        "partition_no": 0,
        "offset_no": offset,
        "ingest_ts": timestamp_at(),
        "payload": payload,
    }


@pytest.mark.parametrize(
    ("question", "count"),
    [(TemperatureQuery(["1d"]), "n_events"), (FailureRankingQuery(["1d"]), "failures")],
)
def test_lateness_policy_routes_readings_by_event_and_ingest_time(
    feed, folder, question, count
):
    side_output_job, aggregation_job = jobs = forgetful_jobs(
        question, feed.stream(), folder, LatenessPolicy(2 * DAY)
    )
    batches = (
        [(0, timestamp_at(0)), (365, timestamp_at(0))],
        [(0, timestamp_at(3, microseconds=-1)), (0, timestamp_at(3))],
        [(9, timestamp_at(8))],
        [(7, timestamp_at(9))],
    )
    for batch in batches:
        feed.deliver(
            with_reading_ids(
                make_reading(timestamp_at(day), ingest_ts=ingest_ts, failure=1)
                for day, ingest_ts in batch
            )
        )
        run_until_caught_up(jobs)
    assert_rows_equal(
        aggregation_job.results().select("window_start", count),
        [(timestamp_at(0), 2), (timestamp_at(7), 1), (timestamp_at(9), 1)],
    )
    assert_rows_equal(
        side_output_job.results().select("date", "reason"),
        [(timestamp_at(365), "early"), (timestamp_at(0), "late")],
    )


@pytest.mark.parametrize("slices", [1, 2, 12])
def test_lateness_policy_loses_no_rows_regardless_of_slice_count(
    spark, sample_tables, folder, slices
):
    query = TemperatureQuery(["1d"])
    future_dated_df = make_readings_df(
        spark, [make_reading(timestamp_at(400), ingest_ts=timestamp_at(17))]
    )
    readings_df = (
        read_table(spark, sample_tables, "disk_readings")
        .unionByName(future_dated_df)
        .filter(query.counts())
    )
    replay = replay_arrivals(readings_df, folder, slices)
    side_output_job, aggregation_job = jobs = forgetful_jobs(
        query, replay.stream(), folder, LatenessPolicy(2 * DAY)
    )
    run_replay(replay, jobs)
    expected = run_reference_sql("temperature_watermark_stream", sample_tables)
    assert_tables_equal(aggregation_job.results().drop("window_size"), expected)
    assert (
        sum(expected["n_events"].to_pylist()) + side_output_job.results().count()
        == readings_df.count()
    )


def test_on_time_reading_for_evicted_window_raises_error(feed, folder, after):
    job = window_job(
        TemperatureQuery(["1d"]), feed.stream(), folder, LatenessPolicy(DAY)
    )
    after(job, make_reading(timestamp_at(30)))
    with pytest.raises(OutOfOrderError, match="has lost timely readings"):
        after(job, make_reading(timestamp_at(0)))


@pytest.mark.parametrize("sizes", [["global"], ["2d", "3d"], ["1 day"]])
def test_rejects_window_sizes_that_cannot_expire(feed, folder, sizes):
    with pytest.raises(ValueError):
        window_job(TemperatureQuery(sizes), feed.stream(), folder, LatenessPolicy(DAY))


@pytest.mark.parametrize(
    "job_type", [LateReadingsJob, TemperatureExpiryJob, PSquareJob]
)
def test_out_of_order_batch_is_rejected_unless_within_tolerance(
    feed, folder, after, job_type
):
    job = job_type(feed.stream(), folder)
    initial_results = records(after(job, make_reading(timestamp_at(2), vault_id=1100)))
    with pytest.raises(
        StreamingQueryException, match="begins 86400.0 s before the last one ended"
    ):
        after(job, make_reading(timestamp_at(1), vault_id=1100))
    assert records(job.results()) == initial_results
    job.disorder = DAY
    job.catch_up()


def test_every_job_reports_input_row_count_and_latency(spark, feed, folder):
    job_types = [
        TemperatureExpiryJob,
        RankingExpiryJob,
        PSquareJob,
        LateReadingsJob,
        DedupJob,
        JsonJob,
        RecordPublishJob,
    ]
    job_types += [
        InactivityJob,
        OverheatJob,
        FailureBurstJob,
        FailureContextJob,
        DiskStateJob,
        TemperatureStateJob,
        ActiveDisksJob,
    ]
    jobs = [
        job_type(feed.stream(), folder)
        for job_type in (*job_types, *(partial(window_job, query) for query in QUERIES))
    ]
    for day in range(2):
        feed.deliver(
            with_reading_ids(
                make_reading(timestamp_at(day), vault_id=1000 + 2 * i, failure=i % 2)
                for i in range(50)
            )
        )
        run_until_caught_up(jobs)
    run_metrics_df = throughput(spark, folder).filter("scope = 'run' AND latency_s > 0")
    assert_rows_equal(
        run_metrics_df.select("job", "n_tuples"), [(job.name, 100) for job in jobs]
    )


def test_latency_metrics_persist_after_snapshot_cleanup(feed, folder, after):
    job = window_job(TemperatureQuery(["global"]), feed.stream(), folder)
    after(job, make_reading())
    (first_latency,) = records(job.latency())
    for _ in range(RETAINED_SNAPSHOTS + 2):
        after(job, make_reading())
    assert not job.table.has(0)
    latencies = index_by_key(job.latency(), "batch")
    assert (latencies[0], len(latencies)) == (first_latency, RETAINED_SNAPSHOTS + 3)


def test_unchanged_failed_disk_list_is_not_recomputed(feed, folder, after):
    job = window_job(FailureRankingQuery(["1d"]), feed.stream(), folder)
    after(job, make_reading(failure=1, vault_id=2))
    for counts_file in Path(job.home).glob("tallies/**/*.parquet"):
        pq.write_table(pq.ParquetFile(counts_file).read().slice(0, 0), counts_file)
        counts_file.with_name(f".{counts_file.name}.crc").write_bytes(b"")
    ranking_df = after(job, make_reading(failure=1, vault_id=1, model="N"))
    assert_rows_equal(
        ranking_df.select("rank", "failed_disks"), [(1, "N|A"), (2, "M|A")]
    )


def test_reading_id_from_partition_and_offset_raises_on_overflow(
    spark, tmp_path, folder
):
    feed = FileFeed(spark, tmp_path / "topic", schema.TOPIC_MESSAGE_SCHEMA)
    job = JsonJob(topic_readings(spark, Topic(str(feed.folder)), folder), folder)
    feed.deliver([message(2**47 - 1) | {"partition_no": 2**16 - 1}])
    assert_rows_equal(job.catch_up().results().select("reading_id"), [(2**63 - 1,)])
    feed.deliver([message(0) | {"partition_no": 2**16}])
    with pytest.raises(
        StreamingQueryException, match="partition 65536, offset 0 does not fit"
    ):
        job.catch_up()


def test_outranked_vault_is_removed_from_ranking(feed, folder, after):
    job = window_job(FailureRankingQuery(["global"], length=1), feed.stream(), folder)
    assert_rows_equal(
        after(job, make_reading(failure=1, vault_id=2)),
        [("global", None, 1, 2, 1, "M|A")],
    )
    assert_rows_equal(
        after(job, make_reading(failure=1, vault_id=1)),
        [("global", None, 1, 1, 1, "M|A")],
    )
    assert_rows_equal(
        after(job, make_reading(failure=1, vault_id=2, model="N")),
        [("global", None, 1, 2, 2, "M|A;N|A")],
    )
    assert_rows_equal(
        job.failed_disks(),
        [("global", None, 1, 2, "M|A", 1), ("global", None, 1, 2, "N|A", 1)],
    )


def test_daily_window_is_emitted_after_close_and_never_updated(feed, folder, after):
    job = TemperatureExpiryJob(feed.stream(), folder)
    assert_rows_equal(
        after(job, make_reading(), make_reading(timestamp_at(1), vault_id=5)), []
    )
    expected = [(timestamp_at(), 1000, timestamp_at(1), timestamp_at(), 2, 30.0, 0.0)]
    assert_rows_equal(
        after(
            job,
            make_reading(ingest_ts=timestamp_at(1)),
            make_reading(timestamp_at(1.5)),
        ),
        expected,
    )
    assert_rows_equal(after(job, make_reading(ingest_ts=timestamp_at(1.75))), expected)
    assert job.dropped() == 1


def test_on_time_readings_pass_through_unchanged(feed, folder, after):
    rows = [
        make_reading(None),
        make_reading(timestamp_at(1.5)),
        make_reading(ingest_ts=timestamp_at(1.5)),
        make_reading(ingest_ts=timestamp_at(2)),
    ]
    job = LateReadingsJob(feed.stream(), folder)
    assert_rows_equal(
        after(job, *rows),
        [(4, 1000, timestamp_at(), timestamp_at(), timestamp_at(1.5), 43_200.0)],
    )
    assert records(job.on_time().orderBy("reading_id")) == with_reading_ids(rows[:3])


def test_late_reading_retracts_inactivity_period(feed, folder, after):
    job = InactivityJob(feed.stream(), folder)
    assert_rows_equal(
        after(job, make_reading(), make_reading(timestamp_at(3), serial_number="B")),
        [("A", timestamp_at(), None, 259_200.0, 1000)],
    )
    assert_rows_equal(
        after(job, make_reading(timestamp_at(4))),
        [("A", timestamp_at(), timestamp_at(4), 345_600.0, 1000)],
    )
    assert_rows_equal(after(job, make_reading(timestamp_at(2))), [])


def test_late_readings_split_and_merge_overheat_episodes(feed, folder, after):
    job = OverheatJob(feed.stream(), folder)
    assert_rows_equal(
        after(job, make_reading(degrees=50), make_reading(timestamp_at(2), degrees=60)),
        [("A", timestamp_at(), timestamp_at(2), 2, 60, None)],
    )
    assert_rows_equal(
        after(job, make_reading(timestamp_at(1))),
        [
            ("A", timestamp_at(), timestamp_at(), 1, 50, timestamp_at(1)),
            ("A", timestamp_at(2), timestamp_at(2), 1, 60, None),
        ],
    )
    assert_rows_equal(
        after(job, make_reading(timestamp_at(1), degrees=70)),
        [("A", timestamp_at(), timestamp_at(2), 3, 70, None)],
    )


def test_late_failure_merges_two_bursts(feed, folder, after):
    job = FailureBurstJob(feed.stream(), folder)
    assert (
        after(
            job, make_reading(failure=1), make_reading(timestamp_at(2), failure=1)
        ).count()
        == 2
    )
    assert_rows_equal(
        after(job, make_reading(timestamp_at(1), failure=1, serial_number="B")),
        [(1000, timestamp_at(), timestamp_at(2), 3, 2, 1)],
    )


def test_consumer_seeks_to_latest_offsets_only_on_first_start(spark, tmp_path, folder):
    feed = FileFeed(spark, tmp_path / "topic", schema.TOPIC_MESSAGE_SCHEMA)

    def run_consumer(group):
        return (
            OffsetTrackingJob(
                spark, Topic(str(feed.folder), group=group, start="latest"), folder
            )
            .catch_up()
            .results()
        )

    feed.deliver([message(3), message(5)])
    assert_rows_equal(run_consumer("first"), [(0, 5, 2, 0, 5)])
    feed.deliver([message(9)])
    assert_rows_equal(run_consumer("first"), [(0, 5, 2, 1, 9)])
    assert_rows_equal(run_consumer("second"), [(0, 9, 3, 0, 9)])


def test_query_reads_decoded_topic_from_named_view(spark, tmp_path, folder):
    feed = FileFeed(spark, tmp_path / "topic", schema.TOPIC_MESSAGE_SCHEMA)
    feed.deliver([message(1), message(2, payload=None)])
    DecodeJob(spark, Topic(str(feed.folder)), folder, view="named_readings")
    job = window_job(
        TemperatureQuery(["global"]), spark.table("named_readings"), folder
    ).catch_up()
    assert_rows_equal(job.results().select("vault_id", "n_events"), [(1000, 1)])


def test_json_messages_round_trip(spark, tables):
    messages_by_id = index_by_key(readings_json_messages(spark, tables), "reading_id")
    readings = read_table_records(tables, "disk_readings")
    assert len(messages_by_id) == len(readings)
    for original in readings:
        row = messages_by_id[original["reading_id"]]
        expected = {name: original[name] for name in READING_COLUMNS} | {
            "date": original["date"]
            and original["date"].isoformat(timespec="milliseconds"),
            HOURS: original[HOURS] if is_finite(original[HOURS]) else None,
        }
        parsed = json.loads(row["message"], parse_float=np.float32)
        assert list(parsed.items()) == list(expected.items())
        assert len(row["message"].splitlines()) == 1
        assert (row["date_text"], row["n_null_fields"]) == (
            expected["date"],
            list(expected.values()).count(None),
        )


def test_job_rejects_existing_output_without_checkpoint(spark, feed, folder):
    job = FailureBurstJob(feed.stream(), folder)
    BatchTable(spark, f"{folder}/failure_bursts/ended", "vault_id int").append(
        job.results(), 0
    )
    with pytest.raises(ValueError, match="has output but no checkpoint"):
        job.catch_up()


def test_progress_metrics_persist_across_runs(spark, feed, folder, after):
    for rows in ([make_reading()], [make_reading(), make_reading()]):
        after(window_job(TemperatureQuery(["1d"]), feed.stream(), folder), *rows)
    progress_df = throughput(spark, folder).select("scope", "batch", "n_tuples")
    assert_rows_equal(progress_df, [("batch", 0, 1), ("batch", 1, 2), ("run", None, 3)])


def test_latency_report_covers_every_window_result(spark, sample_tables):
    start_time = time.time()
    latency_rows = records(stream_latency_report(spark, sample_tables))
    assert all(
        0 < row["latency_s"] <= row["oldest_wait_s"] < time.time() - start_time
        for row in latency_rows
    )
    for query in QUERIES:
        results = records(
            query.answer(read_table(spark, sample_tables, "disk_readings"))
        )
        reported_keys = {
            tuple(map(row.get, query.keys))
            for row in latency_rows
            if row["question"] == query.name
        }
        assert reported_keys >= {tuple(map(row.get, query.keys)) for row in results}


def test_throughput_report_counts_all_input_rows_for_each_query(
    spark, sample_tables, folder, settings
):
    read_table(spark, sample_tables, "disk_readings").repartition(2).write.parquet(
        table_path(folder, "disk_readings")
    )
    settings({BATCH_BYTES: "1"})
    rows_by_job = group_rows(
        records(stream_throughput_report(spark, folder)), lambda row: row["job"]
    )
    assert len(rows_by_job) == len(QUERIES)
    for rows in rows_by_job.values():
        rows_by_scope = group_rows(rows, lambda row: row["scope"])
        assert len(rows_by_scope["batch"]) > len(rows_by_scope["run"]) == 1
        totals = {
            sum(row["n_tuples"] for row in scope_rows)
            for scope_rows in rows_by_scope.values()
        }
        assert totals == {len(read_table_records(sample_tables, "disk_readings"))}
        assert all(
            row["tuples_per_s"] == pytest.approx(row["n_tuples"] / row["seconds"])
            for row in rows
        )
        assert all(row["latency_s"] > 0 for row in rows)
