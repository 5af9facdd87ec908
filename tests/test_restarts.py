"""Test that micro-batch boundaries, restarts and crashes do not affect streaming results."""

import random
import time
from functools import partial

import pytest

from tests.support.made_up import SyntheticFleet, write_tables
from tests.support.p_square import expected_quartiles
from tests.support.rows import (
    assert_rows_equal,
    assert_tables_equal,
    timestamp_at,
    run_reference_sql,
    make_reading,
    read_table_records,
)
from tests.support.streams import FileFeed, run_with_restarts
from vaultpulse import schema
from vaultpulse.plans.vaults.questions import (
    FailureRankingQuery,
    HoursQuartilesQuery,
    PooledHoursQuartilesQuery,
    TemperatureQuery,
)
from vaultpulse.sources.tables import read_table
from vaultpulse.sources.topics import Topic
from vaultpulse.streaming.ingestion.consumers import DecodeJob
from vaultpulse.streaming.ingestion.late import LateReadingsJob
from vaultpulse.streaming.ingestion.publishing import DedupJob, JsonJob
from vaultpulse.streaming.job import running
from vaultpulse.streaming.system import StreamingPipeline
from vaultpulse.streaming.tracking.failure_context import FailureContextJob
from vaultpulse.streaming.tracking.silence import InactivityJob
from vaultpulse.streaming.tracking.states import DiskStateJob, TemperatureStateJob
from vaultpulse.streaming.tracking.stretches import FailureBurstJob, OverheatJob
from vaultpulse.streaming.windows.active_disks import (
    ActiveDisksJob,
    active_disks_estimate_stream,
)
from vaultpulse.streaming.windows.expiry import RankingExpiryJob, TemperatureExpiryJob
from vaultpulse.streaming.windows.jobs import window_job
from vaultpulse.streaming.windows.p_square import PSquareJob


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Write edge-case fleet tables, with a trailing reading that finalizes the previous ingest timestamp."""
    tables = SyntheticFleet(seed=3).tables()
    tables["disk_readings"].append(
        make_reading(reading_id=10_000, ingest_ts=timestamp_at(30))
    )
    return write_tables(tmp_path_factory.mktemp("fleet"), tables)


@pytest.fixture
def run(feed, folder):
    return lambda job_type, rows: run_with_restarts(
        feed, rows, lambda: job_type(feed.stream(), folder)
    )


def shuffled(fleet):
    rows = read_table_records(fleet, "disk_readings")
    return random.Random(0).sample(rows, len(rows))


def by_arrival(fleet):
    return sorted(
        read_table_records(fleet, "disk_readings"),
        key=lambda row: (row["ingest_ts"], row["reading_id"]),
    )


@pytest.mark.parametrize(
    "question",
    [
        TemperatureQuery(),
        TemperatureQuery(["global"]),
        FailureRankingQuery(),
        HoursQuartilesQuery(),
        PooledHoursQuartilesQuery(),
    ],
    ids=lambda query: "_".join([query.name, *query.sizes]),
)
def test_streaming_queries_match_batch_results(spark, run, fleet, question):
    job = run(partial(window_job, question), by_arrival(fleet))
    assert_tables_equal(
        job.results(), question.answer(read_table(spark, fleet, "disk_readings"))
    )


@pytest.mark.parametrize("order", [shuffled, by_arrival])
@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (DedupJob, "readings_dedup_stream"),
        (DiskStateJob, "disk_state_upsert_stream"),
        (InactivityJob, "disk_silence_stream"),
        (OverheatJob, "overheat_episodes_stream"),
        (FailureBurstJob, "failure_bursts_stream"),
        (FailureContextJob, "failure_context_stream"),
    ],
)
def test_order_independent_jobs_match_reference_sql(run, fleet, job_type, name, order):
    assert_tables_equal(
        run(job_type, order(fleet)).results(), run_reference_sql(name, fleet)
    )


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (TemperatureExpiryJob, "temperature_at_expiry_stream"),
        (RankingExpiryJob, "failure_ranking_at_expiry_stream"),
        (LateReadingsJob, "late_readings_stream"),
    ],
)
def test_order_dependent_jobs_match_reference_sql(run, fleet, job_type, name):
    assert_tables_equal(
        run(job_type, by_arrival(fleet)).results(), run_reference_sql(name, fleet)
    )


def test_p_square_markers_persist_across_restarts(run, fleet):
    assert_rows_equal(
        run(PSquareJob, by_arrival(fleet)).results(),
        expected_quartiles(by_arrival(fleet)),
    )


def test_sketches_persist_across_restarts(spark, run, fleet):
    assert_tables_equal(
        run(ActiveDisksJob, shuffled(fleet)).results(),
        active_disks_estimate_stream(spark, fleet),
    )


def test_seeding_state_from_archive_is_idempotent(spark, run, fleet):
    def create_seeded_job(readings_df, folder):
        return TemperatureStateJob(readings_df, folder).seed(
            read_table(spark, fleet, "smart_archive")
        )

    assert_tables_equal(
        run(create_seeded_job, shuffled(fleet)).results(),
        run_reference_sql("temperature_state_merge", fleet),
    )


def test_decoding_resumes_after_restart(spark, tmp_path, folder, fleet):
    feed = FileFeed(spark, tmp_path / "topic", schema.TOPIC_MESSAGE_SCHEMA)
    messages = read_table_records(fleet, "topic_messages")
    job = run_with_restarts(
        feed, messages, lambda: DecodeJob(spark, Topic(str(feed.folder)), folder)
    )
    assert_tables_equal(job.results(), run_reference_sql("topic_decode_stream", fleet))
    assert job.results().count() + job.undecodable().count() == len(messages)


def test_pipeline_resumes_after_restart(spark, tmp_path, folder, fleet):
    feed = FileFeed(spark, tmp_path / "posts", schema.POST_SCHEMA)
    pipeline = run_with_restarts(
        feed,
        read_table_records(fleet, "listener_posts"),
        lambda: StreamingPipeline(feed.stream(), folder),
    )
    assert_tables_equal(
        pipeline.ingestion.results(), run_reference_sql("post_ingest_stream", fleet)
    )
    assert_tables_equal(
        pipeline.summary(), run_reference_sql("posts_to_results_job", fleet)
    )


@pytest.mark.parametrize(
    "job_type",
    [partial(window_job, FailureRankingQuery()), JsonJob],
    ids=["ranking", "json"],
)
def test_mid_batch_stop_does_not_change_results(spark, feed, tmp_path, fleet, job_type):
    for slice_index, delay_seconds in enumerate((0.1, 0.3, 0.6, 1.0)):
        feed.deliver(by_arrival(fleet)[slice_index::4])
        with running([job_type(feed.stream(), str(tmp_path / "stopped"))]):
            time.sleep(delay_seconds)
    interrupted_job, baseline_job = (
        job_type(feed.stream(), str(tmp_path / name))
        for name in ("stopped", "undisturbed")
    )
    assert_tables_equal(
        interrupted_job.catch_up().results(), baseline_job.catch_up().results()
    )
