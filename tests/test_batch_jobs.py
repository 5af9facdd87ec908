"""Tests for batch job side outputs and rerun behaviour. Malformed input is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support.rows import (
    assert_rows_equal,
    assert_tables_equal,
    timestamp_at,
    frame,
    with_reading_ids,
    make_reading,
    make_readings_df,
    records,
)
from vaultpulse import schema
from vaultpulse.functions.utc import HOUR
from vaultpulse.operators.screening import accepted, quarantined
from vaultpulse.plans.archive.attributes import compute_failure_correlation
from vaultpulse.plans.archive.history import merge_exports_into_history
from vaultpulse.plans.archive.upkeep import merge_export
from vaultpulse.plans.exports.loading import load_exports, narrow_exports
from vaultpulse.plans.exports.sending import send_exports
from vaultpulse.plans.raw.cleaning import clean_raw, convert_raw, raw_clean
from vaultpulse.plans.raw.profiling import raw_null_counts
from vaultpulse.plans.readings.exchange import validate_readings
from vaultpulse.plans.readings.ordering import write_partitioned_by_day
from vaultpulse.plans.vaults.backfill import backfill_query
from vaultpulse.plans.vaults.hours import summarise_hours
from vaultpulse.plans.vaults.questions import FailureRankingQuery, TemperatureQuery
from vaultpulse.plans.vaults.restatement import open_daily_table, restate_days
from vaultpulse.schema import HOURS, REQUIRED_COLUMNS
from vaultpulse.sources.batch_table import open_table
from vaultpulse.sources.tables import read_table, table_path
from vaultpulse.streaming.windows.expiry import TemperatureExpiryJob
from vaultpulse.streaming.windows.questions import temperature_global_stream

HEADER = ",".join(REQUIRED_COLUMNS)
TIMESTAMP_TEXT = "2024-03-01T00:00:00.0"


def export_lines(spark, **files):
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return frame(spark, schema.EXPORT_LINE_SCHEMA, rows)


def make_raw_df(spark, *lines):
    return frame(
        spark,
        schema.RAW_READING_SCHEMA,
        [dict(zip(REQUIRED_COLUMNS, line.split(","))) for line in lines],
    )


def test_windows_are_half_open_and_vault_ranges_are_inclusive(spark):
    rows = [
        *(make_reading(vault_id=vault_id) for vault_id in (999, 1021, None)),
        make_reading(timestamp_at(1, microseconds=-1), degrees=20),
        make_reading(timestamp_at(hours=3), degrees=40),
        make_reading(timestamp_at(hours=4), degrees=None),
        make_reading(timestamp_at(1)),
        make_reading(vault_id=1020, degrees=None),
        make_reading(None),
    ]
    expected = [
        ("1d", timestamp_at(), 1000, timestamp_at(hours=3), 3, 30.0, 200**0.5),
        ("1d", timestamp_at(1), 1000, timestamp_at(1), 1, 30.0, None),
        ("1d", timestamp_at(), 1020, timestamp_at(), 1, None, None),
    ]
    assert_rows_equal(
        TemperatureQuery(["1d"]).answer(make_readings_df(spark, rows)), expected
    )


def test_query_accepts_custom_vault_range_origin_and_population_stddev(spark):
    query = TemperatureQuery(
        ["1d"], origin=6 * HOUR, vaults=(7, 7), population_deviation=True
    )
    rows = [
        make_reading(timestamp_at(hours=hour), vault_id=7, degrees=hour)
        for hour in (20, 28)
    ]
    assert_rows_equal(
        query.answer(make_readings_df(spark, rows)),
        [("1d", timestamp_at(hours=6), 7, timestamp_at(hours=20), 2, 24.0, 4.0)],
    )


def test_ranking_breaks_ties_by_lowest_vault_id_and_deduplicates_disks(spark):
    rows = [make_reading(vault_id=vault_id, failure=1) for vault_id in (*range(12), 11)]
    rows += [
        make_reading(vault_id=11, failure=1, model=None),
        make_reading(vault_id=10, failure=2),
    ]
    expected = [
        (1, 11, 3, "M|A;|A"),
        *((vault_id + 2, vault_id, 1, "M|A") for vault_id in range(9)),
    ]
    ranking_df = FailureRankingQuery(["1d"]).answer(make_readings_df(spark, rows))
    assert_rows_equal(ranking_df.drop("window_size", "window_start"), expected)


def test_load_exports_quarantines_malformed_lines_and_is_idempotent(spark, folder):
    lines_df = export_lines(
        spark,
        sound=[HEADER, "a,b,c,d,e,f", "a,b", 'a,"b,c,d,e,f'],
        broken=['"date', "a"],
    )
    load_exports(lines_df, folder)
    loaded_df = load_exports(lines_df, folder)
    assert_rows_equal(
        accepted(loaded_df).select("line_no", "date", HOURS), [(2, "a", "f")]
    )
    expected = [
        (3, "field_count", "a,b"),
        (4, "broken_quoting", 'a,"b,c,d,e,f'),
        (2, "broken_header", "a"),
    ]
    assert_rows_equal(
        quarantined(loaded_df).select("line_no", "reason", "original"), expected
    )


def test_narrow_exports_reports_files_with_missing_columns(spark, folder):
    result = narrow_exports(
        export_lines(spark, sound=[HEADER, "a"], lacking=[HEADER[5:], "a"]), folder
    )
    assert_rows_equal(result.records, [("sound", 2, "a", None, None, None, None, None)])
    assert_rows_equal(result.unusable_files, [("lacking", "date")])


def test_posts_are_published_in_line_order(spark, awkward_tables, folder, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    sent_df = send_exports(
        read_table(spark, awkward_tables, "export_lines"), folder, slices=3
    )
    files = sorted(Path(folder).glob("inbox/*/*.parquet"))
    posts = [post for file in files for post in pq.read_table(file).to_pylist()]
    assert (len({file.parent for file in files}), len(posts)) == (3, sent_df.count())
    assert posts == sorted(
        posts, key=lambda post: (post["file_name"], post["tuple_no"])
    )
    assert posts == sorted(posts, key=lambda post: post["post_id"])


def test_clean_raw_drops_incomplete_rows_and_quarantines_invalid_rows(spark, folder):
    dropped_lines = HEADER, f"{TIMESTAMP_TEXT},A, ,0,1,5"
    invalid_lines = "soon,B,M,0,1,5", f"{TIMESTAMP_TEXT},C,M,0,1.0,5"
    cleaned_df = clean_raw(
        make_raw_df(
            spark, f"{TIMESTAMP_TEXT}, A-1 ,M,2,+01,0.5", *dropped_lines, *invalid_lines
        ),
        folder,
    )
    assert_rows_equal(
        accepted(cleaned_df), [(timestamp_at().date(), "A-1", "M", True, 1, 0.5)]
    )
    quarantine_df = quarantined(cleaned_df).selectExpr(
        "reason", "json_tuple(original, 'date', 'vault_id')"
    )
    assert_rows_equal(
        quarantine_df,
        [("bad_date", "soon", "1"), ("bad_vault_id", TIMESTAMP_TEXT, "1.0")],
    )


def test_backfill_overwrites_previous_output(spark, folder):
    backfill_query(
        TemperatureQuery(), make_raw_df(spark, f"{TIMESTAMP_TEXT},A,M,0,1000,5"), folder
    )
    latest_df = backfill_query(
        TemperatureQuery(), make_raw_df(spark, f"{TIMESTAMP_TEXT},A,M,0,1001,5"), folder
    )
    assert_rows_equal(
        latest_df.select("window_size", "vault_id"),
        [("1d", 1001), ("3d", 1001), ("global", 1001)],
    )
    assert_rows_equal(
        spark.read.csv(f"{folder}/query1_out/backfill", header=True).select("vault_id"),
        [("1001",)] * 3,
    )


def test_repeated_merge_changes_only_action_column(spark, awkward_tables, folder):
    raw_df = read_table(spark, awkward_tables, "smart_raw")
    first_merge_df = merge_export(
        read_table(spark, awkward_tables, "smart_archive"), raw_df, folder
    )
    expected = first_merge_df.replace("inserted", "updated", "action").toArrow()
    assert expected.schema.names == [*schema.RAW_COLUMNS, "action"]
    assert_tables_equal(
        merge_export(open_table(spark, folder), raw_df, folder), expected
    )


def test_queries_read_only_accepted_rows_of_current_version(spark, folder):
    lines_df = export_lines(
        spark,
        a=[
            HEADER,
            *(f"{TIMESTAMP_TEXT},{serial},M,0,1,5" for serial in "ABC"),
            "cut,off",
        ],
    )
    for _ in range(2):
        load_exports(lines_df, table_path(folder, "smart_raw"))
        convert_raw(
            read_table(spark, folder, "smart_raw"), table_path(folder, "smart_archive")
        )
    assert (
        raw_clean(spark, folder).count()
        == read_table(spark, folder, "smart_archive").count()
        == 3
    )
    assert raw_null_counts(spark, folder).first().n_rows == 3


def test_streams_read_only_accepted_rows_of_current_version(spark, folder):
    for _ in range(2):
        validate_readings(
            make_readings_df(spark, [make_reading(), make_reading(failure=2)]),
            table_path(folder, "disk_readings"),
        )
    assert_rows_equal(
        temperature_global_stream(spark, folder).select("n_events"), [(1,)]
    )


def test_history_merge_does_not_duplicate_history_or_quarantine_rows(spark, folder):
    first_export_df = export_lines(
        spark,
        a=[
            HEADER,
            f"{TIMESTAMP_TEXT},A,M,0,1,5",
            "cut",
            f"{TIMESTAMP_TEXT},B,M,0,x,5",
            HEADER,
            f"{TIMESTAMP_TEXT},,M,0,1,5",
        ],
    )
    history_df = frame(spark, schema.ARCHIVED_READING_SCHEMA, [])
    for lines_df in (
        first_export_df,
        export_lines(
            spark, b=[HEADER, f"{TIMESTAMP_TEXT},C,M,0,1,6", "soon,C,M,0,1,5"]
        ),
        first_export_df,
    ):
        history_df, quarantine_df = merge_exports_into_history(
            lines_df, history_df, folder
        )
    assert_rows_equal(
        spark.read.parquet(folder).select("serial_number", HOURS),
        [("A", 5.0), ("C", 6.0)],
    )
    assert_rows_equal(
        quarantine_df.drop("original"),
        [("a", 3, "field_count"), ("a", 4, "bad_vault_id"), ("b", 3, "bad_date")],
    )


def test_valid_readings_pass_unchanged(spark, folder):
    readings_df = make_readings_df(
        spark, [make_reading(degrees=None, model=" "), make_reading(None, failure=2)]
    )
    assert_rows_equal(
        validate_readings(readings_df, folder), [(2, timestamp_at(), "date,failure", 2)]
    )
    assert_tables_equal(
        accepted(open_table(spark, folder)), readings_df.filter("reading_id = 1")
    )


def test_schema_mismatch_raises_schema_error(spark, folder):
    readings_df = (
        make_readings_df(spark, []).withColumn("vault_id", lit("1")).drop("model")
    )
    with pytest.raises(
        schema.SchemaError,
        match="model must be string but is missing; vault_id must be int",
    ):
        validate_readings(readings_df, folder)


def test_day_partitions_are_written_in_replay_order(
    spark, awkward_tables, folder, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = write_partitioned_by_day(
        read_table(spark, awkward_tables, "disk_readings"), folder
    )
    files = sorted(Path(folder).glob("*/event_day=*/*.parquet"))
    stored_ids = [
        reading_id
        for file in files
        for reading_id in pq.read_table(file)["reading_id"].to_pylist()
    ]
    assert stored_ids == [
        row["reading_id"] for row in records(numbered_df.orderBy("replay_no"))
    ]


def test_restatement_is_idempotent_and_streaming_job_continues(spark, feed, folder):
    feed.deliver(
        with_reading_ids(
            [
                make_reading(),
                make_reading(vault_id=1001),
                make_reading(timestamp_at(1)),
                make_reading(ingest_ts=timestamp_at(1.5), degrees=32),
            ]
        )
    )
    job = TemperatureExpiryJob(feed.stream(), folder).catch_up()
    readings_df = spark.read.parquet(str(feed.folder))
    table = open_daily_table(spark, f"{folder}/query1_out/at_expiry")
    expected = [
        (timestamp_at(), 1000, timestamp_at(1), timestamp_at(), 2, 31.0, 2**0.5),
        (timestamp_at(), 1001, timestamp_at(1), timestamp_at(), 1, 30.0, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            restate_days(readings_df, table),
            [(timestamp_at(), 1000, "updated", 1, 30.0, 2, 31.0, 2**0.5)],
        )
        assert_rows_equal(job.results(), expected)
        assert (
            spark.read.csv(f"{table.folder}/version=amended-*", header=True).count()
            == 1
        )
    feed.deliver(
        with_reading_ids(
            [make_reading(timestamp_at(2)), make_reading(timestamp_at(2.5))]
        )
    )
    assert_rows_equal(
        job.catch_up().results(),
        [
            *expected,
            (timestamp_at(1), 1000, timestamp_at(2), timestamp_at(1), 1, 30.0, None),
        ],
    )


def test_summary_sketch_size_is_bounded(spark):
    large_df = make_readings_df(spark, [make_reading(vault_id=1100)]).withColumn(
        HOURS, expr("explode(sequence(1, 1000000))")
    )
    (summary,) = summarise_hours(
        large_df.withColumn(HOURS, col(HOURS).cast("float"))
    ).collect()
    assert len(summary["sketch"]) < 20_000


def test_correlation_is_invariant_to_constant_offset(spark, sample_tables):
    archive_df = read_table(spark, sample_tables, "smart_archive")
    column_name = "s5_reallocated_sector_count"
    shifted_df = archive_df.withColumn(column_name, col(column_name) + 10**15)
    assert_tables_equal(
        *(
            compute_failure_correlation(df).select("attribute", "correlation")
            for df in (shifted_df, archive_df)
        )
    )
