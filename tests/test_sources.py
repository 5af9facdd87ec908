"""Test table, file, replay and topic sources. All malformed input here is synthetic."""

import itertools
import json
import math
from contextlib import ExitStack
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, substring_index

from tests.support.rows import (
    assert_rows_equal,
    assert_tables_equal,
    timestamp_at,
    frame,
    records,
)
from vaultpulse.session import default_settings
from vaultpulse.sources import storage
from vaultpulse.sources.avro import avro_schema
from vaultpulse.sources.batch_table import (
    RETAINED_SNAPSHOTS,
    BatchTable,
    open_table,
    publish,
)
from vaultpulse.sources.export_files import read_export_csv, read_export_lines
from vaultpulse.sources.replay import Replay
from vaultpulse.sources.tables import NotParquetError
from vaultpulse.sources.topics import Topic, kafka_records_to_messages

PAIR_SCHEMA = "key string, number int"


def test_upsert_replaces_all_rows_with_matching_keys(spark, folder):
    table = BatchTable(spark, folder, PAIR_SCHEMA, keys=["key"])
    table.upsert(
        frame(spark, PAIR_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)]), 0
    )
    table.upsert(frame(spark, PAIR_SCHEMA, [("a", 5), (None, 6)]), 1)
    assert_rows_equal(table.read(), [("a", 5), ("b", 3), (None, 6)])
    table.upsert(frame(spark, PAIR_SCHEMA, [("c", 7)]), 2, rewrite_after=2)
    assert_rows_equal(
        open_table(spark, folder), [("a", 5), ("b", 3), (None, 6), ("c", 7)]
    )
    assert_rows_equal(table.read(before=1), [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    assert_rows_equal(table.written_in(2), [("c", 7)])


def test_append_is_idempotent_and_atomic(spark, folder):
    table = BatchTable(spark, folder, PAIR_SCHEMA)
    df = frame(spark, PAIR_SCHEMA, [("a", 1)])
    assert [table.append(df, 0), table.append(df, 0)] == [True, False]
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            df.withColumn("key", raise_error("made-up failure").cast("string")), 1
        )
    assert table.read().count() == 1
    assert table.append(df, 1)
    assert table.read().count() == 2


def test_cleanup_removes_only_expired_snapshots_from_current_run(spark, folder):
    df = frame(spark, PAIR_SCHEMA, [("a", 1)])
    with mock.patch.object(storage, "_made", set()):
        publish(df, folder)
    (previous_run_snapshot,) = Path(folder).iterdir()
    table = BatchTable(spark, folder, PAIR_SCHEMA)
    for batch_id in range(1, 9):
        table.replace(df, batch_id)
    assert previous_run_snapshot.exists()
    assert len(list(Path(folder).iterdir())) == RETAINED_SNAPSHOTS + 2


def test_csv_round_trip_preserves_arbitrary_strings(spark, folder):
    characters = 'a",\n\r\\ #\x00\ufeff'
    strings = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product(characters, repeat=length)
        ),
    ]
    df = frame(
        spark,
        "first string, last string",
        [*zip(strings, reversed(strings)), ("first", "last"), (None, None)],
    )
    assert_tables_equal(publish(df, folder, csv=True), df)


def test_csv_round_trip_preserves_timestamps_and_floats(spark, folder):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        timestamp_at(microseconds=1),
        datetime.max,
        None,
    ]
    floats = [math.nan, math.inf, -math.inf, -0.0, 1e-45, 3.4e38, 0.1, None]
    df = frame(
        spark, "time timestamp, hours float", itertools.product(timestamps, floats)
    )
    assert sorted(map(repr, records(publish(df, folder, csv=True)))) == sorted(
        map(repr, records(df))
    )


@pytest.mark.parametrize("name", ["table.csv", "missing"])
def test_non_parquet_path_raises_descriptive_error(spark, tmp_path, name):
    (tmp_path / "table.csv").write_text("date,model\n2024-01-01,M\n")
    with pytest.raises(NotParquetError, match=f"{name} is not a Parquet file"):
        open_table(spark, str(tmp_path / name))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    files = {
        "long.csv": ["x" * (line_no % 40) for line_no in range(1, 3000)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    actual_df = read_export_lines(spark, str(tmp_path)).withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )
    assert_rows_equal(
        actual_df,
        [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ],
    )


def test_csv_reader_uses_header_and_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('model,s240_head_flying hours\n"6"", slim",7\n')
    assert records(read_export_csv(spark, str(tmp_path))) == [
        {"model": '6", slim', "s240_head_flying_hours": "7"}
    ]
    (tmp_path / "b.csv").write_text("s240_head_flying hours,model\n7,M\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("slices", [3, 10])
def test_replay_delivers_all_rows_in_order_without_splitting_ties(
    spark, folder, slices
):
    positions = [None, *range(60), *[30] * 20]
    replay = Replay.in_equal_slices(
        frame(spark, "position bigint", zip(positions)), col("position"), folder, slices
    )
    row_counts = []
    for _ in replay.deliveries():
        max_position = replay.delivered().agg(F.max("position")).first()[0]
        assert_rows_equal(
            replay.delivered(),
            [(position,) for position in positions if (position or 0) <= max_position],
        )
        row_counts.append(replay.delivered().count())
    assert len(row_counts) >= 3
    assert row_counts[-1] == len(positions)


def test_default_settings_respect_user_config_and_persist_until_last_context_exits(
    spark,
):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_key = "spark.sql.shuffle.partitions"
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(
                default_settings(spark, {unset_key: "5", user_key: "5"})
            )
        first.close()
        assert (spark.conf.get(unset_key), spark.conf.get(user_key)) == ("5", "8")
    assert spark.conf.get(unset_key, None) is None


def test_work_folder_is_created_under_checkpoint_dir(spark):
    assert storage.create_work_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folders_are_deleted_on_context_exit(spark):
    persistent_dir = storage.create_work_folder(spark, "lasting")
    with storage.scratch(spark):
        scratch_dir = storage.create_work_folder(spark, "passing")
        assert Path(scratch_dir).exists()
    assert (Path(persistent_dir).exists(), Path(scratch_dir).exists()) == (True, False)


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        storage.create_work_folder(mock_spark, "trial")


def test_topic_settings_map_to_kafka_source_options():
    options = Topic(
        "readings", "broker:9092", "night", "latest", {"kafka.security.protocol": "SSL"}
    ).consumer_options()
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "readings",
        "kafka.group.id": "night",
        "startingOffsets": "latest",
    }
    topic_with_start_time = Topic(
        "readings", "broker:9092", start=datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC)
    )
    assert topic_with_start_time.consumer_options()["startingTimestamp"] == "1001"
    with pytest.raises(ValueError, match="a time with a zone"):
        Topic("readings", start=timestamp_at())


def test_converts_kafka_records_to_messages(spark):
    kafka_schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = frame(spark, kafka_schema, [(1, 2, timestamp_at(), "é".encode())])
    assert_rows_equal(
        kafka_records_to_messages(kafka_df),
        [(1, 2, timestamp_at(), "é", timestamp_at())],
    )


def test_only_temperature_is_nullable_in_typed_avro_schema():
    field_types = {
        field["name"]: field["type"]
        for field in json.loads(avro_schema("typed_reading"))["fields"]
    }
    assert [
        name for name, avro_type in field_types.items() if isinstance(avro_type, list)
    ] == ["s194_temperature_celsius"]
    assert field_types["date"] == "string"


def test_publish_supports_arbitrary_column_names(spark, folder):
    df = spark.range(2).selectExpr(
        "id AS version", "id + 1 AS `a.b`", "'x' AS `two ``words```"
    )
    for actual_df in (publish(df, folder), open_table(spark, folder)):
        assert actual_df.columns == df.columns
        assert sorted(map(tuple, actual_df.collect())) == [(0, 1, "x"), (1, 2, "x")]
