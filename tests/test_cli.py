"""End-to-end tests for the CLI commands. The exports, including their malformed lines, are synthetic."""

import csv
import io
import json
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.rows import (
    assert_rows_equal,
    timestamp_at,
    run_reference_sql,
    with_reading_ids,
    make_reading,
)
from tests.support.streams import FileFeed
from vaultpulse.catalog import all_queries
from vaultpulse.cli import main
from vaultpulse.schema import (
    ERROR_COUNTERS,
    HOURS,
    RAW_COLUMNS,
    TEMPERATURE,
    TOPIC_MESSAGE_SCHEMA,
)
from vaultpulse.sources.batch_table import open_table
from vaultpulse.sources.tables import table_path
from vaultpulse.sources.topics import Topic


def make_export_line(day, vault_id, failure=0):
    fields = {
        "date": f"2024-03-0{day}T00:00:00.000000",
        "serial_number": f"D{vault_id}",
        "model": "M",
        "failure": failure,
    }
    fields |= {
        "vault_id": vault_id,
        HOURS: 100,
        TEMPERATURE: 30,
        **dict.fromkeys(ERROR_COUNTERS, 8),
    }
    return ",".join(str(fields.get(name, "")) for name in RAW_COLUMNS)


@pytest.fixture
def exports(spark, tmp_path):
    header = ",".join(RAW_COLUMNS)
    lines = [
        header,
        make_export_line(1, 1000),
        make_export_line(1, 1100, failure=1),
        header,
        "cut,off",
        make_export_line(2, 1000),
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines))
    return str(path)


def read_csv_rows(folder):
    return [
        row
        for file in Path(folder).rglob("*.csv")
        for row in csv.DictReader(io.StringIO(file.read_text()))
    ]


def test_exports_to_history_end_to_end(spark, exports, folder, capsys):
    main(["load-exports", exports, f"{folder}/raw"])
    assert "field_count" in capsys.readouterr().out
    main(["profile-raw", f"{folder}/raw"])
    assert "inferred_type" in capsys.readouterr().out
    main(["convert-raw", f"{folder}/raw", f"{folder}/smart_archive.parquet"])
    main(
        [
            "merge-archive",
            f"{folder}/smart_archive.parquet",
            exports,
            f"{folder}/smart_archive.parquet",
            "--csv",
        ]
    )
    history_df = open_table(spark, f"{folder}/smart_archive.parquet")
    assert history_df.columns == [*RAW_COLUMNS, "action"]
    assert_rows_equal(
        history_df.groupBy("action", TEMPERATURE, ERROR_COUNTERS[0]).count(),
        [("updated", 30, 8, 3)],
    )
    main(["preview", f"{folder}/smart_archive.parquet"])
    assert TEMPERATURE in capsys.readouterr().out
    main(["query", "disk_health_clusters", folder, "--save", f"{folder}/clusters"])
    assert {row["serial_number"] for row in read_csv_rows(f"{folder}/clusters")} == {
        "D1000",
        "D1100",
    }


def test_update_history_creates_table_and_is_idempotent(spark, exports, folder, capsys):
    for _ in range(2):
        main(["update-history", exports, folder])
        assert re.search(r"\|field_count\|1 ", capsys.readouterr().out)
        assert_rows_equal(
            open_table(spark, folder).select("vault_id"), [(1000,), (1000,), (1100,)]
        )


def test_consumer_groups_track_offsets_independently(spark, tmp_path, folder):
    feed = FileFeed(spark, tmp_path / "topic", TOPIC_MESSAGE_SCHEMA)
    for offset, group in enumerate(["first", "second/shift"]):
        feed.deliver(
            [(0, offset, timestamp_at(offset), "2024-03-01T00:00:00.0,A,M,0,1000,5,30")]
        )
        for job in ("positions", "disk_state"):
            main(
                [
                    "start",
                    job,
                    str(feed.folder),
                    folder,
                    "--topic",
                    "--group",
                    group,
                    "--once",
                ]
            )
    for group, n_readings in (("first", "1"), ("second/shift", "2")):
        job = ["disk_state", str(feed.folder), folder, "--topic", "--group", group]
        main(["results", *job, "--save", f"{folder}/saved"])
        assert [row["n_readings"] for row in read_csv_rows(f"{folder}/saved")] == [
            n_readings
        ]
    main(
        [
            "lag",
            str(feed.folder),
            folder,
            "first",
            "second/shift",
            "--save",
            f"{folder}/lag",
        ]
    )
    lag_by_group = {
        row["group_id"]: row["lag_messages"] for row in read_csv_rows(f"{folder}/lag")
    }
    assert lag_by_group == {"first": "1", "second/shift": "0"}


def test_clean_raw_and_backfill_accept_csv_input(spark, exports, folder):
    main(["clean-raw", exports, f"{folder}/clean", "--csv"])
    assert open_table(spark, f"{folder}/clean").count() == 3
    main(["backfill", exports, folder, "--csv"])
    assert [row["failed_disks"] for row in read_csv_rows(f"{folder}/query2_out")] == [
        "M|D1100"
    ] * 3


def test_check_exports_and_narrow_exports_write_csv(exports, folder):
    main(["check-exports", exports, folder])
    assert [
        row["n_repeated_headers"] for row in read_csv_rows(f"{folder}/headers")
    ] == ["1"]
    assert [row["is_sorted"] for row in read_csv_rows(f"{folder}/order")] == ["true"]
    main(["narrow-exports", exports, folder])
    assert len(read_csv_rows(f"{folder}/records")) == 5


def test_system_processes_exports_end_to_end(exports, folder):
    job_args = ["system", f"{folder}/sender/inbox", f"{folder}/run"]
    main(["send-exports", exports, f"{folder}/sender"])
    main(["start", *job_args, "--once"])
    main(["results", *job_args, "--save", f"{folder}/saved"])
    temperature_rows = read_csv_rows(f"{folder}/saved/temperature_1d_3d_global")
    assert [
        row["n_events"] for row in temperature_rows if row["window_size"] == "global"
    ] == ["2"]
    main(["deliver-csv", f"{folder}/run", f"{folder}/delivered"])
    assert [
        row["n_events"]
        for row in read_csv_rows(f"{folder}/delivered/temperature_global")
    ] == ["2"]
    main(["report", f"{folder}/run", "--save", f"{folder}/report"])
    assert sum(row["scope"] == "run" for row in read_csv_rows(f"{folder}/report")) == 4


def test_system_forwards_each_channel_to_its_topic(exports, folder, monkeypatch):
    sent_by_topic = {}
    monkeypatch.setattr(
        Topic,
        "send",
        lambda topic, messages: sent_by_topic.setdefault(
            topic.name, messages.collect()
        ),
    )
    main(["send-exports", exports, folder])
    main(
        [
            "start",
            "system",
            f"{folder}/inbox",
            folder,
            "--once",
            "--forward",
            "broker:9092",
        ]
    )
    assert {name: len(rows) for name, rows in sent_by_topic.items()} == dict(
        input=3, query1_out=4, query2_out=3, query3_out=3
    )
    assert (
        json.loads(sent_by_topic["query2_out"][0]["payload"])["failed_disks"]
        == "M|D1100"
    )


def test_job_reads_from_topic(spark, awkward_tables, folder, capsys):
    job_args = [
        "disk_state",
        table_path(awkward_tables, "topic_messages"),
        folder,
        "--topic",
    ]
    main(["start", *job_args, "--once", "--show", "vault_id + 1 AS next_vault"])
    assert "next_vault" in capsys.readouterr().out
    main(["results", *job_args, "--save", f"{folder}/saved"])
    decoded_serials = run_reference_sql("topic_decode_stream", awkward_tables)[
        "serial_number"
    ].drop_null()
    assert sum(
        int(row["n_readings"]) for row in read_csv_rows(f"{folder}/saved")
    ) == len(decoded_serials)


def test_commands_on_stored_readings(spark, feed, folder, capsys):
    late_reading = make_reading(ingest_ts=timestamp_at(2), failure=2)
    feed.deliver(
        with_reading_ids(
            [
                make_reading(vault_id=1100),
                make_reading(timestamp_at(1), vault_id=1100),
                late_reading,
            ]
        )
    )
    for command in (
        "validate-readings",
        "export-readings",
        "order-readings",
        "restate",
        "summarise-hours",
    ):
        main([command, str(feed.folder), f"{folder}/{command}"])
    assert re.search(r"\|failure +\|1 .*inserted", capsys.readouterr().out, re.DOTALL)
    assert (
        len(read_csv_rows(f"{folder}/export-readings"))
        == open_table(spark, f"{folder}/order-readings").count()
        == 3
    )
    main(["roll-up-hours", f"{folder}/summarise-hours", "--save", f"{folder}/rolled"])
    assert [
        row["n_summaries"]
        for row in read_csv_rows(f"{folder}/rolled")
        if row["window_size"] == "global"
    ] == ["2"]


def test_job_consumes_replayed_readings(spark, feed, folder):
    feed.deliver(with_reading_ids(make_reading(timestamp_at(day)) for day in range(6)))
    main(["replay", str(feed.folder), folder, "--slices", "3", "--pause", "0"])
    main(
        [
            "start",
            "temperature",
            f"{folder}/inbox",
            folder,
            "--sizes",
            "1d",
            "--lateness",
            "2d",
            "--once",
        ]
    )
    assert len(read_csv_rows(f"{folder}/query1_out")) == 6


def test_job_runs_until_stopped(spark, feed, folder):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            main,
            [
                "start",
                "temperature",
                str(feed.folder),
                folder,
                "--interval",
                "1 second",
            ],
        )
        feed.deliver(with_reading_ids([make_reading()]))
        deadline = time.time() + 120
        while not (
            future.done()
            or time.time() > deadline
            or list(Path(folder).glob("jobs/*/progress/*.txt"))
        ):
            time.sleep(0.2)
        was_running = not future.done()
        main(["stop", folder])
        future.result(timeout=60)
    assert was_running
    assert len(read_csv_rows(f"{folder}/query1_out")) == 3


def test_named_queries_are_listed_and_run(spark, sample_tables, folder, capsys):
    main(["queries"])
    assert "raw_null_counts: Count the missing values" in capsys.readouterr().out
    main(["query", "raw_null_counts", sample_tables, "--save", folder])
    assert [row["column_name"] for row in read_csv_rows(folder)] == list(RAW_COLUMNS)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("preview {exports}", "export.csv is not a Parquet file"),
        (
            "clean-raw {tables}/disk_readings.parquet {folder}",
            "date must be string but is timestamp",
        ),
        ("start dedup {folder}/nothing {folder} --once", "Path does not exist"),
        (
            "start dedup {tables} {folder} --sizes 1d",
            "--sizes and --lateness apply only to",
        ),
        ("query nothing {tables}", "there is no query 'nothing'"),
    ],
)
def test_invalid_input_exits_with_error_message(
    exports, empty_tables, folder, capsys, command, message
):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                arg.format(exports=exports, tables=empty_tables, folder=folder)
                for arg in command.split()
            ]
        )
    assert message in capsys.readouterr().err


def test_docs_list_every_query_with_its_docstring():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert dict(re.findall(r"\[`(\w+)`]\S+ \| (.*?) \|", guide)) == {
        name: query_fn.__doc__ for name, query_fn in all_queries().items()
    }
