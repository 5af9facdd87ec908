"""Tests for exporting results as plain CSV and how reruns handle existing output."""

import csv
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from tests.support.rows import (
    assert_rows_equal,
    assert_tables_equal,
    timestamp_at,
    frame,
    with_reading_ids,
    make_reading,
)
from vaultpulse.plans.vaults.questions import QUERIES, FailureRankingQuery
from vaultpulse.sources import storage
from vaultpulse.sources.batch_table import publish
from vaultpulse.sources.csv_files import replace_csv
from vaultpulse.sources.tables import read_table
from vaultpulse.streaming.windows.delivery import export_results, results_csv_delivery
from vaultpulse.streaming.windows.jobs import window_job


def read_in_file_order(folder):
    rows = []
    for path in Path(folder).rglob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_all_nine_results_are_exported_without_duplicates(spark, request, kind):
    tables = request.getfixturevalue(f"{kind}_tables")
    exported_df = results_csv_delivery(spark, tables)
    assert exported_df.columns[:5] == [
        "question",
        "window_size",
        "window_start",
        "vault_id",
        "first_ts",
    ]
    for query in QUERIES:
        expected_df = query.answer(read_table(spark, tables, "disk_readings"))
        assert_tables_equal(
            exported_df.filter(exported_df.question == query.name).select(
                *expected_df.columns
            ),
            expected_df,
        )


def test_export_overwrites_previous_output_and_preserves_unrelated_files(
    spark, feed, folder
):
    job = window_job(FailureRankingQuery(["global"], length=1), feed.stream(), folder)
    model = ' 6", \n é'
    output_dir = Path(folder, "out", "failure_ranking_global")
    output_dir.mkdir(parents=True)
    (output_dir / "notes.txt").write_text("mine")
    for rows in (
        [make_reading(failure=1, vault_id=1)],
        [make_reading(timestamp_at(1), failure=1, vault_id=2, model=model)] * 2,
    ):
        feed.deliver(with_reading_ids(rows))
        job.catch_up()
        export_results(spark, folder, str(output_dir.parent))
    assert read_in_file_order(output_dir) == [
        {"rank": "1", "vault_id": "2", "failures": "2", "failed_disks": f"{model}|A"}
    ]
    assert (output_dir / "notes.txt").read_text() == "mine"


def test_interrupted_export_can_be_retried(spark, folder):
    df = spark.range(6, numPartitions=3)
    original_move = storage.move
    replace_csv(spark.range(100), folder)

    def move_and_crash(*args):
        original_move(*args)
        raise RuntimeError("made-up crash")

    with mock.patch.object(storage, "move", move_and_crash), pytest.raises(
        RuntimeError
    ):
        replace_csv(df, folder)
    assert_tables_equal(replace_csv(df, folder), df)
    assert len(read_in_file_order(folder)) == 6


@pytest.mark.parametrize(
    "write", [replace_csv, partial(publish, csv=True)], ids=["plain", "table"]
)
def test_output_from_another_run_is_moved_to_superseded_folder(spark, folder, write):
    with mock.patch.object(storage, "_made", set()):
        write(frame(spark, "word string", [("old",)]), folder)
    write(frame(spark, "word string", [("new",)]), folder)
    assert_rows_equal(spark.read.csv(folder, header=True).select("word"), [("new",)])
    assert read_in_file_order(f"{folder}/{storage.SUPERSEDED}") == [{"word": "old"}]
