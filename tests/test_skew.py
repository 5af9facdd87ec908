"""Test that code paths for large or skewed data give the same results. Thresholds are lowered to trigger them."""

import pytest

from tests.support.made_up import write_tables
from tests.support.p_square import expected_quartiles
from tests.support.rows import (
    assert_rows_equal,
    assert_tables_equal,
    timestamp_at,
    run_reference_sql,
    index_by_key,
    with_reading_ids,
    make_reading,
    make_readings_df,
    read_table_records,
)
from vaultpulse.catalog import all_queries
from vaultpulse.operators import periods, sequences
from vaultpulse.session import BATCH_BYTES, BROADCAST_BYTES
from vaultpulse.sources.storage import size_in_bytes
from vaultpulse.sources.tables import read_table, table_path


def assert_matches_reference_sql(spark, query_name, tables):
    assert_tables_equal(
        all_queries()[query_name](spark, tables), run_reference_sql(query_name, tables)
    )


@pytest.mark.parametrize(
    "name", ["disk_vault_history", "disk_hours_anomalies", "overheat_episodes_stream"]
)
def test_splitting_skewed_keys_preserves_results(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(sequences, "HEAVY_ROWS", 12)
    assert_matches_reference_sql(spark, name, awkward_tables)


@pytest.mark.parametrize(
    "name",
    [
        "export_bulk_load",
        "raw_key_conflicts",
        "readings_replay_order",
        "late_readings_stream",
    ],
)
def test_lookups_too_large_to_broadcast(spark, awkward_tables, settings, name):
    settings({BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_reference_sql(spark, name, awkward_tables)


@pytest.fixture
def backlog(spark, awkward_tables, settings):
    """Return the edge-case tables with the batch size lowered so that readings span several micro-batches."""
    settings(
        {
            BATCH_BYTES: str(
                size_in_bytes(spark, table_path(awkward_tables, "disk_readings")) // 2
            )
        }
    )
    return awkward_tables


@pytest.mark.parametrize(
    "name",
    [
        "temperature_at_expiry_stream",
        "failure_ranking_at_expiry_stream",
        "late_readings_stream",
    ],
)
def test_daily_window_expiry_is_unaffected_by_backlog(spark, backlog, name):
    assert_matches_reference_sql(spark, name, backlog)


def test_p_square_processes_backlog_in_order(spark, backlog):
    actual_df = all_queries()["hours_p_square_stream"](spark, backlog)
    assert_rows_equal(
        actual_df, expected_quartiles(read_table_records(backlog, "disk_readings"))
    )


@pytest.mark.parametrize(
    ("most", "expected"), [(16, [-900, 0, 1, 4]), (2, [-900, 0, 1, 2, 3, 4])]
)
def test_outlier_date_does_not_expand_day_ranges_to_full_history(
    spark, monkeypatch, most, expected
):
    monkeypatch.setattr(periods, "MAX_PERIODS", most)
    batch_df = make_readings_df(
        spark,
        [
            make_reading(None),
            *(make_reading(timestamp_at(day + 0.5)) for day in (-900, 0, 1, 4)),
        ],
    )
    history_df = make_readings_df(
        spark, [make_reading(timestamp_at(day)) for day in range(-1000, 10)]
    )
    in_range_df = history_df.select("date", periods.day_number()).filter(
        periods.DayRanges.of(batch_df).hold_day()
    )
    assert_rows_equal(
        in_range_df.select("date"), [(timestamp_at(day),) for day in expected]
    )


def test_sigma_clipping_is_exact_at_threshold_and_integer_limits(spark, tmp_path):
    temperatures_by_vault = {
        1: [30] * 20 + [10**power for power in range(3, 8)],
        2: [29, 31] + [30] * 17,
        3: [2**31 - 1, -(2**31)],
        4: [30],
    }
    rows = [
        make_reading(timestamp_at(), vault_id=vault, degrees=degrees)
        for vault, values in temperatures_by_vault.items()
        for degrees in values
    ]
    tables = write_tables(tmp_path, {"disk_readings": with_reading_ids(rows)})
    actual_df = all_queries()["temperature_clipped_baseline"](spark, tables)
    assert_tables_equal(
        actual_df, run_reference_sql("temperature_clipped_baseline", tables)
    )
    # In vault 2, the minimum and maximum are exactly three standard deviations from the mean.
    assert {
        vault: row["n_kept"]
        for vault, row in index_by_key(actual_df, "vault_id").items()
    } == {1: 20, 2: 19, 3: 2, 4: 1}
