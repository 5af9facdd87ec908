"""Check that estimates stay within their error bounds, using exact values computed by brute force."""

import math
import random

import pytest

from tests.support.made_up import write_tables
from tests.support.p_square import expected_quartiles
from tests.support.rows import (
    assert_approx_quantile,
    assert_rows_equal,
    timestamp_at,
    run_reference_sql,
    group_rows,
    is_finite,
    index_by_key,
    with_reading_ids,
    make_reading,
    records,
    read_table_records,
    filter_quartile_readings,
    window_start,
)
from vaultpulse.catalog import all_queries
from vaultpulse.schema import HOURS, SMART_ATTRIBUTES

QUERIES = all_queries()
QUARTILES = {"p25_s9": 0.25, "p50_s9": 0.5, "p75_s9": 0.75}


@pytest.fixture(scope="module")
def crowded_tables(spark, tmp_path_factory):
    """Write tables with long-tailed values and groups far larger than any sketch."""
    rng = random.Random(0)
    rows = [
        make_reading(
            timestamp_at(minutes=disk_id % 1500),
            hours=rng.lognormvariate(8, 2),
            vault_id=1100,
            serial_number=f"D{disk_id}",
        )
        for disk_id in rng.choices(range(40_000), k=60_000)
    ]
    archive_rows = [
        row | {"date": row["date"].date(), "s1_read_error_rate": index}
        for index, row in enumerate(rows)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        {"disk_readings": with_reading_ids(rows), "smart_archive": archive_rows},
    )


@pytest.fixture(params=["sample", "extreme", "crowded", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def assert_five_number_summary(
    actual: dict, groups: dict, count: str = "n_events", tolerance: float = 0.01
):
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        hours = [reading[HOURS] for reading in groups[key]]
        assert (row[count], row["min_s9"], row["max_s9"]) == (
            len(hours),
            min(hours),
            max(hours),
        )
        assert row["p25_s9"] <= row["p50_s9"] <= row["p75_s9"]
        for column_name, quantile in QUARTILES.items():
            assert_approx_quantile(row[column_name], hours, quantile, tolerance)


def group_by_windows(
    rows: list[dict], sizes: tuple[str, ...], *key_columns: str
) -> dict:
    exploded_rows = (row | {"size": size} for row in rows for size in sizes)
    return group_rows(
        exploded_rows,
        lambda row: (
            row["size"],
            window_start(row["date"], row["size"]),
            *map(row.get, key_columns),
        ),
    )


def group_by_window_and_vault(rows: list[dict], size: str = "1d") -> dict:
    return group_rows(
        rows, lambda row: (window_start(row["date"], size), row["vault_id"])
    )


@pytest.mark.parametrize("size", ["30m", "1h", "1d"])
def test_streaming_quartiles(spark, tables, size):
    actual = index_by_key(
        QUERIES[f"hours_quartiles_{size}_stream"](spark, tables),
        "window_start",
        "vault_id",
    )
    assert_five_number_summary(
        actual,
        group_by_window_and_vault(
            filter_quartile_readings(read_table_records(tables, "disk_readings")), size
        ),
    )


def test_pooled_quartiles(spark, tables):
    actual = index_by_key(
        QUERIES["hours_quartiles_pooled_stream"](spark, tables),
        "window_size",
        "window_start",
    )
    groups = group_by_windows(
        filter_quartile_readings(read_table_records(tables, "disk_readings")),
        ("30m", "1h", "1d"),
    )
    assert_five_number_summary(actual, groups)
    assert all(
        row["n_vaults"] == len({reading["vault_id"] for reading in groups[key]})
        for key, row in actual.items()
    )


def test_backfilled_quartiles(spark, tables):
    actual = index_by_key(
        QUERIES["backfill_hours_quartiles"](spark, tables),
        "window_size",
        "window_start",
        "vault_id",
    )
    valid_rows = filter_quartile_readings(
        records(run_reference_sql("valid_raw", tables))
    )
    assert_five_number_summary(
        actual, group_by_windows(valid_rows, ("30m", "1h", "1d"), "vault_id")
    )


def test_quartiles_from_stored_summaries(spark, tables):
    actual = index_by_key(
        QUERIES["hours_summary_rollup"](spark, tables),
        "window_size",
        "window_start",
        "vault_id",
    )
    groups = group_by_windows(
        filter_quartile_readings(read_table_records(tables, "disk_readings")),
        ("1h", "1d", "global"),
        "vault_id",
    )
    assert_five_number_summary(actual, groups)
    for key, row in actual.items():
        assert row["n_summaries"] == len(
            {window_start(reading["date"], "30m") for reading in groups[key]}
        )


def test_quartiles_count_each_disk_once(spark, tables):
    rows_with_serial = [
        row
        for row in filter_quartile_readings(read_table_records(tables, "disk_readings"))
        if row["serial_number"] is not None
    ]
    rows_by_disk_day = group_rows(
        rows_with_serial,
        lambda row: (row["date"].date(), row["vault_id"], row["serial_number"]),
    )
    latest_rows = [
        max(rows, key=lambda row: (row["date"], row[HOURS]))
        for rows in rows_by_disk_day.values()
    ]
    actual = index_by_key(
        QUERIES["hours_quartiles_per_disk"](spark, tables), "window_start", "vault_id"
    )
    assert_five_number_summary(
        actual, group_by_window_and_vault(latest_rows), count="n_disks"
    )


def test_audit_reports_exact_quartiles_and_estimation_error(spark, tables):
    actual = index_by_key(
        QUERIES["hours_estimate_audit"](spark, tables),
        "window_start",
        "vault_id",
        "percentile",
    )
    groups = group_by_window_and_vault(
        filter_quartile_readings(read_table_records(tables, "disk_readings"))
    )
    assert actual.keys() == {
        (*key, percentile) for key in groups for percentile in (25, 50, 75)
    }
    for (*key, percentile), row in actual.items():
        hours = sorted(reading[HOURS] for reading in groups[tuple(key)])
        low, high = sorted([row["exact_s9"], row["estimate_s9"]])
        assert (row["n_events"], row["exact_s9"]) == (
            len(hours),
            hours[math.ceil(percentile * len(hours) / 100) - 1],
        )
        assert (row["abs_error"], row["n_between"]) == (
            high - low,
            sum(low < value < high for value in hours),
        )
        assert_approx_quantile(row["estimate_s9"], hours, percentile / 100, 0.01)


def test_p_square_matches_published_algorithm(spark, tables):
    assert_rows_equal(
        QUERIES["hours_p_square_stream"](spark, tables),
        expected_quartiles(read_table_records(tables, "disk_readings")),
    )


def test_delay_quantiles(spark, tables):
    actual = index_by_key(QUERIES["ingest_delay_quantiles"](spark, tables), "vault_id")
    valid_rows = (
        row
        for row in read_table_records(tables, "disk_readings")
        if row["date"] and row["vault_id"] is not None
    )
    groups = group_rows(valid_rows, lambda row: row["vault_id"])
    assert actual.keys() == groups.keys()
    for vault_id, row in actual.items():
        delays = [
            (reading["ingest_ts"] - reading["date"]).total_seconds()
            for reading in groups[vault_id]
        ]
        assert row["n_events"] == len(delays)
        assert (row["n_negative"], row["n_over_hour"]) == (
            sum(d < 0 for d in delays),
            sum(d > 3600 for d in delays),
        )
        assert (row["min_delay_s"], row["max_delay_s"]) == pytest.approx(
            (min(delays), max(delays)), rel=1e-15
        )
        for percentile in (50, 95, 99):
            assert_approx_quantile(
                row[f"p{percentile}_delay_s"], delays, percentile / 100, 0.005
            )


def test_attribute_quantiles(spark, tables):
    actual = index_by_key(
        QUERIES["smart_attribute_quantiles"](spark, tables), "model", "attribute"
    )
    rows_by_model = group_rows(
        read_table_records(tables, "smart_archive"), lambda row: row["model"]
    )
    groups = {
        (model, attribute): values
        for model, rows in rows_by_model.items()
        for attribute in SMART_ATTRIBUTES
        if model is not None
        and (
            values := [
                float(row[attribute]) for row in rows if is_finite(row[attribute])
            ]
        )
    }
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = groups[key]
        assert (row["n_values"], row["n_zero"]) == (len(values), values.count(0))
        assert (row["min_value"], row["max_value"]) == (min(values), max(values))
        for percentile in (50, 90, 99):
            assert_approx_quantile(
                row[f"p{percentile}"], values, percentile / 100, 0.005
            )


def test_active_disks(spark, tables):
    actual = index_by_key(
        QUERIES["active_disks_estimate_stream"](spark, tables), "event_day", "vault_id"
    )
    rows = read_table_records(tables, "disk_readings")
    complete_rows = (
        row
        for row in rows
        if None not in (row["date"], row["vault_id"], row["serial_number"])
    )
    groups = group_rows(
        complete_rows, lambda row: (row["date"].toordinal(), row["vault_id"])
    )
    assert len(actual) == len(groups)
    for (day, vault_id), row in actual.items():
        trailing_week = [
            groups.get((day.toordinal() - days_ago, vault_id), [])
            for days_ago in range(7)
        ]
        assert row["n_events"] == len(trailing_week[0])
        for column_name, daily_groups in (
            ("disks_1d", trailing_week[:1]),
            ("disks_7d", trailing_week),
        ):
            distinct_count = len(
                {
                    reading["serial_number"]
                    for readings in daily_groups
                    for reading in readings
                }
            )
            assert row[column_name] >= 1
            assert row[column_name] == pytest.approx(distinct_count, rel=0.05, abs=1)
