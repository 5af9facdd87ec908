"""Small hand-computed test cases, with a row on each side of every boundary. Malformed data is synthetic."""

import math

import pytest

from tests.support.made_up import write_tables
from tests.support.rows import (
    assert_rows_equal,
    timestamp_at,
    with_reading_ids,
    make_reading,
)
from vaultpulse.catalog import all_queries
from vaultpulse.schema import HOURS, RAW_COLUMNS, REQUIRED_COLUMNS, TEMPERATURE

TIMESTAMP_TEXT = "2024-03-01T00:00:00.0"
SECTORS_COLUMN = "s5_reallocated_sector_count"


@pytest.fixture
def run(spark, tmp_path, caplog):
    caplog.set_level("INFO", "vaultpulse")

    def run_query(name, *readings, **tables):
        return all_queries()[name](
            spark,
            write_tables(
                tmp_path, {"disk_readings": with_reading_ids(readings), **tables}
            ),
        )

    return run_query


def day(day_offset):
    return timestamp_at(day_offset).date()


def failed(event_time, vault_id, times=1, **fields):
    return [make_reading(event_time, vault_id=vault_id, failure=1, **fields)] * times


def make_archive_row(day_offset, serial, failure=0, **fields):
    return {
        "date": day(day_offset),
        "serial_number": serial,
        "model": "M",
        "failure": failure,
        **fields,
    }


def raw(*lines, **fields):
    return [dict(zip(REQUIRED_COLUMNS, line.split(","))) | fields for line in lines]


def make_export_rows(**files):
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_survival_curve_counts_censored_disk_at_risk_on_last_day(run):
    rows = [make_archive_row(0, serial) for serial in "ABCD"]
    rows += [
        make_archive_row(1, "A", 1),
        make_archive_row(9, "A"),
        make_archive_row(1, "B"),
        make_archive_row(4, "C", 1),
        make_archive_row(4, "C", 1),
    ]
    expected = [
        ("M", 1, 4, 0, 1, 1.0),
        ("M", 2, 3, 1, 1, 2 / 3),
        ("M", 5, 1, 1, 0, 0.0),
    ]
    assert_rows_equal(run("disk_survival_curve", smart_archive=rows), expected)


def test_vault_history_starts_new_interval_when_disk_returns(run):
    rows = [
        make_reading(vault_id=1),
        *failed(timestamp_at(5), 1, times=2),
        make_reading(timestamp_at(5), vault_id=2),
        make_reading(timestamp_at(6), vault_id=1),
    ]
    expected = [
        ("A", 1, 1, timestamp_at(0), timestamp_at(5), timestamp_at(5), 3, True),
        ("A", 2, 2, timestamp_at(5), timestamp_at(5), timestamp_at(6), 1, False),
        ("A", 3, 1, timestamp_at(6), timestamp_at(6), None, 1, False),
    ]
    assert_rows_equal(run("disk_vault_history", *rows), expected)


def test_hours_anomalies_flag_stuck_at_12_hours_and_jump_above_2_hours(run):
    next_readings = {
        "A": (timestamp_at(0.5), 100),
        "B": (timestamp_at(0.5, microseconds=-1), 100),
        "C": (timestamp_at(0.5), 114),
        "D": (timestamp_at(0.5), 114.5),
    }
    next_readings["E"] = timestamp_at(0.5), 99.5
    rows = [
        make_reading(serial_number=serial, hours=hours)
        for serial in next_readings
        for hours in (100, 7)
    ]
    rows += [
        make_reading(event_time, serial_number=serial, hours=hours)
        for serial, (event_time, hours) in next_readings.items()
    ]
    anomalies = ("A", "stuck", 100.0), ("D", "jump", 114.5), ("E", "backwards", 99.5)
    expected = [
        (serial, timestamp_at(0.5), anomaly_type, hours, timestamp_at(), 100.0)
        for serial, anomaly_type, hours in anomalies
    ]
    assert_rows_equal(run("disk_hours_anomalies", *rows), expected)


def test_failure_context_72_hour_window_includes_start_and_excludes_end(run):
    start = timestamp_at(minutes=20)
    end = timestamp_at(3, minutes=20)
    rows = [
        *failed(end, 1000, degrees=90),
        make_reading(start, degrees=20),
        make_reading(timestamp_at(2), degrees=40, vault_id=7),
    ]
    rows.append(make_reading(timestamp_at(minutes=20, microseconds=-1), degrees=80))
    rows.append(
        make_reading(timestamp_at(3, minutes=19), serial_number="B", degrees=50)
    )
    assert_rows_equal(
        run("failure_context_stream", *rows),
        [(1, "A", end, 1000, 2, 30.0, 40, 2, 35.0)],
    )


def test_gap_of_exactly_24_hours_continues_burst(run):
    rows = [
        *failed(timestamp_at(0), 1, times=2),
        *failed(timestamp_at(1), 1, serial_number=None),
        *failed(timestamp_at(2, microseconds=1), 1),
    ]
    expected = [
        (1, timestamp_at(0), timestamp_at(1), 3, 1, 1),
        (1, timestamp_at(2, microseconds=1), timestamp_at(2, microseconds=1), 1, 1, 1),
    ]
    assert_rows_equal(run("failure_bursts_stream", *rows), expected)


def test_gap_of_exactly_48_hours_is_not_flagged_as_inactivity(run):
    rows = [
        make_reading(timestamp_at(0)),
        make_reading(timestamp_at(2)),
        make_reading(timestamp_at(4, seconds=1)),
        *failed(timestamp_at(0), 1, serial_number="B"),
    ]
    assert_rows_equal(
        run("disk_silence_stream", *rows),
        [("A", timestamp_at(2), timestamp_at(4, seconds=1), 172_801.0, 1000)],
    )


def test_day_without_failures_clears_ranking_and_resets_streaks(run):
    rows = [
        *failed(timestamp_at(0), 1),
        *failed(timestamp_at(0), 2),
        *failed(timestamp_at(1), 1),
        *failed(timestamp_at(1), 2, 2),
    ]
    rows += [make_reading(timestamp_at(2)), *failed(timestamp_at(3), 1)]
    expected = [
        (day(0), 1, 1, None, 1, "entered", 1),
        (day(0), 2, 2, None, 1, "entered", 1),
        (day(1), 2, 1, 2, 2, "up", 2),
        (day(1), 1, 2, 1, 1, "down", 2),
        (day(2), 2, None, 1, None, "left", 0),
        (day(2), 1, None, 2, None, "left", 0),
        (day(3), 1, 1, None, 1, "entered", 1),
    ]
    assert_rows_equal(run("failure_ranking_changes", *rows), expected)


def test_running_totals_carry_over_days_without_failures(run):
    rows = [
        make_reading(timestamp_at(0)),
        *failed(timestamp_at(1), 2),
        make_reading(timestamp_at(2)),
        *failed(timestamp_at(4), 1),
    ]
    expected = [
        (day(1), 1, 2, 1, 1),
        (day(2), 1, 2, 1, 0),
        (day(4), 1, 1, 1, 1),
        (day(4), 2, 2, 1, 0),
    ]
    assert_rows_equal(run("failure_ranking_running", *rows), expected)


def test_ranks_by_peak_day_and_picks_earliest_tied_day(run):
    rows = [
        *failed(timestamp_at(2), 1),
        *failed(timestamp_at(3), 1, model="N"),
        *failed(timestamp_at(4), 1),
        *failed(timestamp_at(3), 2, 2, model=None),
    ]
    ranks = (1, 2, day(3), 2, "|A", 2), (2, 1, day(2), 1, "M|A", 3)
    expected = [
        (*window, *rank)
        for window in (("3d", timestamp_at(2)), ("global", None))
        for rank in ranks
    ]
    assert_rows_equal(run("failure_ranking_peak_day", *rows), expected)


def test_failure_rate_ranking_accounts_for_sample_size(run):
    counts_by_vault = {1: (1, 1), 2: (8, 10), 3: (9, 100), 4: (0, 5)}
    rows = [
        make_reading(
            vault_id=vault_id, serial_number=str(disk), failure=int(disk < n_failed)
        )
        for vault_id, (n_failed, n_disks) in counts_by_vault.items()
        for disk in range(n_disks)
    ]
    ranking_df = (
        run("failure_ranking_by_rate", *rows, *rows)
        .select("rank", "vault_id")
        .distinct()
    )
    assert_rows_equal(ranking_df, [(1, 2), (2, 1), (3, 3)])


def test_counter_growth_compares_against_last_non_null_day(run):
    sector_counts = (0, 3), (1, None), (2, 3), (2, 5), (3, 1), (4, 2)
    rows = [
        make_archive_row(
            day_offset, "A", int(day_offset == 1), **{SECTORS_COLUMN: value}
        )
        for day_offset, value in sector_counts
    ]
    rows += [
        make_archive_row(day_offset, "B", **{SECTORS_COLUMN: 4})
        for day_offset in range(2)
    ]
    assert_rows_equal(
        run("smart_counter_growth", smart_archive=rows),
        [("A", SECTORS_COLUMN, 3, 2, 2, day(2), day(1), -1)],
    )


def test_quality_before_and_after_cleaning(run, caplog):
    rows = raw(
        ",".join(REQUIRED_COLUMNS),
        f"{TIMESTAMP_TEXT},A-1,M,0,1.0,0.5",
        f"{TIMESTAMP_TEXT},B,M,0,+1,1.0",
        f"{TIMESTAMP_TEXT}, ,M,0",
    )
    expected = [
        ("before", 4, 24, 0, 1, 0, 0, 1, 1, 1, 1, 2, 1, 1),
        ("after", 2, 12, 0, 0, 0, 0, 0, 0, 0, 1, 1, 1, 1),
    ]
    assert_rows_equal(run("raw_quality_report", smart_raw=rows), expected)
    assert "before cleaning: date string, serial_number string" in caplog.text
    assert (
        "after cleaning: date date, serial_number string, model string, failure boolean, vault_id int"
        in caplog.text
    )


def test_distinguishes_key_conflicts_from_duplicates(run):
    rows = raw(
        f"{TIMESTAMP_TEXT},A,M,0,1,5",
        f"{TIMESTAMP_TEXT}, A ,M,0,1,5",
        f"{TIMESTAMP_TEXT},a,M,0,1,5",
        f"{TIMESTAMP_TEXT},B,,0,1,5",
        "soon,B,M,0,1,5",
    )
    rows += raw("2024-03-01T09:00:00.0,B,M,0,1,5.0")
    expected = [(day(0), "A", 2, 1, ""), (day(0), "B", 2, 2, f"date,model,{HOURS}")]
    assert_rows_equal(run("raw_key_conflicts", smart_raw=rows), expected)


def test_reports_data_quality_issues_in_raw_export(run):
    line_suffixes = (
        "A-1,M,0,01010,-1.25",
        "B,M,0,1010.0,1",
        "C,M,0,1010.0,0.9",
        "C,M,0,1,120.0",
    )
    rows = raw(*(f"{TIMESTAMP_TEXT},{suffix}" for suffix in line_suffixes))
    assert_rows_equal(run("raw_vault_not_integer", smart_raw=rows), [("1010.0", 2, 2)])
    assert_rows_equal(
        run("raw_fractional_hours", smart_raw=rows),
        [(day(0), "A-1", "M", 1010, -1.25, -0.25)],
    )
    expected_suspects = [
        ("A-1", True, 1, 1, -1.25, -1.25),
        ("C", False, 2, 1, 0.9, 120.0),
    ]
    assert_rows_equal(run("raw_suspect_disks", smart_raw=rows), expected_suspects)


def test_daily_report_ranks_only_vaults_with_failures(run):
    rows = [
        *failed(timestamp_at(), 2, 2, degrees=20),
        make_reading(vault_id=2, serial_number=None, degrees=50, hours=math.nan),
    ]
    rows += [
        *failed(timestamp_at(), 1, 2, degrees=None, hours=None),
        make_reading(vault_id=3),
    ]
    expected = [
        (day(0), 1, 2, 1, 2, 1, 1, None, None, None, None, None),
        (day(0), 2, 3, 1, 2, 1, 2, 30.0, 300**0.5, 50, 100.0, 100.0),
        (day(0), 3, 1, 1, 0, 0, None, 30.0, None, 30, 100.0, 100.0),
    ]
    assert_rows_equal(run("vault_daily_report", *rows), expected)


def test_longer_allowed_lateness_drops_fewer_readings(run):
    rows = [
        make_reading(timestamp_at(1.25)),
        make_reading(ingest_ts=timestamp_at(1.25)),
        *failed(timestamp_at(), 1, ingest_ts=timestamp_at(1.5)),
        make_reading(None),
    ]
    daily_df = (
        run("window_lateness_tradeoff", *rows)
        .filter("window_size = '1d'")
        .drop("window_size")
    )
    assert_rows_equal(
        daily_df,
        [
            *((lateness_hours, 3, 1, 1, 1 / 3) for lateness_hours in (0, 1, 6)),
            *((lateness_hours, 3, 0, 0, 0.0) for lateness_hours in (24, 72)),
        ],
    )


def test_delivery_audit_assigns_one_outcome_per_line(run):
    def make_line(**overrides):
        (fields,) = raw(f"{TIMESTAMP_TEXT},A,M,0,1,5", **overrides)
        return ",".join(fields.get(name, "") for name in RAW_COLUMNS)

    header = ",".join(RAW_COLUMNS)
    plain_lines = [
        header,
        make_line(),
        make_line(date="soon"),
        make_line(model='"M, large"'),
        make_line(vault_id="x"),
    ]
    export_rows = make_export_rows(
        plain=plain_lines,
        swapped=[header.replace("failure,vault_id", "vault_id,failure"), make_line()],
    )
    outcomes = enumerate(["delivered", "unsent", "bad_shape", "bad_number"], 2)
    expected = [("plain", outcome, line_no, 1, 0.25) for line_no, outcome in outcomes]
    assert_rows_equal(
        run("export_delivery_audit", export_lines=export_rows),
        [*expected, ("swapped", "misread", 2, 1, 1.0)],
    )


def test_equal_timestamps_are_in_order_and_embedded_commas_corrupt_wire_format(run):
    export_rows = make_export_rows(
        a=[
            "header",
            "2024-03-01T00:01:00.0,x",
            "2024-03-01T00:01:00.0",
            f'{TIMESTAMP_TEXT},"b,c", it\'s',
            "soon",
        ]
    )
    assert_rows_equal(
        run("export_order_check", export_lines=export_rows),
        [("a", 3, 1, 1, 60.0, timestamp_at(), timestamp_at(minutes=1), False)],
    )
    assert_rows_equal(
        run("export_wire_damage", export_lines=export_rows), [("a", 4, 3, 4, 1, 1)]
    )


def test_failure_rates_count_each_disk_day_once(run):
    rows = [
        make_reading(hours=8759, degrees=-1),
        *failed(timestamp_at(1), 1, 2, hours=8760, degrees=35),
        make_reading(timestamp_at(1.5), hours=2e6),
    ]
    assert_rows_equal(
        run("failure_rate_by_band", *rows),
        [(0, -5, 1, 0, 0.0), (1, 35, 1, 1, 36_500.0)],
    )
    archive_rows = [
        make_archive_row(0, "A"),
        make_archive_row(-1, "A"),
        make_archive_row(0, "B"),
    ]
    assert_rows_equal(
        run("model_failure_rate", *rows, smart_archive=archive_rows),
        [("M", 2, 4, 1, 9125.0)],
    )


def test_null_temperatures_count_as_events_but_are_excluded_from_stats(run):
    rows = [
        make_reading(degrees=None),
        make_reading(timestamp_at(2), degrees=20),
        make_reading(timestamp_at(2), degrees=40),
    ]
    rows.append(make_reading(timestamp_at(2), degrees=None, serial_number="B"))
    expected = [
        (1000, day(0), 1, timestamp_at(), 1, None, None),
        (1000, day(2), 3, timestamp_at(), 4, 30.0, 200**0.5),
    ]
    assert_rows_equal(run("temperature_running_totals", *rows), expected)
    assert_rows_equal(
        run("temperature_coverage", *rows), [(1000, "M", 4, 2, 0.5, 2, 1, 30.0)]
    )
    assert_rows_equal(
        run("event_time_gaps", *rows),
        [(timestamp_at(0), 1, None, None), (timestamp_at(2), 3, 172_800.0, 2.0)],
    )


def test_trailing_ingest_rate_uses_15_minute_window(run):
    messages = [
        (0, minute, timestamp_at(minutes=minute), payload)
        for minute, payload in [(0, "é"), (14, None), (15, "")]
    ]
    minute_stats = (0, 2, 1), (14, 0, 2), (15, 0, 2)
    expected = [
        (timestamp_at(minutes=minute), 1, n_bytes, 1 / 60, 1, n_trailing / 900)
        for minute, n_bytes, n_trailing in minute_stats
    ]
    assert_rows_equal(run("ingest_rate_per_minute", topic_messages=messages), expected)


def test_preview_logs_schema_and_replay_logs_record_count(run, caplog):
    run("archive_preview")
    assert f"{TEMPERATURE} int, s195_hardware_ecc_recovered bigint" in caplog.text
    run(
        "export_replay",
        export_lines=make_export_rows(
            a=["header", TIMESTAMP_TEXT, TIMESTAMP_TEXT, "soon"]
        ),
    )
    assert "2 tuples are in" in caplog.text
