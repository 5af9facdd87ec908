"""Check column expressions against plain Python reference results. All malformed text is synthetic."""

import csv
import itertools
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array_size, col, transform

from tests.support.made_up import EDGE_CASE_TIMESTAMPS
from tests.support.rows import frame, records
from vaultpulse.functions import csv_text, text, utc


def evaluate_expression(spark, expression, values, data_type="string"):
    df = frame(spark, f"given {data_type}", [(value,) for value in values])
    return {
        row["given"]: row["found"]
        for row in records(df.withColumn("found", expression(col("given"))))
    }


def reference_csv_fields(line):
    """Parse a CSV line, or return None if no valid quoting of its fields reproduces the line."""
    fields = next(csv.reader([line])) or [""]
    quoted = {field: '"' + field.replace('"', '""') + '"' for field in fields}
    quoting_variants = (
        [quoted[field]] if set(field) & set('",') else [quoted[field], field]
        for field in fields
    )
    return (
        fields if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_csv_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in itertools.product('a," ', repeat=length)
    ]
    actual = evaluate_expression(
        spark,
        lambda line: transform(csv_text.parse_csv_fields(line), csv_text.unescaped),
        lines,
    )
    assert actual == {line: reference_csv_fields(line) for line in lines}


def test_csv_parser_handles_very_long_lines(spark):
    field_counts = {
        '"' + 'a""' * 200_000 + '",b': 2,
        '"a",' * 200_000: 200_001,
        '"' + "a," * 200_000: None,
    }
    assert (
        evaluate_expression(
            spark,
            lambda line: array_size(csv_text.parse_csv_fields(line)),
            field_counts,
        )
        == field_counts
    )


def test_wire_text_strips_quoting_and_apostrophes(spark):
    expected = {"a,,b": "a, , b", '"x,y",it\'s,"6"" bay"': 'x,y, its, 6" bay'}
    assert evaluate_expression(spark, csv_text.wire_text, expected) == expected


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (
            text.parse_int,
            {
                "+1010": 1010,
                " 01 ": 1,
                "-999999999": -999999999,
                "1010.0": None,
                "1000000000": None,
            },
        ),
        (
            text.parse_decimal,
            {"-1.25": -1.25, " 7 ": 7.0, "1.": None, ".5": None, "Infinity": None},
        ),
        (text.parse_whole, {"31": 31, " 31.00 ": 31, "31.5": None, "31.": None}),
        (
            lambda value: text.parse_whole(value, "bigint"),
            {"9" * 18 + ".0": 10**18 - 1, "1" * 19: None},
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, parse, expected):
    expected = expected | dict.fromkeys(
        [None, "", " ", "1e3", "1_0", "\uff11", "1\n", "\t1", "1d", "NaN", "- 1"]
    )
    assert evaluate_expression(spark, parse, expected) == expected


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    expected = dict.fromkeys(EDGE_CASE_TIMESTAMPS) | {
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "1582-10-10T12:00:00.5": datetime(1582, 10, 10, 12, 0, 0, 500_000),
    }
    assert evaluate_expression(spark, text.parse_time, expected) == expected


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (utc.utc_day, date(1969, 12, 31)),
        (
            lambda timestamp: utc.floor_time(timestamp, 3 * utc.DAY),
            datetime(1969, 12, 29),
        ),
        (
            lambda timestamp: utc.floor_time(timestamp, utc.DAY, origin=6 * utc.HOUR),
            datetime(1969, 12, 31, 6),
        ),
    ],
)
def test_pre_epoch_timestamps_are_floored(spark, expression, expected):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert evaluate_expression(spark, expression, [timestamp, None], "timestamp") == {
        timestamp: expected,
        None: None,
    }
