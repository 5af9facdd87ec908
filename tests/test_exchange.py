"""Tests for Avro encoding and decoding of typed records. Corrupt messages are synthetic."""

import random
import struct
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from tests.support.rows import (
    assert_rows_equal,
    timestamp_at,
    frame,
    is_finite,
    index_by_key,
    make_reading,
    make_readings_df,
    read_table_records,
)
from tests.support.streams import run_with_restarts
from vaultpulse.operators.screening import accepted
from vaultpulse.plans.vaults.questions import TemperatureQuery
from vaultpulse.schema import HOURS, READING_COLUMNS, REQUIRED_COLUMNS, TEMPERATURE
from vaultpulse.sources.avro import avro_schema
from vaultpulse.streaming.ingestion.exchange import (
    RecordPublishJob,
    RecordDecodeJob,
    encode_records,
    screen_records,
    typed_record_exchange_stream,
)
from vaultpulse.streaming.windows.jobs import window_job


def encode_avro_int(value):
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while zigzag > 127:
        zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 127 | 128])
    return encoded + bytes([zigzag])


def encode_avro_record(row):
    date = row["date"].isoformat(timespec="milliseconds")
    string_fields = (
        text.encode() for text in (date, row["serial_number"], row["model"])
    )
    numeric_bytes = (
        encode_avro_int(row["failure"])
        + encode_avro_int(row["vault_id"])
        + struct.pack("<f", row[HOURS])
    )
    temperature_bytes = (
        b"\0" if row[TEMPERATURE] is None else b"\2" + encode_avro_int(row[TEMPERATURE])
    )
    return (
        b"".join(encode_avro_int(len(field)) + field for field in string_fields)
        + numeric_bytes
        + temperature_bytes
    )


def keeps_to_the_record(row):
    is_complete = all(row[name] is not None for name in REQUIRED_COLUMNS)
    return is_complete and row["failure"] in (0, 1) and is_finite(row[HOURS])


def expected_decoded_rows(rows):
    for row in filter(keeps_to_the_record, rows):
        truncated_row = row | {
            "date": row["date"].replace(
                microsecond=row["date"].microsecond // 1000 * 1000
            )
        }
        yield row["reading_id"], encode_avro_record(row).hex().upper(), *(
            truncated_row[name] for name in READING_COLUMNS
        )


def test_valid_readings_round_trip(spark, tables):
    assert_rows_equal(
        typed_record_exchange_stream(spark, tables),
        expected_decoded_rows(read_table_records(tables, "disk_readings")),
    )


def test_numeric_round_trip_is_bit_exact(spark):
    rng = random.Random(0)
    floats = np.frombuffer(rng.randbytes(8000), "<f4").tolist()
    floats += [0.0, -0.0, *(2.0**power for power in range(-149, 128))]
    floats += [2.0**power * (1 - 2**-24) for power in range(-125, 129)]
    ints = [
        sign * 2**power + offset
        for sign, offset in ((1, -1), (-1, 0))
        for power in range(32)
    ]
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    rows = [
        make_reading(rng.choice(timestamps), hours=hours, degrees=rng.choice(ints))
        | {"vault_id": rng.choice(ints), "model": "é" * index}
        for index, hours in enumerate(filter(is_finite, floats))
    ]
    actual = index_by_key(
        screen_records(accepted(encode_records(make_readings_df(spark, rows)))),
        "reading_id",
    )
    for reading_id, row in enumerate(rows, 1):
        assert (
            actual[reading_id]["payload"]
            == encode_avro_record(row)
            == encode_avro_record(actual[reading_id])
        )


def test_avro_library_decodes_payload_with_declared_schema(spark):
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(avro_schema("typed_reading"))
    )
    payload = encode_records(make_readings_df(spark, [make_reading()])).first().payload
    record = reader.read(
        None, avro.io.DecoderFactory.get().binaryDecoder(bytearray(payload), None)
    )
    assert [
        str(record.get(name)) for name in READING_COLUMNS
    ] == "2024-03-01T00:00:00.000 A M 0 1000 100.0 30".split()


def test_out_of_range_date_is_quarantined(spark):
    readings_df = make_readings_df(
        spark, [make_reading(), make_reading(failure=2)]
    ).withColumn("date", timestamp_seconds(lit(10**12)))
    assert_rows_equal(
        encode_records(readings_df).select("payload", "reason"),
        [(None, "date_range"), (None, "failure")],
    )


def test_corrupt_messages_are_quarantined(spark):
    valid_payload = encode_avro_record(make_reading())
    rng = random.Random(0)
    corrupt_payloads = [
        None,
        valid_payload + b"\0",
        valid_payload[:-2] + b"\4\0",
        valid_payload.replace(b"M", b"\xff"),
        b"\xfe\xff\xff\xff\x0f" + valid_payload,
    ]
    corrupt_payloads += [valid_payload[:size] for size in range(len(valid_payload))]
    corrupt_payloads += [rng.randbytes(rng.randrange(60)) for _ in range(2000)]
    messages_df = frame(
        spark,
        "payload binary",
        zip(
            [valid_payload, valid_payload.replace(b"-03-", b"-13-"), *corrupt_payloads]
        ),
    )
    reason_counts_df = screen_records(messages_df).groupBy("reason").count()
    assert_rows_equal(
        reason_counts_df,
        [(None, 1), ("bad_date", 1), ("undecodable", len(corrupt_payloads))],
    )


def test_exchange_resumes_after_restart_and_feeds_downstream_query(
    feed, folder, awkward_tables
):
    rows = read_table_records(awkward_tables, "disk_readings")

    def make_decode_job():
        return RecordDecodeJob(
            RecordPublishJob(feed.stream(), folder).catch_up().payloads(), folder
        )

    job = run_with_restarts(
        feed, [*rows, make_reading(timestamp_at(), reading_id=-1)], make_decode_job
    )
    assert_rows_equal(
        job.results().filter("reading_id != -1"), expected_decoded_rows(rows)
    )
    assert RecordPublishJob(feed.stream(), folder).quarantine().count() == len(
        rows
    ) - len(list(expected_decoded_rows(rows)))
    assert job.undecodable().isEmpty()
    temperature_df = (
        window_job(TemperatureQuery(["global"]), job.readings(), folder)
        .catch_up()
        .results()
    )
    assert (
        temperature_df.agg(F.sum("n_events")).first()[0]
        == job.results().filter(TemperatureQuery().counts()).count()
    )
