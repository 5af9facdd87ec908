"""Event-time arithmetic in UTC, done on epoch microseconds so that no session setting affects it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_date,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _floor_micros(time: Column | str, interval: int, origin: int = 0) -> Column:
    micros = unix_micros(time)
    return micros - pmod(micros - origin if origin else micros, lit(interval))


def floor_time(time: Column | str, interval: int, origin: int = 0) -> Column:
    """Round `time` down to the start of its bucket. Buckets are `interval` long and aligned to `origin`."""
    return timestamp_micros(_floor_micros(time, interval, origin))


def time_bucket(time: Column | str, interval: int) -> Column:
    """Return the index of the `interval`-long bucket containing `time`, counted from the epoch."""
    return call_function("div", _floor_micros(time, interval), lit(interval))


def shift_time(time: Column | str, offset: Column | int) -> Column:
    return timestamp_micros(unix_micros(time) + offset)


def utc_day(time: Column | str) -> Column:
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return midnight UTC on the given date."""
    return timestamp_micros(unix_date(day).cast("bigint") * DAY)


def format_timestamp_millis(time: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss.SSS, truncated to milliseconds."""
    format_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS", "timeZone": "UTC"}
    return when(isnotnull(time), to_csv(struct(time), format_options))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def replay_delay(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two timestamps at replay speed, where one day takes one second."""
    return seconds_between(start, end) / (DAY // SECOND)
