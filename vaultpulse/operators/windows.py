"""Tumbling event-time windows of multiple sizes, and trailing windows over discrete steps."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, sequence, struct

from vaultpulse.functions.utc import DAY, HOUR, MINUTE, floor_time

GLOBAL = "global"
WINDOW_KEYS = ("window_size", "window_start")

_UNITS = {"m": MINUTE, "h": HOUR, "d": DAY}


def window_length(size: str) -> int:
    """Parse a window size such as '30m', '1h' or '3d' into microseconds."""
    match = re.fullmatch(r"([1-9][0-9]*)([mhd])", size)
    if match is None:
        raise ValueError(
            f"{size!r} is not a length of time such as '30m', '1h' or '3d'"
        )
    return int(match[1]) * _UNITS[match[2]]


def with_windows(
    df: DataFrame,
    sizes: Sequence[str],
    time_col: Column | str = "date",
    origin: int = 0,
) -> DataFrame:
    """Return one copy of each row per window size, with `window_size` and `window_start`.

    Windows are aligned to `origin`, in microseconds since the epoch. The size 'global' is a single
    unbounded window with a null start.
    """

    def build_window_struct(size: str) -> Column:
        start = (
            lit(None).cast("timestamp")
            if size == GLOBAL
            else floor_time(time_col, window_length(size), origin)
        )
        return struct(lit(size).alias("window_size"), start.alias("window_start"))

    if len(sizes) == 1:
        window = build_window_struct(sizes[0])
        return df.withColumns({name: window[name] for name in WINDOW_KEYS})
    return df.select("*", inline(array(*map(build_window_struct, sizes))))


def explode_trailing_windows(df: DataFrame, step_col: str, length: int) -> DataFrame:
    """Explode each row into its own step and the next `length - 1` steps, flagging the first copy with `is_own`.

    Grouping by `step_col` then gives trailing totals with partial aggregation and no ordered window.
    Intended for rows that are already aggregated per step; `step_col` must be an integer or date column.
    """
    exploded = df.withColumn("_ahead", explode(sequence(lit(0), lit(length - 1))))
    return exploded.withColumns(
        {step_col: col(step_col) + col("_ahead"), "is_own": col("_ahead") == 0}
    ).drop("_ahead")
