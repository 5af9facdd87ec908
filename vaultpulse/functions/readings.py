"""Column expressions for typed readings, shared to keep definitions consistent across jobs."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

DAYS_PER_YEAR = 365


def all_not_null(*col_names: str) -> Column:
    return functools.reduce(
        operator.and_, (col(col_name).isNotNull() for col_name in col_names)
    )


def any_empty(col_names: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{col_name} = ''" for col_name in col_names))


def is_header() -> Column:
    """Check whether a raw row is a header line embedded in the data."""
    return col("vault_id") == "vault_id"


def is_finite(col_name: str) -> Column:
    """Check that a column is neither NaN nor infinite.

    Spark orders NaN above infinity, so a range predicate excludes it and can be pushed down to the Parquet scan.
    """
    return (col(col_name) > float("-inf")) & (col(col_name) < float("inf"))


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinity with null."""
    return when(is_finite(col_name), col(col_name).cast("double"))


def is_failure() -> Column:
    """Check whether the failure flag is exactly 1. Other nonzero values are corrupt data, not failures."""
    return col("failure") == 1


def first_failure_time(time_col: str = "date") -> Column:
    """Return an aggregate expression for the earliest failure time in each group."""
    return F.min(when(is_failure(), col(time_col)))


def disk_label() -> Column:
    return expr("concat(coalesce(model, ''), '|', coalesce(serial_number, ''))")


def annual_failure_pct(failures_col: str, disk_days_col: str) -> Column:
    return col(failures_col) * (100.0 * DAYS_PER_YEAR) / col(disk_days_col)
