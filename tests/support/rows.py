"""Helpers for building small DataFrames and comparing results. All test timestamps are naive `datetime` values in UTC."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultpulse import schema
from vaultpulse.catalog import load_sql_definition
from vaultpulse.schema import HOURS, TEMPERATURE
from vaultpulse.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2024, 3, 1)
EPOCH = datetime(1970, 1, 1)
WINDOW_LENGTHS = {
    "30m": timedelta(minutes=30),
    "1h": timedelta(hours=1),
    "1d": timedelta(1),
    "3d": timedelta(3),
}


def timestamp_at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(days, **timedelta_kwargs)


def window_start(timestamp: datetime, size: str) -> datetime | None:
    return (
        None
        if size == "global"
        else timestamp - (timestamp - EPOCH) % WINDOW_LENGTHS[size]
    )


def make_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_reading(
    date: datetime | None = START,
    *,
    hours: float | None = 100.0,
    degrees: int | None = 30,
    **fields,
) -> dict:
    """Build a valid reading ingested at its event time, with `fields` overriding the defaults."""
    defaults = {
        "ingest_ts": date or START,
        "serial_number": "A",
        "model": "M",
        "failure": 0,
        "vault_id": 1000,
    }
    return defaults | {"date": date, HOURS: hours, TEMPERATURE: degrees} | fields


def with_reading_ids(rows: Iterable[dict], first: int = 1) -> list[dict]:
    return [
        {"reading_id": reading_id} | row for reading_id, row in enumerate(rows, first)
    ]


def make_readings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, schema.DELIVERED_READING_SCHEMA, with_reading_ids(rows))


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, dtypes)))


def records(data: DataFrame | pa.Table) -> list[dict]:
    return _normalize_table(data).to_pylist()


def read_table_records(tables_dir: str, name: str) -> list[dict]:
    return records(pq.read_table(table_path(tables_dir, name)))


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def index_by_key(df: DataFrame, *key_columns: str) -> dict[object, dict]:
    """Index rows by a key that must be unique. Single-column keys are scalars rather than tuples."""
    groups = group_rows(
        records(df),
        lambda row: (
            tuple(row[name] for name in key_columns)
            if key_columns[1:]
            else row[key_columns[0]]
        ),
    )
    assert all(len(group) == 1 for group in groups.values())
    return {key: group[0] for key, group in groups.items()}


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def filter_quartile_readings(readings: Iterable[dict]) -> list[dict]:
    """Return the readings included in the power-on hours quartile jobs."""
    return [
        row
        for row in readings
        if row["date"]
        and row["vault_id"] in range(1090, 1121)
        and is_finite(row[HOURS])
    ]


def run_reference_sql(query_name: str, tables_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.register(table, pq.read_table(table_path(tables_dir, table)))
        return conn.sql(load_sql_definition(query_name)).to_arrow_table()


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_rows_equal(found: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    actual_rows = sorted((tuple(row.values()) for row in records(found)), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(found: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    found, expected = _normalize_table(found), _normalize_table(expected)
    assert found.schema == expected.schema
    assert_rows_equal(found, (tuple(row.values()) for row in expected.to_pylist()))


def assert_approx_quantile(
    estimate: float, values: Sequence[float], quantile: float, tolerance: float
) -> None:
    """Assert that `estimate` matches the given quantile of `values` within a relative rank error of `tolerance`."""
    sorted_values = sorted(values)
    last_index = len(values) - 1
    low = max(0, math.floor((quantile - tolerance) * last_index))
    high = min(last_index, math.ceil((quantile + tolerance) * last_index))
    assert sorted_values[low] <= estimate <= sorted_values[high]
