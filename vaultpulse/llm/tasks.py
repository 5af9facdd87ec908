"""Helpers for running NumPy and Arrow code in Spark tasks on text chunks of a few megabytes."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultpulse.llm.documents import sanitize_text

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Spark sends rows to a task in batches of BATCH_BYTES, which are processed in chunks of CHUNK_BYTES.
BATCH_BYTES, CHUNK_BYTES = 7 * 2**20, 2 * 2**20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to the text size, which caps the row count of a chunk of short texts.
_ROW_BYTES = 512
_LANES = 16

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterator[pa.RecordBatch]


def chunk_slices(*columns: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split text columns into chunks of about `size` bytes, on row boundaries."""
    end_offsets = np.cumsum(
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in columns)
        + _ROW_BYTES
    )
    boundaries = (np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist()
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(end_offsets)])
        if start < end
    ]


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from (batch["text"][chunk] for chunk in chunk_slices(batch["text"]))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _limit_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size unless already configured. Evaluation is lazy, so the setting must stay in place."""
    if df.sparkSession.conf.get(_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_KEY, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise retain each operator's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_text_features(
    df: DataFrame, text_col: Column, ddl: str, func: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns in `ddl` by applying `func` to each chunk of `text_col`. Only the text leaves the JVM.

    Spark broadcasts `func` once along with any model it captures, so the model's size must be bounded.
    """
    feature_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(feature_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch):
                yield _to_record_batch(
                    func(batch[chunk]), arrow_schema
                ).to_struct_array()
        _release_memory()

    _limit_batch_size(df)
    # Mark the UDF nondeterministic so that predicate pushdown on its result does not evaluate it twice.
    feature_udf = arrow_udf(compute, feature_schema).asNondeterministic()
    struct_col = feature_schema.names[0]
    return df.withColumn(struct_col, feature_udf(text_col)).withColumns(
        {name: col(struct_col)[name] for name in feature_schema.names}
    )


def map_batches(
    df: DataFrame, ddl: str, func: Callable[[Batches], Iterable[Columns]]
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `ddl` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def compute(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    _limit_batch_size(df)
    return df.mapInArrow(compute, ddl)


def sum_over_tasks(
    docs_df: DataFrame,
    shape: Sequence[int],
    func: Callable[[Iterator[pa.Array]], np.ndarray],
) -> np.ndarray:
    """Apply `func` to each partition's text chunks and sum the resulting arrays element-wise.

    Spark aggregates by array index, so the driver collects a single array regardless of the number of tasks.
    """
    size = math.prod(shape)
    n_slots = -(-size // _LANES)
    lane_cols = [f"lane_{i}" for i in range(_LANES)]

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        values = np.pad(
            func(text_chunks(batches)).ravel(), (0, n_slots * _LANES - size)
        ).reshape(n_slots, _LANES)
        nonzero_slots = np.flatnonzero(values.any(axis=1))
        yield nonzero_slots, *values[nonzero_slots].T.astype(np.float64)

    ddl = ", ".join(["slot bigint", *(f"{lane} double" for lane in lane_cols)])
    partial_sums_df = map_batches(
        docs_df.select(sanitize_text().alias("text")), ddl, compute_partial_sums
    )
    sums = partial_sums_df.groupBy("slot").sum(*lane_cols).toArrow()
    total = np.zeros((n_slots, _LANES))
    total[sums["slot"].to_numpy()] = np.column_stack(
        [lane.to_numpy() for lane in sums.columns[1:]]
    )
    return total.ravel()[:size].reshape(shape)
