"""Helpers for joining a large DataFrame to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from vaultpulse.session import BROADCAST_BYTES, get_size_limit
from vaultpulse.sources.storage import checkpointed, materialise_with_metrics

_SLOT_BYTES = 8


def _size(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _size(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, x: acc + _size(x, data_type.elementType),
        )
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, lit(0)).cast("bigint") + _SLOT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise `df` and add a broadcast hint if its estimated size is within the broadcast threshold.

    A broadcast join avoids shuffling the other side, and therefore any skew. Larger tables fall back
    to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    checkpointed_df, metrics = materialise_with_metrics(
        df, checkpointed, bytes=F.sum(_size(struct("*"), df.schema))
    )
    return (
        broadcast(checkpointed_df)
        if (metrics["bytes"] or 0) <= get_size_limit(df.sparkSession, BROADCAST_BYTES)
        else checkpointed_df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality, keeping only the left side's join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
