"""Label rows as accepted or quarantined so that both can be written in a single pass and commit.

The output is partitioned by `outcome`, so reading one outcome prunes the other partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def first_failed_check(**failure_conditions: Column) -> Column:
    """Return the name of the first true condition, or null if there is none. Null conditions count as false."""
    (name, condition), *remaining = failure_conditions.items()
    reason = when(condition, name)
    for name, condition in remaining:
        reason = reason.when(condition, name)
    return reason


def outcome_columns(original: Column | None = None) -> list[Column]:
    """Return the validation columns to store with each row. A non-null `reason` marks a row as rejected.

    `original` is the raw input and is retained only for rejected rows.
    """
    is_rejected = col("reason").isNotNull()
    original_cols = (
        [] if original is None else [when(is_rejected, original).alias("original")]
    )
    return [
        col("reason"),
        *original_cols,
        when(is_rejected, QUARANTINED).otherwise(ACCEPTED).alias(OUTCOME),
    ]


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(col(OUTCOME) == ACCEPTED).drop(OUTCOME, "reason", "original")


def quarantined(df: DataFrame) -> DataFrame:
    return df.filter(col(OUTCOME) == QUARANTINED).drop(OUTCOME)
