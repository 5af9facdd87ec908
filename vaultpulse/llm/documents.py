"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

# Whitespace means the space character and the five control characters from tab to carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a pseudorandom number in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter `docs` with a "semi" or "anti" join against `ids` on `doc_id`, preserving column order."""
    join_key = unique_column_name(docs, "listed_id")
    return docs.join(
        ids.select(col("doc_id").alias(join_key)), col("doc_id") == col(join_key), how
    )
