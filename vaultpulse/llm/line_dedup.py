"""Corpus-wide deduplication of sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vaultpulse.llm.documents import sanitize_text, unique_column_name
from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import staged

_PADDING = " \t\x0b\x0c\r"
# Use two 64-bit hashes, since a large corpus has enough windows to cause collisions with just one.
_KEY_COLUMNS = ["key_a", "key_b"]


def _split_lines() -> Column:
    return split(sanitize_text(), "\n")


def _document_key() -> Column:
    """Return the key that identifies and orders documents: id (nulls last), then text hash."""
    id_fields = [
        col("doc_id").isNull().alias("no_id"),
        coalesce("doc_id", lit(0)).alias("id"),
    ]
    return struct(*id_fields, xxhash64("text").alias("text_hash"))


def _line_windows(docs: DataFrame, size: int) -> DataFrame:
    """Return the hashes, document key, and first and last line numbers of each window of `size` non-blank lines."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(_PADDING)).alias("body")
        )

    non_blank_lines = F.filter(
        transform(_split_lines(), to_line_struct), lambda line: line.body != ""
    )
    doc_lines = docs.select(
        _document_key().alias("document"), non_blank_lines.alias("lines")
    )
    n_windows = greatest(F.size("lines") - size + 1, lit(0))
    line_cols = [f"line_{offset}" for offset in range(size)]
    shifted = (
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(line_cols)
    )
    bodies = [col(name).body for name in line_cols]
    return doc_lines.select("document", inline(arrays_zip(*shifted))).select(
        *(xxhash64(lit(name), *bodies).alias(name) for name in _KEY_COLUMNS),
        "document",
        col(line_cols[0]).number.alias("first"),
        col(line_cols[-1]).number.alias("last"),
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return the line numbers covered by duplicate windows per document, excluding first occurrences."""
    position = struct("document", "first")
    repeated = (
        windows.groupBy(*_KEY_COLUMNS)
        .agg(F.min(position).alias("earliest"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = windows.join(
        broadcast_if_small(repeated.drop("n")), _KEY_COLUMNS
    ).filter(position != col("earliest"))
    line_numbers = flatten(collect_set(sequence("first", "last")))
    return duplicates.groupBy("document").agg(
        sort_array(array_distinct(line_numbers)).alias("covered")
    )


def _spans(line_numbers: Column) -> Column:
    starts = array_except(
        line_numbers, transform(line_numbers, lambda number: number + 1)
    )
    ends = array_except(
        line_numbers, transform(line_numbers, lambda number: number - 1)
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def _drop_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda number: get(lines, number)), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per retained line.
    return transform(array(_split_lines()), join_remaining_lines)[0]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove line windows that occurred earlier in the corpus from `text`, keeping every row.

    Adds `n_lines` (before removal), `n_removed` and `removed` (merged spans of zero-based line numbers).
    Lines are trimmed before comparison; blank lines are skipped and removed only inside a duplicate window.
    Occurrences are ordered by `doc_id` (nulls last), then line number. Duplicate rows count as one document
    and get the same result; different texts with the same id are ordered by text hash. Null texts and texts
    shorter than one window are unchanged.
    """
    if window_lines < 1:
        raise ValueError("a window has at least one line")
    doc_key_col = unique_column_name(docs, "document")
    covered_col = unique_column_name(docs, "covered")
    removals = broadcast_if_small(
        _find_duplicate_lines(staged(_line_windows(docs, window_lines))).toDF(
            doc_key_col, covered_col
        )
    )
    removed_lines = coalesce(covered_col, array().cast("array<int>"))
    output_cols = {
        "text": when(col(covered_col).isNull(), col("text")).otherwise(
            _drop_lines(col(covered_col))
        ),
        "n_lines": when(col("text") != "", F.size(_split_lines()))
        .otherwise(0)
        .cast("bigint"),
        "n_removed": F.size(removed_lines).cast("bigint"),
        "removed": _spans(removed_lines),
    }
    return (
        docs.join(removals, _document_key() == col(doc_key_col), "left")
        .withColumns(output_cols)
        .drop(doc_key_col, covered_col)
    )
