"""Strict parsing of the text fields of an export.

Spark's casts accept values that are invalid in an export ('1e3', 'NaN', a date without a time), so each
parser validates the format first. Parsers return null for invalid input and never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when


def _number_pattern(pattern: str) -> str:
    return rf"\A *+{pattern} *+\z"


# Accepted formats. Numbers may be padded with spaces, and digit limits prevent overflow of the target type.
INT_PATTERN = _number_pattern(r"[+-]?+[0-9]{1,9}+")
BIGINT_PATTERN = _number_pattern(r"[+-]?+[0-9]{1,18}+")
DECIMAL_PATTERN = _number_pattern(r"[+-]?+[0-9]{1,9}+(?:\.[0-9]++)?+")
WIDE_DECIMAL_PATTERN = _number_pattern(r"[+-]?+[0-9]{1,18}+\.[0-9]++")
WHOLE_INT_PATTERN = _number_pattern(r"[+-]?+[0-9]{1,9}+(?:\.0++)?+")
WHOLE_BIGINT_PATTERN = _number_pattern(r"[+-]?+[0-9]{1,18}+(?:\.0++)?+")
FRACTIONAL_PATTERN = _number_pattern(r"[+-]?+[0-9]{1,9}+\.0*+[0-9]++")
BELOW_ONE_PATTERN = _number_pattern(r"(?:-[0-9]{1,9}+|\+?+0{1,9}+)(?:\.[0-9]++)?+")
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}+\z"


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def parse_int(text: Column) -> Column:
    return when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, kind: str = "double") -> Column:
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(kind))


def parse_whole(text: Column, kind: str = "int") -> Column:
    """Parse a whole number that may have a zero fractional part, such as '31.0'."""
    pattern = {"int": WHOLE_INT_PATTERN, "bigint": WHOLE_BIGINT_PATTERN}[kind]
    return when(text.rlike(pattern), substring_index(text, ".", 1).try_cast(kind))


def parse_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the format yyyy-MM-ddTHH:mm:ss.f, with one to six fractional digits."""
    return when(
        text.rlike(TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
