"""Serialize rows as JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import struct, to_json

_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "timeZone": "UTC",
    # Escape non-ASCII characters because some readers treat certain Unicode characters as line terminators.
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def to_json_object(*col_names: str) -> Column:
    """Serialize columns as a single-line JSON object with explicit nulls and millisecond-precision UTC timestamps."""
    return to_json(struct(*col_names), _OPTIONS)
