"""Avro schemas of the reading records, for ingestion tools and schema registries."""

from __future__ import annotations

import json

from vaultpulse.schema import RAW_COLUMNS, READING_TYPES, REQUIRED_COLUMNS

# Maps each record name to (field types, non-nullable fields). The typed reading's date is serialised as a string,
# yyyy-MM-ddTHH:mm:ss.SSS in UTC.
RECORD_DEFINITIONS = {
    "raw_reading": (dict.fromkeys(RAW_COLUMNS, "string"), ()),
    "narrow_reading": (dict.fromkeys(REQUIRED_COLUMNS, "string"), ()),
    "typed_reading": (READING_TYPES | {"date": "string"}, REQUIRED_COLUMNS),
}


def avro_schema(record_name: str) -> str:
    """Return the record's Avro schema as a JSON string for Spark's `from_avro` and `to_avro`."""
    field_types, required_fields = RECORD_DEFINITIONS[record_name]
    fields = [
        (
            {"name": name, "type": dtype}
            if name in required_fields
            else {"name": name, "type": ["null", dtype], "default": None}
        )
        for name, dtype in field_types.items()
    ]
    return json.dumps(
        {
            "type": "record",
            "name": record_name,
            "namespace": "vaultpulse",
            "fields": fields,
        },
        indent=2,
    )
