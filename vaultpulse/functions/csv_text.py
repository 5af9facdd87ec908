"""Column expressions for parsing and formatting single CSV lines.

`from_csv` silently repairs malformed quoting and does not expose a line's field count. Loading and
decoding must report both, so they split lines with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r'[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_PATTERN}"|{_UNQUOTED_PATTERN})'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_CONTENT_PATTERN = f'"?+((?<="){_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?+,'

WIRE_SEPARATOR = ", "


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Return null if a quote is unclosed or misplaced.

    Embedded quotes stay escaped (doubled), so callers need only run `unescaped` on the fields they use.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CONTENT_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def unescaped(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def parse_first_csv_field(line: Column) -> Column:
    """Return the first field of `parse_csv_fields`, skipping the full split for lines without quotes."""
    return when(line.contains('"'), get(parse_csv_fields(line), 0)).otherwise(
        substring_index(line, ",", 1)
    )


def quote_csv_field(field: Column) -> Column:
    """Quote and escape a CSV field if it contains a quote, comma or line break."""
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)


def format_csv_line(*fields: Column) -> Column:
    """Join fields into a CSV line, writing nulls as empty fields. Fields must already be quoted where needed."""
    return concat_ws(
        ",", *(coalesce(field.cast("string"), lit("")) for field in fields)
    )


def wire_text(line: Column) -> Column:
    """Format a CSV line as a post body: unquoted fields joined by a comma and a space, with apostrophes removed."""
    plain_body = replace(line, lit(","), lit(WIRE_SEPARATOR))
    parsed_body = unescaped(array_join(parse_csv_fields(line), WIRE_SEPARATOR))
    return replace(
        when(line.contains('"'), parsed_body).otherwise(plain_body), lit("'")
    )


def normalize_column_names(header_fields: Column) -> Column:
    """Replace spaces with underscores in header fields, since some exports use spaces in column names."""
    return transform(header_fields, lambda name: translate(name, " ", "_"))
