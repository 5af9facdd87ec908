"""Avro binary encoding and decoding for flat records of strings, ints and finite floats, without header or framing.

Implemented as native column expressions, so neither spark-avro nor Python is required on the executors.
An optional field is a union of null and its type, in that order.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from vaultpulse.operators.columns import with_columns_evaluated_once

# An int is a varint of up to five bytes, least significant first. Each has seven data bits and a high continuation bit.
_INT_BYTES = range(5)


def _encode_int(value: str) -> str:
    zigzag = f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))"
    size = f"int(ceil(length(bin({zigzag})) / 7))"
    shifted_values = (f"shiftright({zigzag}, {7 * i})" for i in _INT_BYTES)
    word = " + ".join(
        f"shiftleft(least({shifted}, {shifted} & 127 | 128), {32 - 8 * i})"
        for i, shifted in enumerate(shifted_values)
    )
    return f"substring(unhex(lpad(hex({word}), 10, '0')), 1, {size})"


def _float_bits(value: str) -> str:
    """Return SQL for the IEEE 754 single-precision bit pattern of `value`.

    If log2 rounds too low for a power of two, the mantissa carries into the exponent and corrects it.
    """
    exponent = f"greatest(floor(log2(abs(double({value})))), -126)"
    sign = f"if(pow({value}, -1) < 0, {2**31}, 0)"
    return f"{sign} + shiftleft({exponent} + 126, 23) + bigint(abs({value}) * pow(2, 23 - {exponent}))"


def _encode_field(name: str, field_type: str) -> str:
    if field_type == "string":
        return f"concat({_encode_int(f'octet_length({name})')}, binary({name}))"
    if field_type == "float":
        return _reverse_bytes(f"unhex(lpad(hex({_float_bits(name)}), 8, '0'))", "1")
    return _encode_int(name)


def _reverse_bytes(data: str, start: str) -> str:
    return f"concat({', '.join(f'substring({data}, {start} + {offset}, 1)' for offset in (3, 2, 1, 0))})"


def encode_record(
    field_types: Mapping[str, str], required_fields: Collection[str]
) -> Column:
    """Encode the given columns as one Avro record. The result is null if any required field is null."""

    def encode_column(name: str, field_type: str) -> Column:
        encoded = _encode_field(name, field_type)
        return expr(
            encoded
            if name in required_fields
            else f"if({name} IS NULL, X'00', concat(X'02', {encoded}))"
        )

    return concat(
        *(encode_column(name, field_type) for name, field_type in field_types.items())
    )


def _decode_int() -> tuple[str, str]:
    """Return SQL for the value and byte length of the zigzag varint in the five-byte `_word` column.

    The value is null if the varint does not terminate within five bytes or overflows an int.
    """
    byte_exprs = [f"shiftright(_word, {32 - 8 * i})" for i in _INT_BYTES]
    size = f"CASE {' '.join(f'WHEN {byte_expr} & 128 = 0 THEN {i + 1}' for i, byte_expr in enumerate(byte_exprs))} END"
    bits = " + ".join(
        f"shiftleft({byte_expr} & 127, {7 * i})"
        for i, byte_expr in enumerate(byte_exprs)
    )
    zigzag = f"(({bits}) & (shiftleft(1L, 7 * {size}) - 1))"
    return f"try_cast(shiftright({zigzag}, 1) ^ -({byte_exprs[0]} & 1) AS int)", size


def _decode_float() -> str:
    exponent = "(shiftright(_word, 23) & 255)"
    magnitude = f"((_word & {2**23 - 1}) + if({exponent} > 0, {2**23}, 0)) * pow(2, greatest({exponent}, 1) - 150)"
    return (
        f"if({exponent} < 255, float(if(_word < {2**31}, 1, -1) * ({magnitude})), NULL)"
    )


def _decode_field(
    df: DataFrame, payload_col: str, name: str, field_type: str, is_required: bool
) -> DataFrame:
    """Decode the field at byte position `_at` and advance `_at`, setting it to null if the field is malformed."""
    start = "_at" if is_required else "(_at + 1)"
    leading_bytes = (
        _reverse_bytes(payload_col, start)
        if field_type == "float"
        else f"rpad(substring({payload_col}, {start}, 5), 5, X'80')"
    )
    df = df.withColumn("_word", expr(f"bigint(conv(hex({leading_bytes}), 16, 10))"))
    value, size = (_decode_float(), "4") if field_type == "float" else _decode_int()
    df = df.withColumns({"_value": expr(value), "_next": expr(f"{start} + {size}")})
    value = "_value"
    end = "if(_value IS NULL, NULL, _next)"
    if field_type == "string":
        value = f"try_validate_utf8(string(substring({payload_col}, _next, _value)))"
        end = f"if(_value BETWEEN 0 AND length({payload_col}) AND {value} IS NOT NULL, _next + _value, NULL)"
    if not is_required:
        union_branch = f"CASE substring({payload_col}, _at, 1) WHEN X'02' THEN"
        value = f"{union_branch} {value} END"
        end = f"{union_branch} {end} WHEN X'00' THEN {start} END"
    return df.withColumns({name: expr(value), "_at": expr(end)})


def decode_records(
    df: DataFrame,
    payload_col: str,
    field_types: Mapping[str, str],
    required_fields: Collection[str],
) -> DataFrame:
    """Decode the binary column `payload_col` into one column per field.

    Also adds `is_decoded`, which is true if the payload is exactly one valid record.
    """
    decoded_df = df.withColumn("_at", lit(1))
    for name, field_type in field_types.items():
        decoded_df = _decode_field(
            decoded_df, payload_col, name, field_type, name in required_fields
        )
    is_decoded = expr(f"(_at = length({payload_col}) + 1) IS TRUE")
    return with_columns_evaluated_once(decoded_df, is_decoded=is_decoded).drop(
        "_at", "_word", "_value", "_next"
    )
