"""Strict JSON decoding and encoding with Spark's built-in parser."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    size,
    to_json,
    when,
    xxhash64,
)

from featuretide.functions.columns import ColumnOrName, evaluate_once

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

EMPTY_OBJECT_PATTERN = r"\A\s*\{\s*\}\s*\z"

# Approximate length above which the parser rejects numeric literals.
LONG_NUMBER_THRESHOLD = 900

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
_SHORT_NUMBER_PATTERN = rf"[\d-][\d.eE+-]{{0,{LONG_NUMBER_THRESHOLD}}}+(?![\d.eE+-])"

# Group 2 captures the next number (or long number) outside a string; group 1, the text before it.
NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})'
NEXT_LONG_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|{_SHORT_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})'
)

# Matches numbers that the parser may have normalized, losing their original formatting.
NORMALIZED_NUMBER_PATTERN = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'


def with_json_object(
    df: DataFrame, json_col: str, fields: Sequence[str], struct_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``struct_col``, which is null unless the input is one JSON object.

    ``from_json`` stops after the first value, so it accepts trailing garbage. To detect this,
    the input is wrapped in an array whose second element is a sentinel holding the input's hash.
    The sentinel is parsed in that position only if there is no trailing content.

    All fields are read as strings, which accept any JSON value, so only syntax errors can occur.
    """
    sentinel = xxhash64(json_col).cast("string")
    quoted = regexp_replace(json_col, NEXT_LONG_NUMBER_PATTERN, '$1"$2"')
    sanitized = when(octet_length(json_col) > LONG_NUMBER_THRESHOLD, quoted).otherwise(
        col(json_col)
    )
    wrapped = concat(
        lit('{"parts":['), sanitized, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    fields_ddl = ", ".join(f"{field} string" for field in fields)
    schema = f"parts array<struct<{fields_ddl}, _seal string>>, broken string"
    parts = col(f"{struct_col}.parts")
    is_valid = (
        col(f"{struct_col}.broken").isNull()
        & (size(parts) == 2)
        & (get(parts, 1)["_seal"] == sentinel)
    )
    parsed = df.withColumn(
        struct_col, evaluate_once(from_json(wrapped, schema, PARSER_OPTIONS))
    )
    return parsed.withColumn(struct_col, evaluate_once(when(is_valid, get(parts, 0))))


def get_json_text(json_col: str, struct_col: str, field: str) -> Column:
    """Return a field parsed by ``with_json_object``, preserving the original number formatting.

    Only the rare rows whose value may be a normalized number are reparsed.
    """
    value = col(struct_col)[field]
    return when(
        value.rlike(NORMALIZED_NUMBER_PATTERN), _reparse_field(json_col, field, '"$2"')
    ).otherwise(value)


def get_json_int(json_col: str, struct_col: str, field: str) -> Column:
    """Return a field parsed by ``with_json_object`` if it is a 32-bit integer literal, else null.

    Only the rare rows where the value may be a quoted string of digits are reparsed.
    """
    value = col(struct_col)[field]
    raw_json = col(json_col)
    may_be_string = raw_json.contains(
        concat(lit('"'), value, lit('"'))
    ) | raw_json.contains("\\u00")
    is_number = when(
        may_be_string, _reparse_field(json_col, field, "null").isNull()
    ).otherwise(True)
    return when(value.rlike(r"\A-?\d+\z"), when(is_number, value.try_cast("int")))


def to_json_object(struct_col: ColumnOrName) -> Column:
    """Serialize a struct to a JSON object, including null fields."""
    return to_json(struct_col, {"ignoreNullFields": "false"})


def _reparse_field(json_col: str, field: str, number_replacement: str) -> Column:
    rewritten = regexp_replace(json_col, NEXT_NUMBER_PATTERN, f"$1{number_replacement}")
    return from_json(rewritten, f"{field} string")[field]
