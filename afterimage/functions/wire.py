"""Strict parsing of the portal's wire format. Unparseable values become null.

Spark's JSON parser normalizes unquoted numbers read as strings (-87.60 becomes -87.6), and returns
the same text for an object and for a string containing that object. `parse_json` therefore first converts
unquoted numbers to strings tagged with a marker, and tags strings that could be mistaken for objects or arrays.
The returned JSON members still contain these markers; read them with `sent_text` and `is_container`.
"""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_INTEGER = r"-?\d+"
_DECIMAL = r"-?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?"
_DATE = r"\d{4}-\d\d-\d\d"

# The wire format of each type. Spark's casts are more lenient, accepting values such as "yes", " 7 " or "2024".
_TYPE_PATTERNS = {
    "integer": _INTEGER,
    "long": _INTEGER,
    "decimal": _DECIMAL,
    "double": f"{_DECIMAL}|NaN",
    "boolean": "true|false",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"T\d\d:\d\d:\d\d\.\d{3}",
}

# Randomly generated per process to avoid collisions with payload content.
_MARKER = f"~{secrets.token_hex(6)}"
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_SKIPPED_TEXT = rf'(?:[^"\-\dNI]++|"(?![{{\[]|\\u00[57][bB]){_STRING_BODY}"|"{_STRING_BODY}"(?=\s*+:))*+'
_BARE_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?|NaN|-?Infinity"
_NEXT_VALUE_TO_MARK = (
    rf'\G({_SKIPPED_TEXT})(?:({_BARE_NUMBER})|"({_STRING_BODY})")(?=\s*+[,\]}}])'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_scalar(text: Column, data_type: DataType) -> Column:
    """Parse raw text as `data_type`; return null if it is missing, malformed or would need rounding."""
    if isinstance(data_type, StringType):
        return text
    if data_type.typeName() not in _TYPE_PATTERNS:
        raise TypeError(f"{data_type.simpleString()} has no wire form")
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type.typeName()]})\z")
    if isinstance(data_type, DecimalType):
        is_valid &= _significant_digits(text) == _significant_digits(
            value.cast("string")
        )
    return F.when(is_valid, value)


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse text as a struct, map or array; return null unless it is exactly one complete JSON value of that type.

    `from_json` turns malformed JSON into a struct of nulls and ignores anything after the first value.
    Wrapping the text in a two-element array that ends with an unpredictable sentinel detects both cases.
    """
    marked_json = F.regexp_replace(
        text, _NEXT_VALUE_TO_MARK, f'$1"{_MARKER}$2{_MARKER}$3"'
    )
    wrapped_json = F.concat(
        F.lit("["), marked_json, F.lit(f",{json.dumps(_sentinel_value(data_type))}]")
    )
    valid_arrays = F.filter(
        F.array(F.from_json(wrapped_json, ArrayType(data_type), _STRICT_JSON_OPTIONS)),
        lambda parsed: (F.size(parsed) == 2)
        & F.get(parsed, 1).cast("string").contains(_MARKER * 3),
    )
    return F.get(F.get(valid_arrays, 0), 0)


def parse_object(member: Column, schema: StructType) -> Column:
    """Parse a JSON member as a struct; return null unless it was sent as an object."""
    return F.when(member.startswith("{"), F.from_json(member, schema))


def is_container(member: Column) -> Column:
    """Return whether a JSON member was sent as an object or array."""
    return member.startswith("{") | member.startswith("[")


def sent_scalar(member: Column) -> Column:
    """Strip markers to return a string's content, or the original text of an unquoted number or boolean."""
    return F.replace(member, F.lit(_MARKER))


def sent_text(member: Column) -> Column:
    """Like `sent_scalar`, but return objects and arrays as JSON text with their original number formatting."""
    unquoted = F.regexp_replace(member, f'"{_MARKER}([^"~]+){_MARKER}"', "$1")
    return sent_scalar(F.when(is_container(member), unquoted).otherwise(member))


def to_string_schema(schema: StructType) -> StructType:
    """Return `schema` with all top-level fields as strings, so that nested objects are read as JSON text."""
    return StructType([StructField(field.name, StringType()) for field in schema])


def _sentinel_value(data_type: DataType) -> object:
    """Build a JSON value of the given type with three consecutive markers, which tagging never produces."""
    if isinstance(data_type, ArrayType):
        return [_sentinel_value(data_type.elementType)]
    if isinstance(data_type, MapType):
        return {"": _sentinel_value(data_type.valueType)}
    return (
        {data_type[0].name: _sentinel_value(data_type[0].dataType)}
        if isinstance(data_type, StructType)
        else _MARKER * 3
    )


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, "[eE].*|[-.]", ""), F.lit("0"))
