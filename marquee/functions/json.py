"""Strict JSON parsing.

Spark's JSON functions stop after the first value and accept single quotes, so a payload with
trailing garbage would be treated as valid. This module wraps the input in an array that ends with
a marker, which is the second element only if the input is exactly one well-formed value. The marker
is randomly generated per process, so it cannot appear in stored data.
"""

import uuid

from marquee.functions.sql import bind, literal

_END_MARKER = f"end_{uuid.uuid4().hex}"
_STRICT = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_TEXT_TAG = "s"


def _wrap_with_end_marker(json_str: str) -> str:
    return f"""concat('[', {json_str}, ',{{"{_END_MARKER}":true}}]')"""


def is_json_object(json_str: str) -> str:
    """Check that the whole string is one valid JSON object, without deserializing its fields."""
    schema = f"ARRAY<STRUCT<{_END_MARKER} BOOLEAN>>"
    items = f"from_json({_wrap_with_end_marker(json_str)}, '{schema}', map({_STRICT}))"
    unmarked, marked = (
        f"struct({flag} AS {_END_MARKER})" for flag in ("boolean(NULL)", "true")
    )
    return f"({items} <=> array({unmarked}, {marked}))"


def explode_json_object(json_str: str, fields: str) -> str:
    """Build a generator that yields one struct of ``fields`` if the string is a valid JSON object.

    Validation and parsing happen in one pass. Only records that Spark flags as corrupt are checked
    again, because a field type mismatch is flagged even though the JSON is valid.
    """
    wrapped = (
        f"""concat('{{"{_END_MARKER}":', {_wrap_with_end_marker(json_str)}, '}}')"""
    )
    schema = literal(
        f"{_END_MARKER} ARRAY<STRUCT<{fields}, {_END_MARKER} BOOLEAN>>, fault STRING"
    )
    parsed = f"from_json({wrapped}, {schema}, map({_STRICT}, 'columnNameOfCorruptRecord', 'fault'))"
    payload, marker = (f"get(read.{_END_MARKER}, {index})" for index in (0, 1))
    parsed_ok = (
        f"read.fault IS NULL AND {payload} IS NOT NULL AND {marker}.{_END_MARKER}"
    )
    valid_records = (
        f"filter(array({parsed}), read -> {parsed_ok} OR {is_json_object(json_str)})"
    )
    return f"explode(transform({valid_records}, read -> {payload}))"


def json_value(json_str: str) -> str:
    """Parse the whole string into a value for the three accessors below; null if it is not JSON.

    Spark can read any JSON value as a string, which loses its type. Every JSON string is therefore
    prefixed with a tag before parsing, to distinguish it from other types.
    """
    tagged = (
        f"""regexp_replace({json_str}, {literal(_STRING_LITERAL)}, '"{_TEXT_TAG}$1"')"""
    )
    items = (
        f"from_json({_wrap_with_end_marker(tagged)}, 'ARRAY<STRING>', map({_STRICT}))"
    )
    is_single_value = f"""get(items, 1) = '{{"{_END_MARKER}":true}}'"""
    return bind("items", items, f"CASE WHEN {is_single_value} THEN items[0] END")


def json_items(value: str) -> str:
    """Return the elements of a JSON array; null for any other type."""
    return f"from_json({value}, 'ARRAY<STRING>')"


def json_member(value: str, key: str) -> str:
    """Return the value of the last occurrence of ``key`` in a JSON object; null if absent."""
    member = f"from_json({value}, '{_TEXT_TAG}{key} STRING').{_TEXT_TAG}{key}"
    return f"if(startswith({value}, '{{'), {member}, NULL)"


def json_text(value: str) -> str:
    """Return a JSON string without its tag; null for other types, which can be read as is."""
    return f"if(startswith({value}, '{_TEXT_TAG}'), substring({value}, 2), NULL)"
