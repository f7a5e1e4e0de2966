"""Strictly typed field access for schemaless JSON.

``from_json`` coerces the number 5 to the string "5" and accepts trailing content after an object.
These helpers return null for a field of the wrong type without affecting other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    regexp_extract_all,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fleetlens.functions.columns import as_column, bind

_JSON_OBJECT_PATTERN = r"(?s)\A\s*\{.*\}\s*\z"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def with_json_object(df: DataFrame, text: Column | str, name: str) -> DataFrame:
    """Parse ``text`` into the variant column ``name``; null unless it is exactly one JSON object.

    For duplicate keys, the last value is used. This requires
    ``spark.sql.variant.allowDuplicateKeys``, which this function enables on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = as_column(text)
    # The parser ignores trailing content, so parse [text, sentinel] instead. The text cannot
    # contain its own hash, so the sentinel is at index 1 only if the text is exactly one value.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    parsed = bind(
        try_parse_json(wrapped),
        lambda pair: when(
            integer_member(pair, "$[1]") == sentinel, get_json_field(pair, "$[0]")
        ),
    )
    # Emit the value through explode so that downstream filters do not each re-parse the JSON.
    return df.withColumn(
        name, explode(array(when(text.rlike(_JSON_OBJECT_PATTERN), parsed)))
    )


def get_json_field(document: Column | str, path: str) -> Column:
    """Return the variant at ``path``, or null if the path does not exist."""
    return try_variant_get(document, path, "variant")


def _get_typed_field(
    document: Column | str, path: str, json_types: str, data_type: str
) -> Column:
    has_type = schema_of_variant(get_json_field(document, path)).rlike(
        rf"\A(?:{json_types})"
    )
    return when(has_type, try_variant_get(document, path, data_type))


def string_member(document: Column | str, path: str) -> Column:
    """Return the field if it is a string, otherwise null."""
    return _get_typed_field(document, path, "STRING", "string")


def boolean_member(document: Column | str, path: str) -> Column:
    """Return the field if it is a boolean, otherwise null."""
    return _get_typed_field(document, path, "BOOLEAN", "boolean")


def integer_member(document: Column | str, path: str) -> Column:
    """Return the field if it is an integer literal, otherwise null."""
    return _get_typed_field(document, path, "BIGINT", "bigint")


def number_member(document: Column | str, path: str) -> Column:
    """Return the field as a decimal if it is any JSON number, otherwise null."""
    return _get_typed_field(document, path, "BIGINT|DECIMAL|DOUBLE", "decimal(38,18)")


def extract_json_keys(value: Column) -> Column:
    """Return a variant's decoded keys, including nested ones; an empty array for null."""
    # The second alternative consumes string values so their contents are never mistaken for keys.
    tokens = regexp_extract_all(
        to_json(value), lit(f"({_JSON_STRING_PATTERN}):|{_JSON_STRING_PATTERN}"), 1
    )
    keys_json = concat(lit("["), concat_ws(",", array_remove(tokens, "")), lit("]"))
    return from_json(keys_json, "array<string>")
