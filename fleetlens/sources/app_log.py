"""Reader for structured application logs with one JSON object per line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from fleetlens.functions import json_values
from fleetlens.functions.times import parse_log_time
from fleetlens.sources.text_files import TextFiles

APP_LOG_SCHEMA = {
    "timestamp": "time",
    "level": "string",
    "service": "string",
    "trace_id": "string",
    "user_id": "string",
    "message": "string",
    "error": "string",
    "duration_ms": "integer",
}


def _timestamp_member(document: Column | str, path: str) -> Column:
    return parse_log_time(json_values.string_member(document, path))


_READERS_BY_TYPE = {
    "string": json_values.string_member,
    "integer": json_values.integer_member,
    "number": json_values.number_member,
    "boolean": json_values.boolean_member,
    "time": _timestamp_member,
}


def read_app_log(
    files: TextFiles, schema: Mapping[str, str] = APP_LOG_SCHEMA
) -> DataFrame:
    """Parse the fields in ``schema``; missing fields and type mismatches become null.

    If a line is not a complete JSON object, its fields are null and ``unreadable`` holds the raw text.
    """
    lines_df = json_values.with_json_object(files.lines(), "line", "entry")
    fields = [
        _READERS_BY_TYPE[dtype]("entry", f"$.{name}").alias(name)
        for name, dtype in schema.items()
    ]
    malformed_line = when(col("entry").isNull(), col("line")).alias("unreadable")
    return lines_df.select("file_id", "line_no", "server", *fields, malformed_line)
