"""Text format exports. Each writer fails if its output directory already exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, regexp_replace
from pyspark.sql.types import StructType, TimestampNTZType

from fleetlens.functions.times import format_timestamp
from fleetlens.sources.flat_files import CSV_OPTIONS, JSON_OPTIONS


def write_csv(rows: DataFrame, folder: str, **options: str | bool) -> None:
    """Write CSV with a header, in a format that round-trips losslessly through ``read_csv``."""
    rows.write.options(**{**CSV_OPTIONS, **options}).csv(folder)


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write one JSON record per row."""
    rows.write.options(**JSON_OPTIONS).json(folder)


def dump_line(schema: StructType) -> Column:
    r"""Serialize a row for ``LOAD DATA``: tab-separated, ``\N`` for null, backslash escapes."""
    escaped_cols = []
    for field in schema:
        is_timestamp = isinstance(field.dataType, TimestampNTZType)
        text = (
            format_timestamp(field.name)
            if is_timestamp
            else col(field.name).cast("string")
        )
        escaped_cols.append(
            coalesce(regexp_replace(text, r"[\t\n\\]", r"\\$0"), lit(r"\N"))
        )
    return concat_ws("\t", *escaped_cols)
