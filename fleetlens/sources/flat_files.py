"""Readers for CSV and JSON Lines files with an explicit schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default timestamp format only has millisecond precision.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read delimited files, failing on malformed records; ``options`` are passed to Spark's reader.

    An empty field is null and a quoted empty field is an empty string. Fields may span lines; pass
    ``multiLine=False`` if none do, so that large files can be split and read in parallel.
    """
    # Spark reads ``nullValue`` as null even when quoted, so use a sentinel that no file contains.
    defaults = {
        **CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**{**defaults, **options}).csv(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read one JSON record per line; fields that are missing or do not match the schema are null."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
