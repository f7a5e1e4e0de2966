"""Readers for manually maintained CSV exports of incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    to_csv,
    when,
)

from fleetlens.functions.columns import parse_digits
from fleetlens.functions.times import parse_epoch, parse_log_time
from fleetlens.operators.cleaning import fill_with_median, snake_case_columns
from fleetlens.operators.rows import ParseResult
from fleetlens.session import checkpoint
from fleetlens.sources.text_files import (
    FILE_COLUMNS,
    derive_file_columns,
    create_recursive_reader,
)

_HEADER_COLUMNS = (
    "Incident Id",
    "Service",
    "Severity",
    "Started At",
    "Detected At",
    "Acknowledged At",
    "Mitigated At",
    "Resolved At",
    "Users Affected",
    "Summary",
)
_SCHEMA = ", ".join(f"`{name}` string" for name in (*_HEADER_COLUMNS, "malformed"))
_CSV_OPTIONS = {
    "escape": '"',
    "columnPruning": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+)?[^,\n]*+'
_CSV_RECORD_PATTERN = rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"\A(?:\d{{4}}-\d\d-\d\d(?: {_TIME_OF_DAY_PATTERN}|T{_TIME_OF_DAY_PATTERN}Z)|\d{{6}} [ \d]?\d:\d\d:\d\d)\z"


def _parse_time(column_name: str) -> Column:
    text = col(column_name)
    return when(text.rlike(_TIMESTAMP_PATTERN), parse_log_time(text)).when(
        text.rlike(r"\A\d+\z"), parse_epoch(text)
    )


def read_incidents(spark: SparkSession, folder: str) -> ParseResult:
    """Read the exports under ``folder`` into one typed, deduplicated table.

    Records with the wrong number of fields or no id are rejected. Unparseable timestamps become
    null. Unparseable user counts are imputed with the median and flagged in ``users_filled``.
    """
    reader = create_recursive_reader(spark).options(
        **_CSV_OPTIONS, header=True, multiLine=True
    )
    return _validate_and_cast(
        reader.csv(folder, schema=_SCHEMA).select(
            *derive_file_columns(spark, folder), "*"
        )
    )


def parse_incidents(files_df: DataFrame) -> ParseResult:
    """Parse exports from the ``body`` column of ``files_df``, as in :func:`read_incidents`."""
    text = replace("body", lit("\r\n"), lit("\n"))
    records = array_remove(regexp_extract_all(text, lit(_CSV_RECORD_PATTERN), 0), "")
    return _validate_and_cast(
        files_df.select(*FILE_COLUMNS, posexplode(records).alias("place", "record"))
        .where(col("place") > 0)
        .select(*FILE_COLUMNS, inline(array(from_csv("record", _SCHEMA, _CSV_OPTIONS))))
    )


def _validate_and_cast(raw_df: DataFrame) -> ParseResult:
    records_df = snake_case_columns(raw_df)
    fields = records_df.drop(*FILE_COLUMNS, "malformed").columns
    is_valid = col("malformed").isNull() & col("incident_id").isNotNull()

    typed_df = (
        records_df.where(is_valid)
        .select(*fields)
        .distinct()
        .withColumns(
            {name: _parse_time(name) for name in fields if name.endswith("_at")}
        )
        .withColumn("users_affected", parse_digits("users_affected", "double"))
        .select(
            *fields[:-1],
            col("users_affected").isNull().alias("users_filled"),
            "summary",
        )
    )
    raw_record = coalesce("malformed", to_csv(struct(*fields))).alias("record")
    return ParseResult(
        accepted=fill_with_median(checkpoint(typed_df), "users_affected"),
        rejected=records_df.where(~is_valid).select("file_id", "server", raw_record),
    )
