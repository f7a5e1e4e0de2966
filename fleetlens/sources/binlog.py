"""Reader for text dumps of binary logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace, replace

from fleetlens.functions.columns import regexp_extract_or_null, strip
from fleetlens.functions.times import LOG_TIMESTAMP_PATTERN, parse_log_time
from fleetlens.operators.rows import extract_regex_groups, with_computed_once
from fleetlens.sources.text_files import TextFiles

_DELIMITER = "/*!*/;"
_EVENT_PATTERN = (
    rf"# at (\d+).*\n#({LOG_TIMESTAMP_PATTERN}) +server id +(\d+) +end_log_pos +(\d+)[ \t]+"
    r"(?:CRC32 0x\w+[ \t]+)?(Query|Xid)\b(.*)\n((?s).*)"
)
_EVENT_FIELDS = ("offset", "stamp", "origin", "end", "event_type", "details", "text")
_SESSION_SETUP_PATTERN = r"\A(?:(?:use |SET )[^\n]*+\n?+)*+"


def read_binlog(files: TextFiles) -> DataFrame:
    """Extract the statements of Query and Xid events with their log positions."""

    def extract_detail(prefix_pattern: str, data_type: str = "bigint") -> Column:
        return regexp_extract_or_null("details", prefix_pattern + r"(\d+)").try_cast(
            data_type
        )

    def remove_delimiters(text: Column) -> Column:
        return strip(replace(text, lit(_DELIMITER)))

    records_df = files.records(lambda line, _: line.rlike(r"\A# at \d+\s*\z"))
    text = regexp_replace("text", r"(?smd)^DELIMITER\b.*", "")
    events_df = with_computed_once(
        extract_regex_groups(records_df, "record", _EVENT_PATTERN, _EVENT_FIELDS),
        ts=parse_log_time("stamp"),
        arg=remove_delimiters(regexp_replace(text, _SESSION_SETUP_PATTERN, "")),
    )
    raw_db = regexp_extract_or_null(
        regexp_extract("text", _SESSION_SETUP_PATTERN, 0), "(?md)^use (.*)"
    )
    return events_df.where(col("ts").isNotNull() & (col("arg") != "")).select(
        "file_id",
        col("record_no").alias("event_no"),
        col("offset").try_cast("bigint").alias("log_offset"),
        "ts",
        col("origin").try_cast("bigint").alias("server_id"),
        col("end").try_cast("bigint").alias("end_log_pos"),
        "event_type",
        extract_detail("thread_id=").alias("thread_id"),
        extract_detail("exec_time=").alias("exec_time"),
        extract_detail("error_code=", "int").alias("error_code"),
        extract_detail(r"\A *= *").alias("xid"),
        replace(remove_delimiters(raw_db), lit("`")).alias("db"),
        "arg",
    )
