"""Reader for slow-query logs, where each record has header lines followed by a statement."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from fleetlens.functions.columns import regexp_extract_or_null, is_true, parse_number
from fleetlens.functions.times import parse_epoch, parse_log_time, time_bucket_start
from fleetlens.operators.rows import ParseResult, with_computed_once
from fleetlens.sources.text_files import TextFiles

_BANNER_PATTERN = r".*+(?<=started with:)|Tcp port:.*|Time +Id +Command.*"
_ADMIN_COMMAND_PREFIX = "# administrator command:"
_HEADERS_PATTERN = (
    rf"\A(?:(?!{_ADMIN_COMMAND_PREFIX})(?:#|use |SET timestamp=)[^\n]*+\n?+)*+"
)
_METRIC_LINE_PATTERN = r"(?d)\n#(?! Time:| User@Host:).*"
_ATTRIBUTE_PATTERN = (
    r"\b(?!(?:Query_time|Lock_time|Rows_sent|Rows_examined|Thread_id):)"
    r"(\w+): +(?!\w+:(?!\S))(\S+)"
)


def _is_record_start(line: Column, above: Column) -> Column:
    follows_time_header = is_true(above.startswith("# Time:"))
    return line.startswith("# Time:") | (
        line.startswith("# User@Host:") & ~follows_time_header
    )


def _extract_header(pattern: str) -> Column:
    return regexp_extract_or_null("headers", f"(?d){pattern}")


def _extract_metric(name: str) -> Column:
    return _extract_header(rf" {name}: +(\S+)")


def _extract_int_metric(name: str) -> Column:
    return _extract_metric(name).try_cast("bigint")


def _extract_attributes() -> Column:
    metric_lines = array_join(
        regexp_extract_all("headers", lit(_METRIC_LINE_PATTERN), 0), ""
    )
    return transform(
        regexp_extract_all(metric_lines, lit(_ATTRIBUTE_PATTERN), 0),
        lambda pair: struct(
            substring_index(pair, ":", 1).alias("attr"),
            substring_index(pair, " ", -1).alias("val"),
        ),
    )


def _build_event_columns() -> list[Column | str]:
    logged_at = time_bucket_start(
        parse_log_time(_extract_header(r"\n# Time: *(.*)")), timedelta(seconds=1)
    )
    return [
        "file_id",
        "record_no",
        "server",
        coalesce(
            logged_at, parse_epoch(_extract_header(r"\nSET timestamp=(\d+)"))
        ).alias("ts"),
        when(col("statement").startswith(_ADMIN_COMMAND_PREFIX), "Admin")
        .otherwise("Query")
        .alias("cmd"),
        regexp_replace("statement", r"\A# |;\s*\z", "").alias("arg"),
        _extract_header(r"\n# User@Host: *+([^\[\n]*)\[").alias("user_name"),
        _extract_header(r"\n# User@Host:.*?\] *@ *+\[?([^\s\[\]]*)").alias("host"),
        _extract_header(r"\nuse ([^;\n]*)").alias("db"),
        coalesce(_extract_int_metric("Id"), _extract_int_metric("Thread_id")).alias(
            "thread_id"
        ),
        "query_time",
        parse_number(_extract_metric("Lock_time")).alias("lock_time"),
        _extract_int_metric("Rows_sent").alias("rows_sent"),
        _extract_int_metric("Rows_examined").alias("rows_examined"),
        _extract_attributes().alias("attrs"),
    ]


def parse_slow_log(files: TextFiles) -> DataFrame:
    """Parse slow logs into query events; headers without a dedicated column go into ``attrs``.

    Records with a truncated statement or no numeric ``Query_time`` also include a rejection
    ``reason`` and the raw ``record`` text.
    """
    records_df = (
        files.without_lines(_BANNER_PATTERN)
        .records(_is_record_start)
        .where(col("record_no") > 0)
    )
    # Prepend a newline so that every header can be matched with a fast literal-prefix search.
    headers = concat(lit("\n"), regexp_extract("record", _HEADERS_PATTERN, 0))
    records_df = with_computed_once(records_df, headers=headers)
    records_df = with_computed_once(
        records_df,
        statement=substr("record", length("headers")),
        query_time=parse_number(_extract_metric("Query_time")),
    )
    reject_reason = when(
        ~col("statement").rlike(r";\s*\z"), "unterminated statement"
    ).when(col("query_time").isNull(), "no numeric Query_time")
    raw_record = when(reject_reason.isNotNull(), col("record"))
    return records_df.select(
        *_build_event_columns(),
        reject_reason.alias("reason"),
        raw_record.alias("record"),
    )


def split_events_and_rejects(parsed_df: DataFrame) -> ParseResult:
    """Split the output of :func:`parse_slow_log` into valid events and rejected records."""
    is_valid = col("reason").isNull()
    return ParseResult(
        parsed_df.where(is_valid).drop("reason", "record"),
        parsed_df.where(~is_valid).select(
            "file_id", "record_no", "server", "reason", "record"
        ),
    )


def read_slow_log(files: TextFiles) -> ParseResult:
    """Read slow logs into valid query events and rejected records."""
    return split_events_and_rejects(parse_slow_log(files))
