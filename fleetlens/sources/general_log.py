"""Reader for general query logs: one entry per command, interleaved across connections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from fleetlens.functions.columns import regexp_extract_or_null, null_if_empty, strip
from fleetlens.functions.sql_text import ADMIN_PREFIX
from fleetlens.functions.times import LOG_TIMESTAMP_PATTERN, parse_log_time
from fleetlens.operators.ordered import Ordering, forward_fill, with_running_measures
from fleetlens.operators.rows import extract_regex_groups
from fleetlens.sources.text_files import TextFiles

_ENTRY_PATTERN = rf"({LOG_TIMESTAMP_PATTERN})?[ \t]+(\d+) ([A-Za-z ]+)\t"
_CONNECT_PATTERN = r"\A([^@]*)@(\S*) on\b(.*)"


def read_general_log(files: TextFiles) -> DataFrame:
    """Parse general logs into query events with a ``query_time`` of 0.

    Statements may span lines. ``db`` is forward-filled from the thread's last Connect or Init DB.
    """
    records_df = files.records(lambda line, _: line.rlike(rf"\A{_ENTRY_PATTERN}"))
    entries_df = extract_regex_groups(
        records_df,
        "record",
        _ENTRY_PATTERN + "((?s).*)",
        ["stamp", "thread", "command", "text"],
    )
    command = col("command")
    argument = substring_index("text", "\n", 1)
    is_query = command == "Query"
    is_denied = (command == "Connect") & argument.startswith("Access denied")
    login = when((command == "Connect") & ~is_denied, argument)
    target_db = when(command == "Init DB", argument).otherwise(
        regexp_extract(login, _CONNECT_PATTERN, 3)
    )
    admin_text = concat(lit(ADMIN_PREFIX), when(is_denied, argument).otherwise(command))

    events_df = entries_df.select(
        "file_id",
        "line_no",
        "server",
        parse_log_time("stamp").alias("ts"),
        col("thread").try_cast("bigint").alias("thread_id"),
        when(is_query, "Query").otherwise("Admin").alias("cmd"),
        when(is_query, col("text")).otherwise(admin_text).alias("arg"),
        regexp_extract_or_null(login, _CONNECT_PATTERN, 1).alias("user_name"),
        regexp_extract_or_null(login, _CONNECT_PATTERN, 2).alias("host"),
        strip(target_db).alias("switch_to"),
    )
    uses_db = (col("cmd") == "Query") | col("switch_to").isNotNull()
    return (
        with_running_measures(
            events_df, Ordering.by_line("thread_id"), db=forward_fill("switch_to")
        )
        .withColumns({"db": when(uses_db, null_if_empty("db")), "query_time": lit(0.0)})
        .drop("switch_to")
    )
