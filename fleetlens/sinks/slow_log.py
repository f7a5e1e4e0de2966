"""Export of query events in slow log format, for tools that replay or analyze slow logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    regexp_replace,
    replace,
    substr,
    transform,
    translate,
    url_decode,
    url_encode,
    when,
)

from fleetlens.functions.columns import is_finite, fill_null
from fleetlens.functions.sql_text import ADMIN_PREFIX
from fleetlens.functions.times import format_timestamp
from fleetlens.sources.slow_log import read_slow_log
from fleetlens.sources.text_files import TextFiles

# Matches statement lines that a parser would mistake for a header, a banner or a record boundary.
_LOG_SYNTAX_PATTERN = r"(?md)\A(?:#|use |SET timestamp=)|^(?:# Time:|# User@Host:|Tcp port:|Time +Id)|started with:$"
_PLAIN_NAME_PATTERN = r"\A[^;\n]+\z"
_RECORDS_PER_FILE = 20_000


def _format_optional_line(template: str, value: Column) -> Column:
    return when(value.isNotNull(), format_string(template, value))


def _exact_value_header(col_name: str, is_needed: Column) -> Column:
    """Build a URL-encoded header to preserve a value that the format's lack of escaping would corrupt."""
    return _format_optional_line(
        f"# Exact_{col_name}: =%s", when(is_needed, url_encode(col_name))
    )


def _format_record() -> Column:
    def finite_or_zero(col_name: str) -> Column:
        return when(is_finite(col_name), col(col_name)).otherwise(0.0)

    def sanitize_token(col_name: str) -> Column:
        return regexp_replace(fill_null(col_name, ""), r"[\s\[\]]", "_")

    arg, db = col("arg"), col("db")
    is_ambiguous = arg.rlike(_LOG_SYNTAX_PATTERN)
    statement = (
        when(is_ambiguous, concat(lit(" "), replace(arg, lit("\n"), lit(" \n "))))
        .when(arg.startswith(ADMIN_PREFIX), concat(lit("# "), arg))
        .otherwise(arg)
    )
    attr_headers = transform(
        "attrs", lambda a: concat(lit("# "), a.attr, lit(": "), a.val)
    )
    return concat_ws(
        "\n",
        _format_optional_line(
            "# Time: %s.000000Z", translate(format_timestamp("ts"), " ", "T")
        ),
        format_string(
            "# User@Host: %1$s[%1$s] @ %2$s []",
            sanitize_token("user_name"),
            sanitize_token("host"),
        ),
        _format_optional_line("# Event_id: %d", col("event_id")),
        _format_optional_line("# Thread_id: %d", col("thread_id")),
        format_string(
            "# Query_time: %.6f  Lock_time: %.6f  Rows_sent: %d  Rows_examined: %d",
            finite_or_zero("query_time"),
            finite_or_zero("lock_time"),
            fill_null("rows_sent", 0),
            fill_null("rows_examined", 0),
        ),
        _exact_value_header("arg", is_ambiguous),
        _exact_value_header("db", ~db.rlike(_PLAIN_NAME_PATTERN)),
        F.filter(
            attr_headers,
            lambda line: line.rlike(r"\A# (?!Id:|Thread_id:|Exact_)\w+: \S+\z"),
        ),
        _format_optional_line("use %s;", when(db.rlike(_PLAIN_NAME_PATTERN), db)),
        concat(statement, lit(";")),
    )


def write_slow_log(events_df: DataFrame, folder: str) -> None:
    """Write one slow log record per event in timestamp order, with its ``event_id`` as a header."""
    records_df = events_df.orderBy("ts", "event_id").select(_format_record())
    records_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(folder)


def read_exported_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_slow_log`, restoring the original ``event_id``, ``arg`` and ``db``."""

    def get_attribute(name: str) -> Column:
        return get(F.filter("attrs", lambda entry: entry["attr"] == name), 0)["val"]

    def restore_value(col_name: str) -> Column:
        return coalesce(
            url_decode(substr(get_attribute(f"Exact_{col_name}"), lit(2))), col_name
        )

    events_df = read_slow_log(TextFiles.from_folder(spark, folder)).accepted
    return events_df.withColumns(
        {
            "event_id": get_attribute("Event_id").cast("bigint"),
            "arg": restore_value("arg"),
            "db": restore_value("db"),
        }
    )
