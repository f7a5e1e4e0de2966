"""Readers for storage-engine status dumps, which repeat the latest deadlock and foreign-key error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    regexp_extract,
    split,
    struct,
    when,
)

from fleetlens.functions.columns import (
    regexp_extract_or_null,
    fill_null,
    normalize_whitespace,
    strip,
)
from fleetlens.functions.times import LOG_TIMESTAMP_PATTERN, parse_log_time
from fleetlens.operators.rows import (
    keep_first_per_key,
    extract_regex_groups,
    with_computed_once,
)
from fleetlens.sources.text_files import TextFiles

DEADLOCK_KEY = ("server", "ts", "thread_id")

_SECTION_SEPARATOR_PATTERN = "-{3,}"
_THREAD_LINE_PATTERN = r"(?md)^MySQL thread id (\d+)(.*)((?s).*)"
_IP_ADDRESS_PATTERN = r"\d+\.\d+\.\d+\.\d+"
_CLIENT_PATTERN = rf"query id \d+ +(?:(?!{_IP_ADDRESS_PATTERN}\s)(\S+) +)?(?:({_IP_ADDRESS_PATTERN}) +)?(\S+)"
_LOCKED_TABLE_PATTERN = r"\btable `([^`]*)`\.`([^`]*)`"


def _extract_sections(files: TextFiles, title: str) -> DataFrame:
    """Extract ``ts`` and the remaining ``text`` from ``title`` sections that start with a timestamp."""

    def is_section_boundary(line: Column, previous_line: Column) -> Column:
        return (line == title) | (
            line.rlike(rf"\A{_SECTION_SEPARATOR_PATTERN}\z") & (previous_line != title)
        )

    pattern = (
        rf"{title}\n{_SECTION_SEPARATOR_PATTERN}\n({LOG_TIMESTAMP_PATTERN})((?s).*)"
    )
    sections_df = extract_regex_groups(
        files.records(is_section_boundary), "record", pattern, ["stamp", "text"]
    )
    return with_computed_once(sections_df, ts=parse_log_time("stamp")).where(
        col("ts").isNotNull()
    )


def read_foreign_key_errors(files: TextFiles) -> DataFrame:
    """Return each dump's foreign-key error as ``file_id``, ``server``, ``ts`` and ``error_text``."""
    sections_df = _extract_sections(files, "LATEST FOREIGN KEY ERROR")
    return sections_df.select(
        "file_id", "server", "ts", strip("text").alias("error_text")
    ).distinct()


def _extract_deadlock_transactions(files: TextFiles) -> DataFrame:
    """Return each deadlock transaction ``block`` with its lock blocks, matched by transaction number."""

    def find_lock_block(heading: str) -> Column:
        prefix = concat(lit("*** "), "number", lit(f" {heading}"))
        return get(F.filter("blocks", lambda block: block.startswith(prefix)), 0)

    blocks_df = (
        _extract_sections(files, "LATEST DETECTED DEADLOCK")
        .withColumn("blocks", split("text", r"\n(?=\*\*\* )"))
        .withColumn("block", explode("blocks"))
        .withColumn(
            "number",
            regexp_extract_or_null("block", r"\A\*\*\* (\(\d+\)) TRANSACTION:"),
        )
        .where(col("number").isNotNull())
    )
    return with_computed_once(
        blocks_df,
        thread_id=regexp_extract_or_null("block", _THREAD_LINE_PATTERN).try_cast(
            "bigint"
        ),
        awaited=find_lock_block("WAITING FOR"),
        held=find_lock_block("HOLDS"),
    )


def read_deadlocks(files: TextFiles) -> DataFrame:
    """Return deduplicated deadlock transactions with the awaited lock, falling back to the held lock."""

    def extract_client_field(group: int) -> Column:
        return regexp_extract(
            regexp_extract("block", _THREAD_LINE_PATTERN, 2), _CLIENT_PATTERN, group
        )

    def extract_lock_field(pattern: str, group: int = 1) -> Column:
        return fill_null(
            regexp_extract(coalesce("awaited", "held"), pattern, group), ""
        )

    wait_hold = when(col("awaited").isNotNull(), "w").when(col("held").isNotNull(), "h")
    rollback_marker = concat(lit("*** WE ROLL BACK TRANSACTION "), "number")
    transactions_df = _extract_deadlock_transactions(files).where(
        col("thread_id").isNotNull()
    )
    deadlocks_df = transactions_df.select(
        *DEADLOCK_KEY,
        regexp_extract_or_null("block", r"\nTRANSACTION (\d+),")
        .try_cast("bigint")
        .alias("txn_id"),
        regexp_extract_or_null("block", r"ACTIVE (\d+) sec")
        .try_cast("bigint")
        .alias("txn_time"),
        extract_client_field(3).alias("user_name"),
        extract_client_field(1).alias("host"),
        extract_client_field(2).alias("ip"),
        extract_lock_field(_LOCKED_TABLE_PATTERN, 1).alias("db"),
        extract_lock_field(_LOCKED_TABLE_PATTERN, 2).alias("tbl"),
        extract_lock_field(r" index `?(.*?)`? of +table ").alias("idx"),
        extract_lock_field(r"\n(RECORD|TABLE) LOCK").alias("lock_type"),
        extract_lock_field(r"lock[_ ]mode (\S+)").alias("lock_mode"),
        wait_hold.otherwise("").alias("wait_hold"),
        col("text").contains(rollback_marker).alias("victim"),
        normalize_whitespace(regexp_extract("block", _THREAD_LINE_PATTERN, 3)).alias(
            "query_text"
        ),
        struct("file_id", "record_no", "number").alias("seen_in"),
    )
    return keep_first_per_key(deadlocks_df, DEADLOCK_KEY, ["seen_in"]).drop("seen_in")
