"""Erasure, encryption and redaction of personal data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from fleetlens.functions.columns import bind, is_true, fill_null
from fleetlens.functions.sql_text import fingerprint
from fleetlens.operators.ordered import Ordering, running_max, with_running_measures
from fleetlens.operators.skew import join_skewed
from fleetlens.sources.text_files import TextFiles

# Keyword patterns that mark the start of a SQL statement in a log line.
_STATEMENT_PREFIXES = (
    "CREATE (?:TABLE|VIEW)",
    "DROP (?:DATABASE|TABLE|VIEW)",
    "INSERT INTO",
    "REPLACE INTO",
    "UPDATE",
    "SET",
    "SHOW (?:TABLES|DATABASES)",
    "COMMIT",
    "LOAD DATA",
    r"SELECT\b(?=[^\n]*\bFROM\b)",
)
# Dot-separated labels ending in letters. Anchoring at a word start or the previous match's end, and
# repeating characters rather than labels, avoids slow matching and stack overflows on long words.
_HOSTNAME_PATTERN = (
    r"(?:\G|(?<![A-Za-z0-9-]))(?!\.)(?:(?![-.]\.)[A-Za-z0-9.-])*[A-Za-z0-9]\.[A-Za-z]+"
)
_HOST_OR_IP_PATTERN = _HOSTNAME_PATTERN + r"|([0-9]{1,3}\.){3}[0-9]{1,3}"


def with_erasure_flag(df: DataFrame, subjects: DataFrame, key: str) -> DataFrame:
    """Add an ``erased`` flag that is true when the row's ``key`` appears in ``subjects``."""
    erasure_keys = subjects.select(key).distinct().withColumn("_requested", lit(True))
    flagged = join_skewed(df, erasure_keys, [key], "left").select(
        *df.columns, "_requested"
    )
    return flagged.withColumn("erased", is_true(col("_requested"))).drop("_requested")


def encrypt_and_mask(df: DataFrame, column: str, key: bytes) -> DataFrame:
    """Replace a string column with ``<column>_cipher`` and ``<column>_masked``.

    Encryption uses AES-GCM with a fresh nonce per value, so equal values cannot be linked. The mask
    preserves only the length and the positions of ``@`` and ``.``. The key appears in the query
    plan, so Spark's event logs need the same protection as the key itself.
    """
    protected_columns = {
        f"{column}_cipher": aes_encrypt(col(column).cast("binary"), lit(key)),
        f"{column}_masked": regexp_replace(column, "[^@.]", "x"),
    }
    return df.withColumns(protected_columns).drop(column)


def decrypt_column(ciphertext: Column | str, key: bytes) -> Column:
    """Decrypt a column written by :func:`encrypt_and_mask`; a wrong key fails the job."""
    return aes_decrypt(ciphertext, lit(key)).cast("string")


def _entries(record: Column, prefix_pattern: str) -> Column:
    """Split a record into lines, keeping everything from the first statement line as one entry."""

    def split_leading_lines(parts: Column) -> Column:
        return concat(split(get(parts, 0), "\n"), F.slice(parts, 2, 1))

    preamble_and_statement = split(record, rf"\n(?={prefix_pattern})", 2)
    return when(record.rlike(rf"\A{prefix_pattern}"), array(record)).otherwise(
        bind(preamble_and_statement, split_leading_lines)
    )


def _parse_entries_from_bodies(bodies: DataFrame, prefix_pattern: str) -> DataFrame:
    records = TextFiles(bodies).records(lambda _, prev_line: prev_line.endswith(";"))
    return records.select(
        "*",
        posexplode(_entries(col("record"), prefix_pattern)).alias("offset", "entry"),
    ).select("file_id", (col("line_no") + col("offset")).alias("line_no"), "entry")


def _parse_entries_from_lines(lines: DataFrame, prefix_pattern: str) -> DataFrame:
    """Merge each statement's lines into one entry; other lines stay separate even without ``;``."""
    line, line_no = col("line"), col("line_no")
    annotated_lines = with_running_measures(
        lines.select("file_id", "line_no", "line"),
        Ordering.by_line(),
        opened=running_max(when(line.rlike(rf"\A{prefix_pattern}"), line_no)),
        closed=running_max(when(line.endswith(";"), line_no), include_current=False),
    )
    last_terminator_line = fill_null("closed", 0)
    entry_id = when(
        col("opened") > last_terminator_line, -last_terminator_line
    ).otherwise(line_no)
    sorted_lines = sort_array(collect_list(struct(line_no, line)))["line"]
    return (
        annotated_lines.groupBy("file_id", entry_id)
        .agg(
            F.min(line_no).alias("line_no"),
            array_join(sorted_lines, "\n").alias("entry"),
        )
        .select("file_id", "line_no", "entry")
    )


def redact_log(files: TextFiles, extra_openers: Sequence[str] = ()) -> DataFrame:
    """Replace statements with their fingerprints, and hostnames and IPs with ``hostname``.

    A statement at the start of a line extends through the next line ending in ``;`` and becomes one
    entry. The result has ``file_id``, the entry's first ``line_no`` and its ``redacted`` text.
    """
    prefix_pattern = rf"(?i:\b(?:{'|'.join([*_STATEMENT_PREFIXES, *extra_openers])})\b)"
    entries = _parse_entries_from_bodies(files.bodies, prefix_pattern)
    if files.split_lines is not None:
        entries = entries.unionByName(
            _parse_entries_from_lines(files.split_lines, prefix_pattern)
        )
    entries = entries.withColumn(
        "statement", regexp_extract("entry", rf"(?s){prefix_pattern}.*", 0)
    )
    leading_text = left("entry", length("entry") - length("statement"))
    statement_fingerprint = when(col("statement") != "", fingerprint("statement"))
    masked = regexp_replace(
        concat_ws("", leading_text, statement_fingerprint),
        _HOST_OR_IP_PATTERN,
        "hostname",
    )
    return entries.select("file_id", "line_no", masked.alias("redacted"))
