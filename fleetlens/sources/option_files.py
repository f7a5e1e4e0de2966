"""Reader for server option files: ``[sections]`` of ``name = value`` lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from fleetlens.functions.columns import bind, lookup, strip
from fleetlens.operators.rows import keep_last_per_key
from fleetlens.sources.text_files import FILE_COLUMNS, TextFiles

_SETTING_LINE_PATTERN = r"\n\s*+([^#;!][^\n]*)"
_QUOTED_VALUE_PATTERN = r"""(?s)\A(['"])(.*?)\1\s*(?:#.*)?\z"""
_SIZE_PATTERN = r"(?i)\A(\d+)([KMGT])B?\z"
_SIZE_MULTIPLIERS = {unit: 1024**power for power, unit in enumerate("KMGT", start=1)}


def _unquote(value: Column) -> Column:
    bare_value = strip(substring_index(value, "#", 1))
    quoted_value = regexp_extract(value, _QUOTED_VALUE_PATTERN, 2)
    return when(value.rlike(_QUOTED_VALUE_PATTERN), quoted_value).otherwise(bare_value)


def _expand_size(value: Column) -> Column:
    amount = regexp_extract(value, _SIZE_PATTERN, 1).try_cast("decimal(24,0)")
    multiplier = lookup(
        _SIZE_MULTIPLIERS, upper(regexp_extract(value, _SIZE_PATTERN, 2))
    )
    return coalesce((amount * multiplier).cast("string"), value)


def normalize_setting(name: Column, value: Column) -> Column:
    """Replace dashes in the name with underscores, strip quotes and comments, and expand sizes."""
    name = translate(strip(substring_index(name, "#", 1)), "-", "_")
    value = bind(bind(strip(value), _unquote), _expand_size)
    return struct(name.alias("option_name"), value.alias("option_value"))


def parse_assignment(line: Column) -> Column:
    """Parse ``name = value``, or a bare name, and apply :func:`normalize_setting`."""
    return normalize_setting(
        substring_index(line, "=", 1), regexp_extract(line, "(?s)=(.*)", 1)
    )


def read_settings(files: TextFiles, section: str = "mysqld") -> DataFrame:
    """Return each server's effective settings, from the first ``section`` of its latest file.

    Names are normalized to underscores, quotes and comments are stripped, and size suffixes are
    expanded. If an option is repeated, its last occurrence is kept.
    """
    lines = regexp_extract_all("record", lit(_SETTING_LINE_PATTERN), 1)
    settings = transform(lines, parse_assignment)
    sections_df = (
        files.records(lambda line, _: line.rlike(r"\A\s*\["))
        .where(col("record").rlike(rf"\A[ \t]*\[{re.escape(section)}\]"))
        .select(*FILE_COLUMNS, "record_no", settings.alias("settings"))
    )
    # Include every file, so that a server whose latest file lacks the section gets no settings.
    candidates_df = sections_df.unionByName(files.listing(), allowMissingColumns=True)
    settings_df = (
        keep_last_per_key(
            candidates_df, ["server"], ["collected_at", "file_id", -col("record_no")]
        )
        .select("*", posexplode("settings").alias("place", "setting"))
        .select(
            "server",
            "setting.option_name",
            "cluster_name",
            "setting.option_value",
            "place",
        )
        .where(col("option_name") != "")
    )
    return keep_last_per_key(settings_df, ["server", "option_name"], ["place"]).drop(
        "place"
    )
