"""Parsers for server settings dumps: runtime variables, help output and defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    substr,
    transform,
    when,
)

from fleetlens.functions.columns import strip
from fleetlens.operators.rows import keep_last_per_key, keep_first_per_key
from fleetlens.sources.listings import read_listings
from fleetlens.sources.option_files import normalize_setting, parse_assignment
from fleetlens.sources.text_files import TextFiles

_HELP_TABLE_BODY_PATTERN = r"(?smd)^-+ -+$\n?(.*)"
_UNSET_VALUES = ("", "(No default value)")
# Options that a running server reports as OFF when they have no value in its help output.
_BOOLEAN_OPTION_PATTERN = r"\A(?:log(?!_error\z)|skip|ignore)"
_PROVIDER_OPTIONS = "wsrep_provider_options"


def _fill_unset_values(settings_df: DataFrame, default: Column) -> DataFrame:
    value = col("option_value")
    filled_value = when(value.isin(*_UNSET_VALUES), default).otherwise(value)
    return settings_df.withColumn("option_value", filled_value)


def _read_variables_dump(files: TextFiles) -> DataFrame:
    return read_listings(files, ["Variable_name", "Value"]).selectExpr(
        "file_id", "line_no", "Variable_name AS option_name", "Value AS option_value"
    )


def _read_help_dump(files: TextFiles) -> DataFrame:
    paragraphs_df = files.records(lambda line, _: strip(line) == "")
    tables_df = paragraphs_df.where(col("record").rlike(_HELP_TABLE_BODY_PATTERN))
    first_tables_df = keep_first_per_key(tables_df, ["file_id"], ["line_no"])
    lines = split(regexp_extract("record", _HELP_TABLE_BODY_PATTERN, 1), "\n")
    name, value = (regexp_extract("line", r"(?s)(\S*)(.*)", group) for group in (1, 2))
    settings_df = first_tables_df.select(
        "file_id", posexplode(lines).alias("line_no", "line")
    ).select("file_id", "line_no", inline(array(normalize_setting(name, value))))
    return _fill_unset_values(
        settings_df,
        when(col("option_name").rlike(_BOOLEAN_OPTION_PATTERN), "OFF").otherwise(""),
    )


def _read_defaults_dump(files: TextFiles) -> DataFrame:
    lines_df = files.lines().where(col("line").startswith("--"))
    setting = parse_assignment(substr("line", lit(3)))
    return _fill_unset_values(
        lines_df.select("file_id", "line_no", inline(array(setting))), lit("ON")
    )


_READERS = {
    "variables": _read_variables_dump,
    "help": _read_help_dump,
    "defaults": _read_defaults_dump,
}
DUMP_KINDS = tuple(_READERS)


def explode_provider_options(settings_df: DataFrame, *order_by: str) -> DataFrame:
    """Explode the replication provider's option list, keeping the last value of each option."""

    def build_setting(name: Column, value: Column) -> Column:
        return struct(name.alias("option_name"), value.alias("option_value"))

    name = col("option_name")
    value = col("option_value")
    provider_settings = transform(
        F.filter(split(value, ";"), lambda entry: entry.contains("=")),
        lambda entry: build_setting(*[strip(split(entry, "=", 2)[i]) for i in (0, 1)]),
    )
    is_option_list = (name == _PROVIDER_OPTIONS) & (value != "")
    exploded = posexplode(
        when(is_option_list, provider_settings).otherwise(
            array(build_setting(name, value))
        )
    )
    exploded_df = (
        settings_df.select(
            "server", "cluster_name", *order_by, exploded.alias("place", "one")
        )
        .select("*", "one.*")
        .where(name != "")
    )
    effective_df = keep_last_per_key(
        exploded_df, ["server", "option_name"], [*order_by, "place"]
    )
    return effective_df.select("server", "option_name", "cluster_name", "option_value")


def read_variable_dumps(files: TextFiles, kind: str) -> DataFrame:
    """Return each server's settings from its latest non-empty dump of a :data:`DUMP_KINDS` kind.

    Help output and defaults are normalized to match what the running server would report.
    """
    non_empty_files_df = files.listing().where(~col("is_empty"))
    latest_files_df = keep_last_per_key(
        non_empty_files_df, ["server"], ["collected_at", "file_id"]
    )
    settings_df = _READERS[kind](files).join(
        latest_files_df.drop("collected_at", "is_empty"), "file_id"
    )
    effective_df = keep_last_per_key(
        settings_df, ["server", "option_name"], ["line_no"]
    )
    return explode_provider_options(effective_df, "line_no")
