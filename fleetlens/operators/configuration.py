"""Configuration drift and rule checks over fleet settings, with one row per server and option."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lower,
    map_from_entries,
    map_zip_with,
    min_by,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from fleetlens.functions.columns import lookup, true_condition_names, parse_number
from fleetlens.operators.skew import with_group_totals
from fleetlens.rules.advisor import FALSY_VALUES, TRUTHY_VALUES, AdvisorRule

# Options that differ between healthy servers or have no effect.
IGNORED_OPTIONS = (
    "date_format",
    "datetime_format",
    "time_format",
    "timestamp",
    "ft_stopword_file",
)
# File path options; relative paths are resolved against the data directory.
_FILE_OPTIONS = (
    "general_log_file",
    "log_error",
    "pid_file",
    "slow_query_log_file",
    "socket",
)


def _collect_settings_per_server(settings: DataFrame, *extra_keys: str) -> DataFrame:
    """Collect each server's options into a ``settings`` map, bounded by one config file's size."""
    entries = collect_list(struct("option_name", "option_value"))
    return settings.groupBy("server", *extra_keys).agg(
        map_from_entries(entries).alias("settings")
    )


def _normalize_value(column: str) -> Column:
    """Convert an option value to canonical form so that equivalent values compare equal."""
    datadir = when(col("option_name") == "datadir", regexp_replace(column, r"/\z", ""))
    text = lower(coalesce(datadir, column))
    sorted_csv = array_join(sort_array(split(text, ",")), ",")
    return (
        when(text.isin(*TRUTHY_VALUES), "1")
        .when(text.isin(*FALSY_VALUES), "0")
        .otherwise(sorted_csv)
    )


def _are_equivalent(left_col: str, right_col: str) -> Column:
    is_numeric = col("option_name") == "long_query_time"
    numbers_equal = when(is_numeric, parse_number(left_col) == parse_number(right_col))
    return coalesce(
        numbers_equal, _normalize_value(left_col) == _normalize_value(right_col)
    )


def _with_normalized_paths(settings: DataFrame, side: str) -> DataFrame:
    """Add the path-normalized value as column ``side`` and keep the raw one as ``<side>_value``."""
    name = col("option_name")
    value = col("option_value")
    directory = regexp_replace(value, r"/\z", "")
    datadir_value = when((name == "datadir") & (value != ""), directory)
    datadir = F.max(datadir_value).over(Window.partitionBy("server"))
    path_in_datadir = concat(datadir, lit("/"), regexp_replace(value, r"\A\./", ""))
    resolved_path = when(name.endswith("dir"), directory).when(
        name.isin(*_FILE_OPTIONS) & value.rlike(r"\A[^/]"), path_in_datadir
    )
    return settings.withColumn(side, coalesce(resolved_path, value)).withColumnRenamed(
        "option_value", f"{side}_value"
    )


def detect_option_file_drift(
    file_settings: DataFrame, running_settings: DataFrame
) -> DataFrame:
    """Return the options whose running value differs from the option file after normalization."""
    name = col("option_name")
    joined = _with_normalized_paths(file_settings, "file").join(
        _with_normalized_paths(running_settings.drop("cluster_name"), "running"),
        ["server", "option_name"],
    )
    # A server reports log_bin only as on or off, and may report an empty path for log_error and
    # secure_file_priv.
    is_off = _normalize_value("file").isin("", "0") | _normalize_value("running").isin(
        "", "0"
    )
    both_binlog_enabled = (name == "log_bin") & ~is_off
    is_unreported = name.isin("log_error", "secure_file_priv") & (
        col("running_value") == ""
    )
    is_match = _are_equivalent("file", "running") | both_binlog_enabled | is_unreported
    return joined.where(~name.isin(*IGNORED_OPTIONS) & ~is_match).select(
        "server", "option_name", "cluster_name", "file_value", "running_value"
    )


def detect_baseline_drift(
    settings: DataFrame, ignore: Sequence[str] = IGNORED_OPTIONS
) -> DataFrame:
    """Compare each server's normalized settings with its cluster's baseline server.

    The baseline is the first server by name. ``finding`` is ``differs``, ``missing`` (set only on
    the baseline) or ``extra``.
    """
    servers = with_group_totals(
        _collect_settings_per_server(
            settings.where(~col("option_name").isin(*ignore)), "cluster_name"
        ),
        ["cluster_name"],
        baseline_server=F.min("server"),
        baseline=min_by("settings", "server"),
    )
    value_pairs = map_zip_with(
        "baseline",
        "settings",
        lambda _, expected, actual: struct(
            expected.alias("baseline_value"), actual.alias("server_value")
        ),
    )
    keys = ["server", "option_name", "cluster_name", "baseline_server"]
    options = servers.select("*", explode(value_pairs).alias("option_name", "values"))
    compared = options.select(*keys, "values.*")

    is_match = _are_equivalent("baseline_value", "server_value")
    finding = (
        when(col("server_value").isNull(), "missing")
        .when(col("baseline_value").isNull(), "extra")
        .when(~is_match, "differs")
    )
    return compared.where(finding.isNotNull()).select(
        *keys, finding.alias("finding"), "baseline_value", "server_value"
    )


def evaluate_config_rules(
    settings: DataFrame, rules: Sequence[AdvisorRule]
) -> DataFrame:
    """Return one row per server and triggered rule, with the value of the rule's option."""
    triggered_rules = true_condition_names({rule.name: rule.fires for rule in rules})
    return (
        _collect_settings_per_server(settings)
        .withColumn("rule_name", explode(triggered_rules))
        .select(
            "server",
            "rule_name",
            lookup({rule.name: rule.severity for rule in rules}, "rule_name").alias(
                "severity"
            ),
            col("settings")[substring_index("rule_name", ":", 1)].alias("option_value"),
        )
    )
