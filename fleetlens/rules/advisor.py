"""Advisor rules for a server's configuration. Unset options do not trigger rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, split, when

from fleetlens.functions.columns import (
    any_of,
    regexp_extract_or_null,
    fill_null,
    parse_digits,
    parse_number,
)

KIB, MIB, GIB = 1024, 1024**2, 1024**3
TRUTHY_VALUES = ("1", "on", "yes", "true")
FALSY_VALUES = ("0", "off", "no", "false")

# Maps each release series to its first production-ready version.
_FIRST_STABLE_VERSIONS = {
    (3,): (3, 23),
    (4,): (4, 1, 20),
    (5, 0): (5, 0, 37),
    (5, 1): (5, 1, 30),
    (5, 5): (5, 5, 8),
    (5, 6): (5, 6, 10),
    (5, 7): (5, 7, 9),
    (8, 0): (8, 0, 11),
}

_MAIN_RULE_NAMES = (
    "connect_timeout",
    "innodb_buffer_pool_size",
    "innodb_flush_log_at_trx_commit:relaxed",
    "innodb_force_recovery",
    "innodb_lock_wait_timeout",
    "innodb_log_buffer_size",
    "max_binlog_size",
    "max_connections",
    "port",
    "sort_buffer_size:large",
    "tmp_table_size",
)


@dataclass(frozen=True)
class AdvisorRule:
    """A configuration check with severity ``note``, ``warn`` or ``crit``.

    ``name`` is the option being checked, suffixed with ``:aspect`` if it has multiple rules.
    Build the ``fires`` predicate from :func:`text`, :func:`number`, :func:`is_on` and :func:`is_off`.
    """

    name: str
    severity: str
    fires: Column


def text(option: str) -> Column:
    """Return an option's value in lowercase."""
    return lower(col("settings")[option])


def number(option: str) -> Column:
    """Return an option's value as a decimal, or null if it is not all digits."""
    return parse_digits(col("settings")[option], "decimal(38,0)")


def is_on(option: str) -> Column:
    """Check whether a boolean option is enabled. An option set without a value counts as enabled."""
    return text(option).isin("", *TRUTHY_VALUES)


def is_off(option: str) -> Column:
    """Check whether a boolean option is disabled."""
    return text(option).isin(*FALSY_VALUES)


def _has_value(option: str) -> Column:
    return ~text(option).isin("", *FALSY_VALUES)


def _server_version() -> Column:
    version_str = regexp_extract_or_null(text("version"), r"\A\d+(\.\d+)+", 0)
    return split(version_str, r"\.").try_cast("array<int>")


def _is_early_release(version: Column) -> Column:
    return any_of(
        (version >= lit(list(series))) & (version < lit(list(first_stable)))
        for series, first_stable in _FIRST_STABLE_VERSIONS.items()
    )


def _is_binlog_enabled() -> Column:
    """Check whether the binary log is enabled; ``log_bin`` is a boolean or the log's base name."""
    return ~is_off("log_bin")


def _default_dirty_pages_pct() -> Column:
    return when(_server_version() < lit([5, 5]), 90).when(
        _server_version().isNotNull(), 75
    )


def _has_custom_auto_increment(option: str) -> Column:
    return (number(option) != 1) | (number("auto_increment_offset") != 1)


def _exceeds_heap_limit(option: str) -> Column:
    return number(option) > fill_null(number("max_heap_table_size"), 0)


# Checks of server options against known defaults and thresholds. Each entry is
# (name, severity, function that builds the predicate from the option name).
_RULE_CATALOG: tuple[tuple[str, str, Callable[[str], Column]], ...] = (
    ("auto_increment_increment", "note", _has_custom_auto_increment),
    ("concurrent_insert", "note", lambda o: text(o).isin("2", "always")),
    ("connect_timeout", "note", lambda o: number(o) > 10),
    ("debug", "crit", _has_value),
    ("delay_key_write", "warn", is_on),
    ("expire_logs_days", "warn", lambda o: _is_binlog_enabled() & (number(o) == 0)),
    ("flush", "warn", is_on),
    ("flush_time", "warn", lambda o: number(o) > 0),
    ("have_bdb", "note", is_on),
    ("init_connect", "note", _has_value),
    ("init_file", "note", _has_value),
    ("init_replica", "note", _has_value),
    ("init_slave", "note", _has_value),
    ("innodb_additional_mem_pool_size", "warn", lambda o: number(o) > 20 * MIB),
    ("innodb_buffer_pool_size", "warn", lambda o: number(o) == 128 * MIB),
    ("innodb_checksums", "warn", is_off),
    ("innodb_data_file_path", "note", lambda o: text(o).contains("autoextend")),
    ("innodb_doublewrite", "warn", is_off),
    ("innodb_fast_shutdown", "warn", lambda o: number(o) != 1),
    ("innodb_file_io_threads", "note", lambda o: number(o) != 4),
    ("innodb_flush_log_at_trx_commit:relaxed", "warn", lambda o: number(o) != 1),
    ("innodb_flush_log_at_trx_commit:off", "warn", lambda o: number(o) == 0),
    ("innodb_flush_method", "note", lambda o: text(o) != "o_direct"),
    ("innodb_force_recovery", "warn", lambda o: number(o) > 0),
    ("innodb_lock_wait_timeout", "warn", lambda o: number(o) > 50),
    (
        "innodb_locks_unsafe_for_binlog",
        "warn",
        lambda o: _is_binlog_enabled() & is_on(o),
    ),
    ("innodb_log_buffer_size", "warn", lambda o: number(o) > 64 * MIB),
    ("innodb_log_file_size", "warn", lambda o: number(o) == 48 * MIB),
    (
        "innodb_max_dirty_pages_pct",
        "note",
        lambda o: parse_number(text(o)) < _default_dirty_pages_pct(),
    ),
    ("innodb_support_xa", "warn", lambda o: _is_binlog_enabled() & is_off(o)),
    ("key_buffer_size", "warn", lambda o: number(o) == 8 * MIB),
    ("large_pages", "note", is_on),
    ("locked_in_memory", "note", is_on),
    ("log_bin", "warn", is_off),
    ("log_output", "warn", lambda o: text(o).contains("table")),
    ("log_warnings:off", "note", lambda o: number(o) == 0),
    ("log_warnings:terse", "note", lambda o: number(o) == 1),
    ("low_priority_updates", "note", is_on),
    ("max_binlog_size", "note", lambda o: number(o) < GIB),
    ("max_connect_errors", "note", lambda o: number(o) == 10),
    ("max_connections", "warn", lambda o: number(o) > 1000),
    ("max_relay_log_size", "note", lambda o: number(o).between(1, GIB - 1)),
    ("myisam_recover_options", "warn", lambda o: text(o).isin("off", "default")),
    ("myisam_repair_threads", "note", lambda o: number(o) > 1),
    ("old_passwords", "warn", is_on),
    ("optimizer_prune_level", "warn", lambda o: number(o) < 1),
    ("port", "note", lambda o: number(o) != 3306),
    ("query_cache_size:enabled", "note", lambda o: number(o) != 0),
    ("query_cache_size:large", "note", lambda o: number(o) > 128 * MIB),
    ("query_cache_size:huge", "warn", lambda o: number(o) > 512 * MIB),
    ("read_buffer_size:changed", "note", lambda o: number(o) != 128 * KIB),
    ("read_buffer_size:large", "warn", lambda o: number(o) > 8 * MIB),
    ("read_rnd_buffer_size:changed", "note", lambda o: number(o) != 256 * KIB),
    ("read_rnd_buffer_size:large", "warn", lambda o: number(o) > 4 * MIB),
    ("relay_log_space_limit", "warn", lambda o: number(o) > 0),
    ("replica_net_timeout", "warn", lambda o: number(o) > 60),
    ("replica_skip_errors", "crit", _has_value),
    ("slave_net_timeout", "warn", lambda o: number(o) > 60),
    ("slave_skip_errors", "crit", _has_value),
    ("sort_buffer_size:changed", "note", lambda o: number(o) != 2_097_144),
    ("sort_buffer_size:large", "note", lambda o: number(o) > 4 * MIB),
    ("sql_notes", "note", is_off),
    ("storage_engine", "note", lambda o: _has_value(o) & (text(o) != "innodb")),
    ("sync_binlog", "warn", lambda o: _is_binlog_enabled() & (number(o) != 1)),
    ("sync_frm", "warn", is_off),
    ("tmp_table_size", "note", _exceeds_heap_limit),
    ("tx_isolation:changed", "note", lambda o: text(o) != "repeatable-read"),
    (
        "tx_isolation:rare",
        "warn",
        lambda o: ~text(o).isin("repeatable-read", "read-committed"),
    ),
    ("version:early", "warn", lambda _: _is_early_release(_server_version())),
    ("version:end_of_life", "note", lambda _: _server_version() < lit([8, 0])),
)


def _get_option_name(rule_name: str) -> str:
    return rule_name.partition(":")[0]


def get_all_rules() -> list[AdvisorRule]:
    """Return every rule in the catalog."""
    return [
        AdvisorRule(name, level, check(_get_option_name(name)))
        for name, level, check in _RULE_CATALOG
    ]


def get_main_rules() -> list[AdvisorRule]:
    """Return the numeric rules that most often require action, each named after its option."""
    return [
        AdvisorRule(_get_option_name(name), level, check(_get_option_name(name)))
        for name, level, check in _RULE_CATALOG
        if name in _MAIN_RULE_NAMES
    ]
