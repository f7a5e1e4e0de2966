"""Jobs that ingest and analyze the fleet's configuration settings.

The drift and advice jobs read option files by default. Given ``settings_dir``, they instead read
one ``kind`` of settings from the table written there by :func:`variable_dump_ingest`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetlens.operators.cluster import get_latest_versions
from fleetlens.operators.configuration import (
    evaluate_config_rules,
    detect_baseline_drift,
    detect_option_file_drift,
)
from fleetlens.rules.advisor import AdvisorRule, get_all_rules, get_main_rules
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import VersionedTable
from fleetlens.sources.cluster_log import read_cluster_log
from fleetlens.sources.option_files import read_settings
from fleetlens.sources.text_files import load_collected_files, read_raw_files
from fleetlens.sources.variable_dumps import (
    DUMP_KINDS,
    read_variable_dumps,
    explode_provider_options,
)

_SETTINGS_DUMPS = "settings_files"


def _load_settings(
    spark: SparkSession, data_dir: str, settings_dir: str | None, kind: str
) -> DataFrame:
    if settings_dir:
        return (
            VersionedTable(spark, settings_dir)
            .read()
            .where(col("kind") == kind)
            .drop("kind")
        )
    return read_settings(load_collected_files(spark, data_dir, "cnf"))


def config_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Load each server's latest option file into one table of effective settings."""
    settings = read_settings(read_raw_files(spark, data_dir, "cnf", raw_dir))
    return JobOutput(spark, out_dir).table("settings").publish(settings)


def variable_dump_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    kinds: Sequence[str] = DUMP_KINDS,
) -> DataFrame:
    """Load variable listings, server help output and printed defaults into one table of settings.

    ``raw_dir`` must contain a subdirectory for each entry in ``kinds``.
    """

    def read_dumps(kind: str) -> DataFrame:
        kind_dir = raw_dir and f"{raw_dir}/{kind}"
        settings = read_variable_dumps(
            read_raw_files(spark, data_dir, kind, kind_dir, _SETTINGS_DUMPS), kind
        )
        return settings.select("server", lit(kind).alias("kind"), *settings.columns[1:])

    settings = reduce(DataFrame.unionByName, map(read_dumps, kinds))
    return JobOutput(spark, out_dir).table("settings").publish(settings)


def config_runtime_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runtime settings that differ from the option file and would change on restart."""
    file_settings = read_settings(
        load_collected_files(spark, data_dir, "cnf", _SETTINGS_DUMPS)
    )
    runtime_settings = read_variable_dumps(
        load_collected_files(spark, data_dir, "variables", _SETTINGS_DUMPS), "variables"
    )
    normalized_settings = file_settings.replace("", "ON", "option_value")
    return detect_option_file_drift(
        explode_provider_options(normalized_settings), runtime_settings
    )


def config_drift(
    spark: SparkSession,
    data_dir: str,
    settings_dir: str | None = None,
    kind: str = "variables",
) -> DataFrame:
    """Detect configuration drift between servers in the same cluster."""
    return detect_baseline_drift(
        checkpoint(_load_settings(spark, data_dir, settings_dir, kind))
    )


def config_advice(
    spark: SparkSession,
    data_dir: str,
    extra_rules: Sequence[AdvisorRule] = (),
    settings_dir: str | None = None,
    kind: str = "variables",
) -> DataFrame:
    """Check every server against the main numeric advisor rules and any ``extra_rules``."""
    return evaluate_config_rules(
        _load_settings(spark, data_dir, settings_dir, kind),
        [*get_main_rules(), *extra_rules],
    )


def config_advice_all_rules(
    spark: SparkSession,
    data_dir: str,
    settings_dir: str | None = None,
    kind: str = "variables",
) -> DataFrame:
    """Check every server against the full advisor rule catalog.

    Option files do not include the server version, so it is taken from the latest logged startup.
    """
    settings = _load_settings(spark, data_dir, settings_dir, kind)
    if settings_dir:
        return evaluate_config_rules(settings, get_all_rules())
    versions = get_latest_versions(
        read_cluster_log(load_collected_files(spark, data_dir, "cluster"))
    ).select(
        "server",
        lit("version").alias("option_name"),
        col("version").alias("option_value"),
    )
    settings = settings.where(col("option_name") != "version")
    return evaluate_config_rules(
        settings.unionByName(versions, allowMissingColumns=True), get_all_rules()
    )
