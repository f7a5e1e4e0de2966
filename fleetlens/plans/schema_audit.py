"""Audits of table definitions, indexes and SQL across the fleet."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.functions.columns import is_true
from fleetlens.functions.times import TimeBound, resolve_time_bound, time_literal
from fleetlens.operators import catalog, indexes
from fleetlens.operators.digest import with_query_class
from fleetlens.operators.lint import lint_statements, lint_workload
from fleetlens.operators.rows import repartition_small_scan
from fleetlens.rules.schema import column_upgrade_risks, build_table_upgrade_checks
from fleetlens.rules.statements import DESIGN_RULES, QUERY_RULES
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.sql_scripts import read_statements
from fleetlens.sources.tables import load_query_events, load_table
from fleetlens.sources.text_files import read_raw_files


def _load_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "table_catalog")


def redundant_indexes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find indexes made redundant by another index and store the statements that fix them."""
    findings = indexes.find_redundant_indexes(
        repartition_small_scan(_load_table_catalog(spark, data_dir), *indexes.TABLE_KEY)
    )
    return JobOutput(spark, out_dir).table("fixes").publish(findings).drop("statement")


def duplicate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate foreign keys within each table."""
    return indexes.find_duplicate_foreign_keys(_load_table_catalog(spark, data_dir))


def index_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the chosen indexes and unused candidates in each query class's execution plans."""
    output = JobOutput(spark, out_dir)
    events = with_query_class(load_query_events(spark, data_dir))
    access_counts = checkpoint(indexes.count_plan_accesses(events, "query_id"))
    output.table("index_alternatives").publish(
        indexes.index_alternatives(access_counts)
    )
    return output.table("index_usage").publish(indexes.index_usage(access_counts))


def index_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify indexes as required by some query, replaceable or never chosen."""
    return indexes.classify_index_roles(
        indexes.count_plan_accesses(load_query_events(spark, data_dir))
    )


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexes on queried tables that no recorded execution plan used."""
    access_counts = checkpoint(
        indexes.count_plan_accesses(load_query_events(spark, data_dir))
    )
    return indexes.find_unused_indexes(
        _load_table_catalog(spark, data_dir), access_counts
    )


def schema_upgrade_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table and column definitions that a major version upgrade may break."""
    tables = _load_table_catalog(spark, data_dir)
    return catalog.evaluate_schema_rules(
        tables, build_table_upgrade_checks(), column_upgrade_risks
    )


def find_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeBound = "2025-04-05",
    large_bytes: int = 2**30,
    stale_days: int = 90,
) -> DataFrame:
    """List tables that are large, empty, of unknown size, stale, MyISAM or suffixed with a year."""
    stale_cutoff = time_literal(resolve_time_bound(as_of) - timedelta(days=stale_days))
    predicates = {
        "large": catalog.total_bytes() >= large_bytes,
        "empty": col("row_estimate") == 0,
        "unsized": catalog.total_bytes().isNull(),
        "stale": col("updated_at") <= stale_cutoff,
        "myisam": col("engine") == "MyISAM",
        "dated": col("tbl").rlike(r"_\d{4}\z"),
    }
    return catalog.find_matching_tables(
        _load_table_catalog(spark, data_dir), predicates
    ).select(
        *indexes.TABLE_KEY,
        catalog.total_bytes().alias("total_bytes"),
        "matched_tests",
        is_true(predicates["large"] & predicates["stale"]).alias("archive_candidate"),
    )


def storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum data and index sizes per database, per server and for the whole fleet."""
    return catalog.aggregate_storage_totals(_load_table_catalog(spark, data_dir))


def sql_script_lint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    delimiter: str = ";",
) -> DataFrame:
    """Split schema scripts into statements, store them and flag design anti-patterns."""
    output = JobOutput(spark, out_dir)
    scripts = read_raw_files(spark, data_dir, "sql", raw_dir)
    statements = output.table("statements").publish(read_statements(scripts, delimiter))
    findings = lint_statements(statements, DESIGN_RULES).drop("server", "statement")
    stored_findings = output.table("findings").publish(findings)
    output.report(
        findings_by_risk=dict(stored_findings.groupBy("risk").count().collect())
    )
    return stored_findings


def workload_lint(spark: SparkSession, data_dir: str, min_risk: str = "N") -> DataFrame:
    """Count query anti-patterns in the logged workload at or above ``min_risk`` (N, L, M or H)."""
    return lint_workload(load_query_events(spark, data_dir), QUERY_RULES, min_risk)
