"""Reports on the fleet's query workload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.functions.columns import Predicate, as_predicate
from fleetlens.functions.times import TimeBound, in_time_range
from fleetlens.operators import digest, workload
from fleetlens.operators.paging import sort_and_limit
from fleetlens.operators.periods import compare_periods
from fleetlens.operators.rows import filter_events
from fleetlens.rules.statements import (
    READ_WRITE_SPLIT_ROUTES,
    RISKY_STATEMENT_PATTERNS,
    Route,
)
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.tables import load_query_events


def query_profile(
    spark: SparkSession,
    data_dir: str,
    top_count: int = 20,
    top_share: float = 0.95,
    since: TimeBound | None = None,
    until: TimeBound | None = None,
    where: Predicate | None = None,
) -> DataFrame:
    """Rank query fingerprints by total query time and flag the top queries and slow outliers.

    Only events in the range ``[since, until)`` that match ``where`` are included.
    """
    events_df = filter_events(load_query_events(spark, data_dir), since, until, where)
    return digest.profile(
        digest.with_query_class(digest.filter_timed_events(events_df)),
        top_count,
        top_share,
    )


def workload_period_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before_since: TimeBound | None = None,
    before_until: TimeBound = "2025-03-18 12:00",
    after_since: TimeBound | None = None,
    after_until: TimeBound | None = None,
    where: Predicate | None = None,
    sort_by: str = "impact_rank",
    limit: int | None = None,
) -> DataFrame:
    """Rank query fingerprints that appeared, disappeared, regressed or improved between two periods.

    ``after_since`` defaults to ``before_until``, which makes the periods contiguous.
    ``sort_by`` is a comma-separated list of sort columns; prefix one with ``-`` to sort descending.
    """
    events_df = load_query_events(spark, data_dir).where(as_predicate(where))
    periods = {
        "before": in_time_range("ts", before_since, before_until),
        "after": in_time_range("ts", after_since or before_until, after_until),
    }
    report_df = sort_and_limit(compare_periods(events_df, periods), sort_by, limit)
    return JobOutput(spark, out_dir).table("report").publish(report_df)


def query_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint (SQL with literals stripped) and query ID of each logged statement."""
    classified_df = digest.with_query_class(load_query_events(spark, data_dir))
    return digest.deduplicate_events(classified_df, "fingerprint", "query_id")


def workload_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event and fingerprint counts, query rate and concurrency per server and fleet-wide."""
    calls_df = digest.get_distinct_timed_events(
        load_query_events(spark, data_dir), "server", "query_id", "ts"
    )
    return digest.compute_overall_totals(calls_df)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 95th percentile and standard deviation of latency per query fingerprint."""
    calls_df = digest.get_distinct_timed_events(
        load_query_events(spark, data_dir), "query_id", "ts"
    )
    return digest.build_latency_digest(calls_df, ["query_id"]).select(
        "query_id",
        "calls",
        digest.median_time(),
        digest.p95_time(),
        digest.stddev_time(),
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each query fingerprint's calls into eight log10 latency buckets to reveal bimodality."""
    calls_df = digest.get_distinct_timed_events(
        load_query_events(spark, data_dir), "query_id"
    )
    return digest.build_decade_histogram(calls_df, ["query_id"])


def digest_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of query time, lock time, rows sent and rows examined."""
    measures = ("query_time", "lock_time", "rows_sent", "rows_examined")
    events_df = digest.deduplicate_events(
        load_query_events(spark, data_dir), "user_name", *measures
    )
    return digest.build_measure_digest(
        events_df, ["user_name"], {name: col(name) for name in measures}
    )


def workload_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the workload by statement label, such as ``SELECT orders customers``."""
    return workload.aggregate_by_label(load_query_events(spark, data_dir))


def digest_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate query time by table."""
    return workload.aggregate_cost_by_table(load_query_events(spark, data_dir))


def table_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish table-level lineage edges along with read and write counts per table."""
    output = JobOutput(spark, out_dir)
    flows_df = checkpoint(
        workload.extract_data_flows(load_query_events(spark, data_dir))
    )
    output.table("table_accesses").publish(workload.table_accesses(flows_df))
    return output.table("edges").publish(workload.build_lineage_edges(flows_df))


def attribute_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per query fingerprint by user, host, database and log flag."""
    events_df = load_query_events(spark, data_dir)
    return workload.count_attribute_values(events_df, ["user_name", "host", "db"])


def query_event_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each server's consecutive events with the same fingerprint to reveal query loops."""
    return workload.collapse_event_runs(load_query_events(spark, data_dir))


def query_routing(
    spark: SparkSession,
    data_dir: str,
    routes: Sequence[Route] = READ_WRITE_SPLIT_ROUTES,
) -> DataFrame:
    """Simulate proxy routing rules against the logged workload before they are deployed."""
    return workload.aggregate_load_by_route(load_query_events(spark, data_dir), routes)


def risky_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged statements that destroy data or change privileges."""
    return workload.flag_statements(
        load_query_events(spark, data_dir), RISKY_STATEMENT_PATTERNS
    )


def statement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank query fingerprints per database and flag full scans, disk spills and poor indexing."""
    return workload.compute_statement_counters(load_query_events(spark, data_dir))
