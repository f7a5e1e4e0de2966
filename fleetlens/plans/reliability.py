"""Jobs that analyse traces, service levels, incidents and changelog retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import HOUR
from fleetlens.operators import reliability, traces
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.incidents import parse_incidents, read_incidents
from fleetlens.sources.tables import load_table
from fleetlens.sources.text_files import load_collected_bodies, unpack_collected_files


def _load_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trace_spans")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.spans_to_requests(_load_spans(spark, data_dir)).distinct()


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spans into traces with root span, duration, error flag and slowest child."""
    return traces.summarise_traces(_load_spans(spark, data_dir))


def span_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's root and depth, and flag spans with a failed ancestor."""
    return traces.compute_span_depths(_load_spans(spark, data_dir))


def span_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile duration per service and operation."""
    return traces.estimate_latency(_load_spans(spark, data_dir), [50, 95, 99])


def slo_report(
    spark: SparkSession, data_dir: str, objective: float = 0.999
) -> DataFrame:
    """Report each service's daily availability and error budget, over 30 days and the month."""
    return reliability.compute_service_levels(
        _load_requests(spark, data_dir), objective
    )


def burn_rate_alerts(
    spark: SparkSession, data_dir: str, objective: float = 0.999
) -> DataFrame:
    """List the minutes in which a service's error budget burn rate would trigger an alert."""
    return reliability.evaluate_burn_rate_alerts(
        _load_requests(spark, data_dir), objective
    )


def incident_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Load raw incident CSV exports into a cleaned table and quarantine malformed records."""
    output = JobOutput(spark, out_dir)
    incidents, rejected = read_incidents(
        spark, raw_dir or unpack_collected_files(spark, data_dir, "incidents")
    )
    output.table("rejected").publish(rejected)
    return output.table("incidents").publish(incidents)


def incident_metrics(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Report incident frequency and time to detect, mitigate and resolve."""
    if raw_dir:
        incidents, _ = read_incidents(spark, raw_dir)
    else:
        incidents, _ = parse_incidents(
            load_collected_bodies(spark, data_dir, "incidents")
        )
    return reliability.compute_incident_statistics(incidents)


def changelog_summary(
    spark: SparkSession, data_dir: str, recent_hours: int = 240
) -> DataFrame:
    """Summarise retained history and recent traffic per changelog partition."""
    messages = load_table(spark, data_dir, "order_messages")
    return reliability.summarise_log_retention(messages, recent_hours * HOUR)
