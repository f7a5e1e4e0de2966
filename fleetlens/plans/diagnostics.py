"""Jobs that analyze the dumps, packet captures and traces collected to troubleshoot a server."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetlens.functions.search import matches_words
from fleetlens.operators import host_activity
from fleetlens.operators.concurrency import compute_load_per_interval
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import append_new_rows
from fleetlens.sources.app_log import read_app_log
from fleetlens.sources.disk_samples import read_disk_samples
from fleetlens.sources.engine_status import (
    DEADLOCK_KEY,
    read_deadlocks,
    read_foreign_key_errors,
)
from fleetlens.sources.listings import read_listings
from fleetlens.sources.packets import read_tcp_requests
from fleetlens.sources.process_traces import read_file_syscalls, read_stacks
from fleetlens.sources.tables import load_query_events
from fleetlens.sources.text_files import load_collected_files, read_raw_files


def deadlock_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Append deadlocks from engine status dumps to a table, deduplicated by transaction."""
    deadlocks = read_deadlocks(read_raw_files(spark, data_dir, "status", raw_dir))
    return append_new_rows(
        deadlocks, JobOutput(spark, out_dir).path("deadlocks"), DEADLOCK_KEY
    )


def deadlock_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables and query fingerprints that deadlock most, with each query's call count."""
    deadlocks = read_deadlocks(load_collected_files(spark, data_dir, "status"))
    return host_activity.find_deadlock_hotspots(
        deadlocks, load_query_events(spark, data_dir)
    )


def foreign_key_error_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of distinct foreign key errors and the number of dumps containing each."""
    output = JobOutput(spark, out_dir)
    parsed_errors = read_foreign_key_errors(
        load_collected_files(spark, data_dir, "status")
    )
    occurrences = append_new_rows(
        parsed_errors, output.path("sightings"), parsed_errors.columns
    )
    errors = occurrences.groupBy("server", "ts", "error_text").agg(
        count("*").alias("dumps")
    )
    return output.table("errors").publish(errors)


def tcp_request_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    port: int = 3306,
) -> DataFrame:
    """Load packet captures into a table of requests with their response times."""
    requests = read_tcp_requests(read_raw_files(spark, data_dir, "tcp", raw_dir), port)
    return JobOutput(spark, out_dir).table("requests").publish(requests)


def tcp_concurrency(
    spark: SparkSession, data_dir: str, interval_seconds: int = 10
) -> DataFrame:
    """Compute throughput, busy time and concurrency per capture and interval to locate stalls."""
    requests = read_tcp_requests(load_collected_files(spark, data_dir, "tcp"))
    return compute_load_per_interval(requests, timedelta(seconds=interval_seconds))


def disk_io_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Compute throughput, latency and load per device and interval from raw disk counters.

    Also publishes the same metrics aggregated per device (over the whole recording) and per
    sample time.
    """
    output = JobOutput(spark, out_dir)
    samples = read_disk_samples(read_raw_files(spark, data_dir, "disk", raw_dir))
    deltas = checkpoint(host_activity.compute_disk_deltas(samples))
    output.table("per_device").publish(
        host_activity.compute_disk_metrics_per_device(deltas)
    )
    output.table("per_sample").publish(
        host_activity.aggregate_disk_metrics_per_sample(deltas)
    )
    return host_activity.compute_disk_metrics(deltas)


def status_counter_deltas(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Compute each status counter's delta and rate between a server's status snapshots."""
    files = read_raw_files(spark, data_dir, "counters", raw_dir)
    variables = read_listings(files, ["Variable_name", "Value"])
    return host_activity.compute_counter_deltas(variables, files.listing())


def stack_profile(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (0, 2)
) -> DataFrame:
    """Count identical call stacks across the fleet's thread dumps to show where servers wait."""
    return host_activity.count_stacks(
        read_stacks(load_collected_files(spark, data_dir, "stacks")), depths
    )


def file_io_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traced servers' I/O time and bytes by file and system call."""
    return host_activity.aggregate_io_by_file(
        read_file_syscalls(load_collected_files(spark, data_dir, "syscalls"))
    )


def app_log_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    level: str = "ERROR",
    keywords: Sequence[str] = ("timeout", "deadlock"),
    none: Sequence[str] = ("retry",),
) -> DataFrame:
    """Search application logs for entries at ``level`` that contain any of ``keywords``.

    Entries containing a word in ``none`` are excluded. Lines that are not JSON objects are
    quarantined.
    """
    key_columns = ["file_id", "line_no"]
    entries = read_app_log(read_raw_files(spark, data_dir, "app", raw_dir))
    is_malformed = col("unreadable").isNotNull()
    is_match = (col("level") == level) & matches_words("message", keywords, none=none)
    filtered = checkpoint(entries.where(is_malformed | is_match))
    rejected = filtered.where(is_malformed).select(
        *key_columns, "server", col("unreadable").alias("line")
    )
    append_new_rows(
        rejected, JobOutput(spark, out_dir).path("rejected"), [*key_columns, "line"]
    )
    return filtered.where(~is_malformed).selectExpr(
        *key_columns,
        "timestamp AS ts",
        "service",
        "message",
        "error AS error_text",
        "duration_ms",
    )
