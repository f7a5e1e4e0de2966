"""Host activity metrics: disk I/O, status counters, call stacks, file I/O and deadlocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    try_divide,
    when,
    zip_with,
)

from fleetlens.functions.columns import (
    all_of,
    is_true,
    fill_null,
    parse_digits,
    divide_or_zero,
)
from fleetlens.functions.times import DAY, seconds_between
from fleetlens.operators.digest import deduplicate_events, with_query_class
from fleetlens.operators.ordered import Ordering, previous_row, with_running_measures
from fleetlens.session import checkpoint
from fleetlens.sources.disk_samples import COUNTERS

_SECTOR_BYTES = 512


def compute_disk_deltas(samples: DataFrame) -> DataFrame:
    """Replace each device's counters with deltas over the ``seconds`` since its previous sample.

    Samples are dropped if the timestamp did not advance or a counter was reset.
    """
    previous_sample = previous_row("ts", *COUNTERS, "more")
    deltas = {name: col(name) - col("before")[name] for name in COUNTERS}
    no_counter_reset = all_of(
        col(name) >= 0 for name in COUNTERS if name != "in_progress"
    )
    extra_counter_reset = array_max(
        zip_with("more", "before.more", lambda current, previous: current < previous)
    )
    return (
        with_running_measures(
            samples, Ordering.by_line("device"), before=previous_sample
        )
        .withColumns({**deltas, "seconds": seconds_between("before.ts", "ts")})
        .where((col("seconds") > 0) & no_counter_reset & ~is_true(extra_counter_reset))
        .drop("before", "more")
    )


def compute_disk_metrics(deltas: DataFrame) -> DataFrame:
    """Convert counter deltas to throughput, request size, latency and utilisation metrics."""
    seconds = col("seconds")
    completed = col("reads") + col("writes")
    merged = col("reads_merged") + col("writes_merged")
    requests = completed + merged
    io_ms = col("ms_reading") + col("ms_writing")
    service_ms = try_divide("ms_busy", requests)
    queue_ms = try_divide("ms_weighted", requests + col("in_progress")) - service_ms
    metrics = {
        "iops": completed / seconds,
        "read_mb_s": col("sectors_read") * _SECTOR_BYTES / 2**20 / seconds,
        "write_mb_s": col("sectors_written") * _SECTOR_BYTES / 2**20 / seconds,
        "read_kb": divide_or_zero(col("sectors_read") * _SECTOR_BYTES / 2**10, "reads"),
        "merge_pct": divide_or_zero(100 * merged, requests),
        "response_ms": divide_or_zero(io_ms, requests),
        "concurrency": io_ms / (1000 * seconds),
        "busy_pct": 100 * col("ms_busy") / (1000 * seconds),
        "service_ms": fill_null(service_ms, 0.0),
        "queue_ms": fill_null(queue_ms, 0.0),
    }
    return deltas.withColumns(metrics).drop("seconds", *COUNTERS)


def _aggregate_disk_metrics(
    deltas: DataFrame, group_col: str, seconds_agg: Column
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in COUNTERS]
    totals = deltas.groupBy("file_id", "server", group_col).agg(
        *sums, seconds_agg.alias("seconds")
    )
    return compute_disk_metrics(totals)


def compute_disk_metrics_per_device(deltas: DataFrame) -> DataFrame:
    """Compute disk metrics for each device over its entire recording."""
    return _aggregate_disk_metrics(deltas, "device", F.sum("seconds"))


def aggregate_disk_metrics_per_sample(deltas: DataFrame) -> DataFrame:
    """Aggregate disk metrics per sample time; ``busy_pct`` is summed across devices."""
    return _aggregate_disk_metrics(deltas, "ts", avg("seconds"))


def compute_counter_deltas(variables: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each numeric status variable's delta from the server's previous snapshot.

    ``variables`` holds the listing rows and ``files`` lists the snapshot files. Non-empty files
    are deduplicated by server and collection time, keeping the highest ``file_id``. ``per_day`` is
    the mean daily rate since server startup.
    """
    snapshots = (
        files.where(~col("is_empty"))
        .groupBy("server", "collected_at")
        .agg(F.max("file_id").alias("file_id"))
    )
    series_keys = ["server", "variable_name"]
    readings = checkpoint(
        variables.join(snapshots.select("file_id"), "file_id", "left_semi")
        .withColumns(
            {"variable_name": col("Variable_name"), "reading": parse_digits("Value")}
        )
        .where(col("reading").isNotNull())
        .groupBy(*series_keys, "collected_at")
        .agg(max_by("reading", "line_no").alias("reading"))
    )
    uptimes = readings.where(col("variable_name") == "Uptime").select(
        "server", "collected_at", col("reading").alias("uptime")
    )
    ordering = Ordering.by_time(series_keys, "collected_at", block=DAY)
    delta = col("reading") - col("before.reading")
    elapsed_seconds = seconds_between("before.collected_at", "collected_at")
    return (
        with_running_measures(
            readings, ordering, before=previous_row("collected_at", "reading")
        )
        .join(uptimes, ["server", "collected_at"], "left")
        .select(
            *readings.columns,
            delta.alias("delta"),
            try_divide(delta, elapsed_seconds).alias("per_second"),
            try_divide(col("reading") * DAY.total_seconds(), "uptime").alias("per_day"),
        )
    )


def count_stacks(threads: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Count identical call stacks, truncated to each of the ``depths``; 0 means the full stack."""
    depth = col("max_frames")
    frames = when(depth == 0, col("frames")).otherwise(F.slice("frames", 1, depth))
    return (
        threads.withColumn("max_frames", explode(lit(list(depths))))
        .groupBy("max_frames", array_join(frames, ",").alias("stack_text"))
        .agg(count("*").alias("threads"), count_distinct("server").alias("servers"))
    )


def aggregate_io_by_file(syscalls: DataFrame) -> DataFrame:
    """Aggregate calls, bytes and seconds per server, file and system call family."""
    bytes_transferred = when(
        (col("family") != "open") & (col("result") > 0), col("result")
    )
    return syscalls.groupBy("server", "file_name", "family").agg(
        count("*").alias("calls"),
        fill_null(F.sum(bytes_transferred), 0).alias("total_bytes"),
        fill_null(F.sum("seconds"), 0.0).alias("total_seconds"),
    )


def find_deadlock_hotspots(deadlocks: DataFrame, events: DataFrame) -> DataFrame:
    """Count deadlocks per table and query class, along with the class's total logged calls."""
    call_counts = (
        deduplicate_events(with_query_class(events), "query_id")
        .groupBy("query_id")
        .agg(count("*").alias("logged_calls"))
    )
    hotspots = (
        with_query_class(deadlocks, "query_text")
        .groupBy("db", "tbl", "query_id")
        .agg(
            count("*").alias("transactions"),
            count_if("victim").alias("victims"),
            count_distinct("server").alias("servers"),
            F.max("ts").alias("last_seen"),
        )
    )
    return hotspots.join(call_counts, "query_id", "left").select(
        *hotspots.columns, fill_null("logged_calls", 0).alias("logged_calls")
    )
