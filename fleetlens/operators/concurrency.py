"""Load metrics over time, computed from request start and end times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    var_pop,
    when,
)

from fleetlens.functions.columns import floor_div, fill_null, divide_or_zero
from fleetlens.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    micros,
)
from fleetlens.operators.ordered import Ordering, running_max, with_running_measures
from fleetlens.operators.quantiles import compute_exact_quantiles, rounded_rank_quantile
from fleetlens.operators.skew import join_skewed
from fleetlens.session import checkpoint


def compute_load_per_interval(requests: DataFrame, interval: timedelta) -> DataFrame:
    """Compute throughput, busy time, concurrency and latency stats per capture file and interval.

    Busy time does not need a sweep-line pass over all requests: each request contributes only the
    part of its duration not covered by an earlier-starting request, and those parts are summed.
    """
    interval_us = micros(interval)
    interval_start = col("interval_no") * interval_us

    def overlap_us(start: Column | str, end: Column | str) -> Column:
        return greatest(
            least(end, interval_start + interval_us) - greatest(start, interval_start),
            lit(0),
        )

    spans = checkpoint(
        requests.where(col("elapsed_us") >= 0)
        .withColumns(
            {"start": epoch_micros("last_sent"), "end": epoch_micros("first_reply")}
        )
        .select("file_id", "line_no", "start", "end")
        .withColumn("seconds", (col("end") - col("start")) / MICROS_PER_SECOND)
    )
    first_interval = floor_div("start", interval_us)
    last_interval = floor_div("end", interval_us)
    ordering = Ordering(["file_id"], ["start", "line_no"], first_interval)
    latency_if_arrival = when(col("interval_no") == first_interval, col("seconds"))
    keys = ["file_id", "interval_no"]
    interval_stats = (
        with_running_measures(
            spans, ordering, covered_to=running_max("end", include_current=False)
        )
        .withColumn("interval_no", explode(sequence(first_interval, last_interval)))
        .groupBy(*keys)
        .agg(
            count(latency_if_arrival).alias("arrivals"),
            count_if(col("interval_no") == last_interval).alias("completions"),
            F.sum(overlap_us(greatest("start", "covered_to"), "end")).alias("busy_us"),
            F.sum(overlap_us("start", "end")).alias("weighted_us"),
            divide_or_zero(var_pop(latency_if_arrival), avg(latency_if_arrival)).alias(
                "variance_to_mean"
            ),
        )
    )
    p95_latencies = compute_exact_quantiles(
        spans.withColumn("interval_no", first_interval),
        keys,
        "seconds",
        {"p95": rounded_rank_quantile(95)},
    )
    file_ranges = spans.groupBy("file_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    observed_us = overlap_us("start", "end")
    return (
        join_skewed(interval_stats, file_ranges, ["file_id"])
        .join(p95_latencies, keys, "left")
        .select(
            "file_id",
            from_epoch_micros(interval_start).alias("interval_start"),
            "arrivals",
            "completions",
            (col("busy_us") / MICROS_PER_SECOND).alias("busy_time"),
            (col("weighted_us") / MICROS_PER_SECOND).alias("weighted_time"),
            try_divide("arrivals", observed_us / MICROS_PER_SECOND).alias("throughput"),
            try_divide("weighted_us", observed_us).alias("concurrency"),
            "variance_to_mean",
            fill_null("p95", 0.0).alias("p95_time"),
        )
    )
