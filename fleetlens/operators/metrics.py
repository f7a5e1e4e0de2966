"""Rates, quantiles, lags, alerts and forecasts from scraped metric samples."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lag,
    lit,
    ln,
    max_by,
    min_by,
    regexp_extract,
    regr_slope,
    rint,
    try_divide,
    when,
)

from fleetlens.functions.columns import (
    is_finite,
    is_true,
    true_condition_names,
    fill_null,
    parse_number,
)
from fleetlens.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    micros,
    time_bucket_start,
)
from fleetlens.operators.ordered import (
    Ordering,
    forward_fill,
    running_row_number,
    previous_row,
    with_running_measures,
    with_trailing_window,
)
from fleetlens.operators.temporal import join_asof

SERIES = ("instance", "metric", "label_set")

# Minimum slope per unit of time to count as growth rather than rounding noise.
MIN_SLOPE = 0.000001


def filter_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return deduplicated samples of the given metrics, dropping non-finite readings."""
    return samples.where(col("metric").isin(*metrics) & is_finite("reading")).distinct()


def label(name: str) -> Column:
    """Extract a label value from ``label_set``, or an empty string if the label is missing."""
    return regexp_extract("label_set", rf'(?:\A|,){name}="([^"]*)"', 1)


def _series_ordering() -> Ordering:
    return Ordering.by_time(SERIES, "ts")


def _sum_increase_where(condition: Column) -> Column:
    return F.sum(when(condition, col("increase")).otherwise(0.0))


def compute_counter_increases(counters: DataFrame) -> DataFrame:
    """Add the ``increase`` since the previous sample, dropping the first sample of each series.

    After a counter reset, the increase is the reading itself.
    """
    reading = col("reading")
    prev_reading = col("before.reading")
    increase = when(reading < prev_reading, reading).otherwise(reading - prev_reading)
    return (
        with_running_measures(
            counters, _series_ordering(), before=previous_row("reading")
        )
        .where(prev_reading.isNotNull())
        .withColumns({"increase": increase, "is_reset": reading < prev_reading})
        .drop("before")
    )


def compute_traffic_rates(requests: DataFrame, window: timedelta) -> DataFrame:
    """Compute requests per second and the 5xx error ratio per instance and window."""
    total = F.sum("increase")
    errors = _sum_increase_where(label("status").startswith("5"))
    return (
        compute_counter_increases(requests)
        .groupBy("instance", time_bucket_start("ts", window).alias("window_start"))
        .agg(
            total.alias("requests"),
            errors.alias("errors"),
            (total / window.total_seconds()).alias("per_second"),
            try_divide(errors, total).alias("error_ratio"),
            count_if("is_reset").alias("resets"),
        )
    )


def compute_hit_ratios(
    samples: DataFrame, hits_metric: str, misses_metric: str, window: timedelta
) -> DataFrame:
    """Compute the hit ratio per instance and window from hit and miss counter increases."""
    return (
        compute_counter_increases(samples)
        .groupBy("instance", time_bucket_start("ts", window).alias("window_start"))
        .agg(
            _sum_increase_where(col("metric") == hits_metric).alias("hits"),
            _sum_increase_where(col("metric") == misses_metric).alias("misses"),
        )
        .withColumn("hit_ratio", try_divide("hits", col("hits") + col("misses")))
    )


def histogram_quantile(
    buckets: DataFrame, percent: int, window: timedelta
) -> DataFrame:
    """Interpolate a ``quantile`` per instance and window from cumulative ``le`` counters.

    If the quantile falls in the ``+Inf`` bucket, the highest finite bound is returned.
    """
    keys = ["instance", "window_start"]
    bound, count = col("bound"), col("count")
    parsed_buckets = buckets.withColumn(
        "bound",
        when(label("le") == "+Inf", math.inf).otherwise(parse_number(label("le"))),
    ).where(bound.isNotNull())
    bucket_increases = (
        compute_counter_increases(parsed_buckets)
        .groupBy(
            "instance", time_bucket_start("ts", window).alias("window_start"), "bound"
        )
        .agg(F.sum("increase").alias("increase"))
    )
    histogram_window = Window.partitionBy(*keys)
    bound_window = histogram_window.orderBy("bound")
    cumulative_counts = bucket_increases.withColumn(
        "count", F.max("increase").over(bound_window)
    ).withColumns(
        {
            "bound_below": lag(bound, default=0.0).over(bound_window),
            "count_below": lag(count, default=0.0).over(bound_window),
            "observations": F.max(when(bound == math.inf, count)).over(
                histogram_window
            ),
            "least_bound": F.min(bound).over(histogram_window),
        }
    )
    target_rank = col("observations") * percent / 100
    lower_bound = col("bound_below")
    count_below = col("count_below")
    interpolated = lower_bound + (bound - lower_bound) * try_divide(
        target_rank - count_below, count - count_below
    )
    estimate = when(bound == math.inf, lower_bound).otherwise(interpolated)
    return (
        cumulative_counts.where(
            (target_rank > 0) & (count >= target_rank) & (col("least_bound") < math.inf)
        )
        .groupBy(*keys, "observations")
        .agg(min_by(estimate, bound).alias("quantile"))
    )


def compute_heartbeat_lag(
    heartbeats: DataFrame, clock_skew: float, frame_sizes: Mapping[str, int]
) -> DataFrame:
    """Compute each heartbeat's ``lag_s`` and one moving average per entry in ``frame_sizes``.

    Frame sizes are in samples. Each average divides by the full frame size, so it ramps up from 0
    at the start of a series.
    """

    def moving_averages(window: WindowSpec) -> dict[str, Column]:
        # Subtract two cumulative sums: unlike a sliding sum, the cost is independent of frame size.
        def cumulative_sum(end: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, end)
            return fill_null(F.sum("lag_ms").over(frame), 0.0)

        return {
            name: (cumulative_sum(0) - cumulative_sum(-size)) / (1000 * size)
            for name, size in frame_sizes.items()
        }

    lag_us = epoch_micros("ts") - rint(
        (col("reading") + clock_skew) * MICROS_PER_SECOND
    )
    lags = heartbeats.withColumn("lag_ms", greatest(F.round(lag_us / 1000), lit(0.0)))
    numbered = with_running_measures(
        lags, _series_ordering(), sample_no=running_row_number()
    )
    return with_trailing_window(
        numbered, SERIES, "sample_no", max(frame_sizes.values()), moving_averages
    ).select(
        "instance",
        "label_set",
        "ts",
        (col("lag_ms") / 1000).alias("lag_s"),
        *frame_sizes,
    )


def with_slope(
    samples: DataFrame, lookback: timedelta, value_col: str = "reading"
) -> DataFrame:
    """Add the least-squares ``slope`` per second over the samples less than ``lookback`` old."""

    def rolling_slope(window: WindowSpec) -> dict[str, Column]:
        slope = regr_slope(value_col, col("_at") / MICROS_PER_SECOND)
        return {"slope": slope.over(window.rangeBetween(1 - micros(lookback), 0))}

    timestamped = samples.withColumn("_at", epoch_micros("ts"))
    return with_trailing_window(
        timestamped, SERIES, "_at", micros(lookback), rolling_slope
    ).drop("_at")


def find_sustained_alerts(
    samples: DataFrame,
    conditions: Mapping[str, Column],
    duration: timedelta,
    max_gap: timedelta,
) -> DataFrame:
    """Find periods in which a named condition was true on every sample for at least ``duration``.

    A gap longer than ``max_gap`` ends a period. ``fired_at`` is the time of the first sample at
    which the period had lasted for ``duration``.
    """

    def previous_conditions(window: WindowSpec) -> dict[str, Column]:
        is_within_gap = col("_at") - lag("_at").over(window) <= micros(max_gap)
        return {"held_before": when(is_within_gap, lag("holding").over(window))}

    evaluated = samples.withColumns(
        {"_at": epoch_micros("ts"), "holding": true_condition_names(conditions)}
    )
    active_alerts = with_trailing_window(
        evaluated, SERIES, "_at", micros(max_gap), previous_conditions
    ).withColumn("alert_name", explode("holding"))
    is_period_start = ~is_true(array_contains("held_before", col("alert_name")))
    keys = [*SERIES, "alert_name"]
    periods = with_running_measures(
        active_alerts,
        Ordering.by_time(keys, "ts"),
        started_at=forward_fill(when(is_period_start, col("ts"))),
    )
    is_firing = col("ts") >= col("started_at") + lit(duration)
    return (
        periods.groupBy(*keys, "started_at")
        .agg(
            F.min(when(is_firing, col("ts"))).alias("fired_at"),
            F.max("ts").alias("ended_at"),
            F.max("reading").alias("peak"),
        )
        .where(col("fired_at").isNotNull())
    )


def compute_offset_lag(
    committed_offsets: DataFrame, end_offsets: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compute ``lag_messages`` for each committed offset using an as-of join to the end offsets."""
    label_columns = {name: label(name) for name in labels}
    join_keys = ["instance", *labels]
    labelled_end_offsets = end_offsets.withColumns(label_columns).select(
        *join_keys, "ts", "reading"
    )
    offset_lag = greatest(col("match.reading") - col("reading"), lit(0.0))
    return (
        join_asof(
            committed_offsets.withColumns(label_columns),
            labelled_end_offsets,
            join_keys,
        )
        .where(col("match").isNotNull())
        .select(*SERIES, "ts", offset_lag.alias("lag_messages"))
    )


def forecast_growth(
    samples: DataFrame, usage_metric: str, limit_metric: str, min_samples: int = 3
) -> DataFrame:
    """Fit exponential growth to each usage series and forecast the days until it hits its limit."""
    is_usage = col("metric") == usage_metric
    day = when(is_usage, epoch_micros("ts") / micros(DAY))
    log_usage = when(is_usage, ln("reading"))
    fits = (
        samples.where(col("reading") > 0)
        .groupBy("instance", "label_set")
        .agg(
            F.count(day).alias("samples"),
            regr_slope(log_usage, day).alias("rate"),
            (
                avg(log_usage) + regr_slope(log_usage, day) * (F.max(day) - avg(day))
            ).alias("level"),
            max_by("reading", when(col("metric") == limit_metric, col("ts"))).alias(
                "limit_bytes"
            ),
        )
    )
    rate = col("rate")
    log_headroom = ln("limit_bytes") - col("level")
    return fits.where(col("samples") >= min_samples).select(
        "instance",
        "label_set",
        "samples",
        exp("level").alias("fitted_bytes"),
        exp(30 * rate).alias("monthly_growth"),
        "limit_bytes",
        when(log_headroom <= 0, 0.0)
        .when(rate > MIN_SLOPE, log_headroom / rate)
        .alias("days_to_limit"),
    )
