"""Jobs that compute rates, lag, alerts and forecasts from scraped metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.functions.columns import is_true
from fleetlens.functions.times import HOUR, MINUTE
from fleetlens.operators import metrics
from fleetlens.sources.tables import load_table


def _load_samples(spark: SparkSession, data_dir: str, *metric_names: str) -> DataFrame:
    return metrics.filter_samples(
        load_table(spark, data_dir, "metric_samples"), *metric_names
    )


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's 5-minute request rate and error ratio, handling counter resets."""
    return metrics.compute_traffic_rates(
        _load_samples(spark, data_dir, "http_requests_total"), 5 * MINUTE
    )


def request_latency_quantile(
    spark: SparkSession, data_dir: str, percent: int = 99
) -> DataFrame:
    """Estimate each instance's tail latency per 5-minute window from its histogram buckets."""
    buckets = _load_samples(spark, data_dir, "http_request_duration_seconds_bucket")
    estimates = metrics.histogram_quantile(buckets, percent, 5 * MINUTE)
    return estimates.withColumnRenamed("quantile", f"p{percent}_seconds")


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's hourly cache hit ratio, which is null for hours without traffic."""
    hits_metric = "cache_hits_total"
    misses_metric = "cache_misses_total"
    ratios = metrics.compute_hit_ratios(
        _load_samples(spark, data_dir, hits_metric, misses_metric),
        hits_metric,
        misses_metric,
        HOUR,
    )
    return ratios.withColumnRenamed("window_start", "hour_start")


def replication_lag_monitor(
    spark: SparkSession, data_dir: str, skew: float = 0.5
) -> DataFrame:
    """Measure replication lag from 1-second heartbeats, with 1, 5 and 15 minute moving averages."""
    heartbeats = _load_samples(spark, data_dir, "heartbeat_timestamp_seconds")
    return metrics.compute_heartbeat_lag(
        heartbeats, skew, {"mean_1m": 60, "mean_5m": 300, "mean_15m": 900}
    )


def replica_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two minutes in which replica lag was high, or high and growing."""
    lags = metrics.with_slope(
        _load_samples(spark, data_dir, "replica_lag_seconds"), 10 * MINUTE
    )
    conditions = {
        "lag_high": col("reading") > 30,
        "lag_growing": (col("reading") > 60) & (col("slope") > metrics.MIN_SLOPE),
    }
    alerts = metrics.find_sustained_alerts(
        lags, conditions, duration=2 * MINUTE, max_gap=5 * MINUTE
    )
    return alerts.drop("metric").withColumnRenamed("peak", "peak_lag")


def consumer_lag(
    spark: SparkSession, data_dir: str, alert_threshold: int = 10_000
) -> DataFrame:
    """Compute consumer group offset lag and flag lag that is above the threshold and growing."""
    lags = metrics.compute_offset_lag(
        _load_samples(spark, data_dir, "committed_offset"),
        _load_samples(spark, data_dir, "log_end_offset"),
        labels=["topic", "partition"],
    )
    is_growing = is_true(col("slope") > metrics.MIN_SLOPE)
    is_alert = is_growing & (col("lag_messages") > alert_threshold)
    return (
        metrics.with_slope(lags, 5 * MINUTE, "lag_messages")
        .withColumns({"is_growing": is_growing, "is_alert": is_alert})
        .drop("metric", "slope")
    )


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each disk's usage and forecast the number of days until it is full."""
    used_metric = "disk_used_bytes"
    size_metric = "disk_size_bytes"
    return metrics.forecast_growth(
        _load_samples(spark, data_dir, used_metric, size_metric),
        used_metric,
        size_metric,
    )
