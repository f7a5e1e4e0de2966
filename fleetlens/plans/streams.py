"""Streaming jobs.

Each job processes all available rows of its input table in about ``batches`` micro-batches and
returns its stored result. Rerunning with the same ``out_dir`` resumes from where it stopped.

Jobs that look up earlier rows store them in time partitions of ``partition_span``. A micro-batch
reads only the partitions near its own rows, so choose a span that holds about one micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fleetlens.functions.times import DAY, MICROS_PER_SECOND, MINUTE, micros
from fleetlens.operators.traces import SamplingPolicy
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.tables import load_table
from fleetlens.streaming import messages, quotas, telemetry
from fleetlens.streaming.runner import (
    deduplicate_stream,
    write_stream_to_files,
    write_stream_to_table,
    read_table_stream,
)
from fleetlens.streaming.throttle import Throttle, publish_allowed

DEFAULT_BATCHES = 3
ORDER_BINDINGS = (
    ("payments", "orders.#"),
    ("shipping", "orders.paid"),
    ("all-events", "#"),
)
CLIENT_QUOTAS: dict[str, quotas.Quota | quotas.FixedWindow] = {
    "fixed_window": quotas.FixedWindow(limit=5, window=micros(MINUTE)),
    "sliding_log": quotas.SlidingLog(limit=5, window=micros(MINUTE)),
    "sliding_counter": quotas.SlidingCounter(limit=5, window=micros(MINUTE)),
    "token_bucket": quotas.TokenBucket(capacity=10, refill=MICROS_PER_SECOND),
    "leaky_bucket": quotas.LeakyBucket(capacity=5, leak=MICROS_PER_SECOND),
}


def _read_message_stream(data_dir: str, output: JobOutput, batches: int) -> DataFrame:
    return read_table_stream(data_dir, "order_messages", "log_pos", output, batches)


def _read_span_stream(data_dir: str, output: JobOutput, batches: int) -> DataFrame:
    return read_table_stream(data_dir, "trace_spans", "end_ts", output, batches)


def stream_query_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain an hourly digest per query class; late events count in their event-time window."""
    output = JobOutput(spark, out_dir)
    events = read_table_stream(data_dir, "query_events", "event_id", output, batches)
    digest = telemetry.compute_windowed_digest(events, "1 hour", lateness)
    return write_stream_to_table(digest, output, "digest", ["window_start", "query_id"])


def stream_error_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain each service's error rate over a five-minute window that slides every minute."""
    output = JobOutput(spark, out_dir)
    spans = _read_span_stream(data_dir, output, batches)
    error_rates = telemetry.compute_sliding_error_rate(
        spans, "5 minutes", "1 minute", lateness
    )
    return write_stream_to_table(
        error_rates, output, "error_rates", ["service", "window_start"]
    )


def stream_tail_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    policy: SamplingPolicy = SamplingPolicy(),
    partition_span: timedelta = DAY,
) -> DataFrame:
    """Keep all spans of failed or slow traces, and of a small sample of the remaining traces."""
    output = JobOutput(spark, out_dir)
    spans = _read_span_stream(data_dir, output, batches)
    sampled_spans = telemetry.run_tail_sampling(spans, policy, output, partition_span)
    return sampled_spans.select("trace_id", "span_id", "reason", "service", "start_ts")


def stream_high_value_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    lateness: timedelta | None = None,
    above: int = 1000,
) -> DataFrame:
    """Deduplicate new orders whose total exceeds ``above`` and write them to their own directory."""
    output = JobOutput(spark, out_dir)
    orders = messages.filter_new_orders(_read_message_stream(data_dir, output, batches))
    high_value_orders = orders.where(col("total") > above).select(
        "log_pos",
        "order_id",
        "customer_id",
        "ts",
        col("total").try_cast("decimal(18,2)"),
    )
    deduplicated = deduplicate_stream(high_value_orders, ["log_pos"], lateness).drop(
        "event_time"
    )
    return write_stream_to_files(deduplicated, output, "high_value_orders")


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each customer's order count and total value without double-counting retries."""
    output = JobOutput(spark, out_dir)
    return messages.run_customer_totals(
        _read_message_stream(data_dir, output, batches), output
    )


def stream_compact_changelog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compact the changelog to the latest message per order, dropping deleted orders."""
    output = JobOutput(spark, out_dir)
    changelog = _read_message_stream(data_dir, output, batches)
    changes = changelog.select("order_id", "log_pos", "customer_id", "payload")
    return messages.run_compaction(changes, "order_id", "log_pos", "payload", output)


def stream_route_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    lateness: timedelta | None = None,
    bindings: Sequence[tuple[str, str]] = ORDER_BINDINGS,
    max_failures: int = 3,
) -> DataFrame:
    """Route messages to one partition per queue, and repeated failures to a dead-letter queue."""
    output = JobOutput(spark, out_dir)
    deduplicated = deduplicate_stream(
        _read_message_stream(data_dir, output, batches), ["log_pos"], lateness
    )
    routed = messages.route_messages(
        deduplicated.drop("event_time"), bindings, max_failures
    )
    queues = write_stream_to_files(
        routed, output, "queues", partition_by=["queue_name"]
    )
    return queues.select("queue_name", "log_pos", "routing_key", "order_id")


def stream_dedupe_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    within_minutes: int = 5,
    partition_span: timedelta = DAY,
) -> DataFrame:
    """Drop redeliveries, and retries within ``within_minutes`` of a kept message with the same id.

    Implemented as a rate limit of one message per id per window. Messages without an id are keyed
    by log position. The ``kept_messages`` table holds the deduplicated messages with all columns.
    """
    output = JobOutput(spark, out_dir)
    fallback_key = when(col("message_id").isNull(), col("log_pos")).alias(
        "anonymous_pos"
    )
    quota = quotas.SlidingLog(limit=1, window=micros(within_minutes * MINUTE))
    throttle = Throttle(quota, ["message_id", fallback_key], "ts", "log_pos")
    decisions = throttle.run(
        _read_message_stream(data_dir, output, batches), output, partition_span
    )
    deduplicated = publish_allowed(decisions, output.table("kept_messages"))
    return deduplicated.select("log_pos", "message_id", "ts", "routing_key", "order_id")


def _select_client_hits(web_log: DataFrame) -> DataFrame:
    return web_log.where(col("ip").isNotNull()).select("hit_id", "ip", "access_ts")


def _build_client_throttle(quota_name: str) -> Throttle:
    return Throttle(CLIENT_QUOTAS[quota_name], ["ip"], "access_ts", "hit_id")


def _throttle_clients(
    quota_name: str,
    data_dir: str,
    output: JobOutput,
    batches: int,
    partition_span: timedelta,
) -> DataFrame:
    web_log = read_table_stream(data_dir, "web_log", "hit_id", output, batches)
    return (
        _build_client_throttle(quota_name)
        .run(_select_client_hits(web_log), output, partition_span)
        .read()
    )


def throttle_fixed_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    partition_span: timedelta = DAY,
) -> DataFrame:
    """Limit each client IP to five requests per fixed one-minute window."""
    output = JobOutput(spark, out_dir)
    return _throttle_clients("fixed_window", data_dir, output, batches, partition_span)


def throttle_sliding_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    partition_span: timedelta = DAY,
) -> DataFrame:
    """Limit each client IP to five allowed requests in any 60-second sliding window."""
    output = JobOutput(spark, out_dir)
    return _throttle_clients("sliding_log", data_dir, output, batches, partition_span)


def throttle_sliding_counter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    partition_span: timedelta = DAY,
) -> DataFrame:
    """Limit each client IP to five requests, weighted across the current and previous minute."""
    output = JobOutput(spark, out_dir)
    return _throttle_clients(
        "sliding_counter", data_dir, output, batches, partition_span
    )


def throttle_token_bucket(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    partition_span: timedelta = DAY,
) -> DataFrame:
    """Limit each client IP to one request per second, with bursts of up to ten."""
    output = JobOutput(spark, out_dir)
    return _throttle_clients("token_bucket", data_dir, output, batches, partition_span)


def throttle_leaky_bucket(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    partition_span: timedelta = DAY,
) -> DataFrame:
    """Limit each client IP with a leaky bucket that holds five requests and drains one per second."""
    output = JobOutput(spark, out_dir)
    return _throttle_clients("leaky_bucket", data_dir, output, batches, partition_span)


def throttle_impact(
    spark: SparkSession, data_dir: str, quota: str = "token_bucket"
) -> DataFrame:
    """Dry-run a client quota over the whole log in one batch and count denied requests per IP."""
    decisions = _build_client_throttle(quota).decide(
        _select_client_hits(load_table(spark, data_dir, "web_log"))
    )
    denied_at = when(~col("allowed"), col("access_ts"))
    return decisions.groupBy("ip").agg(
        count("*").alias("hits"),
        count(denied_at).alias("denied"),
        F.min(denied_at).alias("first_denied_at"),
    )
