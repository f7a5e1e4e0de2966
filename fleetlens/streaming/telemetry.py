"""Streaming query digests, error rates and trace sampling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    unix_micros,
    window,
)

from fleetlens.functions.times import from_epoch_micros
from fleetlens.operators.digest import (
    build_cost_digest,
    filter_timed_events,
    with_query_class,
)
from fleetlens.operators.reliability import count_requests
from fleetlens.operators.skew import join_skewed
from fleetlens.operators.traces import (
    SamplingPolicy,
    spans_to_requests,
    apply_sampling_policy,
)
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.streaming.keyed_table import HashPartitioner, TimePartitioner, KeyedTable
from fleetlens.streaming.runner import deduplicate_stream, run_batches


def _with_window_start(windowed_df: DataFrame) -> DataFrame:
    start = from_epoch_micros(unix_micros("window.start"))
    return windowed_df.withColumn("window", start).withColumnRenamed(
        "window", "window_start"
    )


def compute_windowed_digest(
    events: DataFrame, every: str, lateness: timedelta | None = None
) -> DataFrame:
    """Aggregate query events per query class and tumbling window, in batch or streaming mode."""
    classified = with_query_class(
        filter_timed_events(events).where(col("ts").isNotNull())
    ).select("event_id", "ts", "query_id", "query_time", "rows_examined")
    deduplicated = deduplicate_stream(classified, ["event_id"], lateness)
    return _with_window_start(
        build_cost_digest(deduplicated, [window("event_time", every), "query_id"])
    )


def compute_sliding_error_rate(
    spans: DataFrame,
    window_duration: str,
    slide_duration: str,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Compute each service's error ratio per sliding window, in batch or streaming mode."""
    deduplicated = deduplicate_stream(
        spans_to_requests(spans), ["trace_id", "span_id"], lateness
    )
    counts = _with_window_start(
        count_requests(
            deduplicated, window("event_time", window_duration, slide_duration)
        )
    )
    return counts.withColumn("error_ratio", col("bad_requests") / col("requests"))


def run_tail_sampling(
    spans: DataFrame,
    policy: SamplingPolicy,
    output: JobOutput,
    partition_span: timedelta,
) -> DataFrame:
    """Sample complete traces by ``policy`` and return the sampled spans with their ``reason``.

    All spans are buffered, and a trace is re-evaluated whenever one of its spans arrives. A late
    span can therefore add its entire trace to the sample, or retract it by shifting the period the
    trace is evaluated in. Each sampling decision records which buffer partitions contain the
    trace, so a micro-batch reads only those. Earlier spans are rewritten only when the decision
    changes.
    """
    trace_key = ["trace_id"]
    span_key = ["trace_id", "span_id"]
    partitioner = TimePartitioner("start_ts", partition_span)
    is_sampled = "reason IS NOT NULL"
    span_template = spans.withColumn("reason", lit(""))
    decision_template = span_template.select(
        *trace_key, "reason", array(partitioner.number()).alias("parts")
    )
    buffer_table = KeyedTable(
        output.table("buffered_spans"), spans.schema, span_key, partitioner
    )
    sampled_table = KeyedTable(
        output.table("kept_spans"),
        span_template.schema,
        span_key,
        partitioner,
        live=is_sampled,
    )
    decision_table = KeyedTable(
        output.table("verdicts"),
        decision_template.schema,
        trace_key,
        HashPartitioner("trace_id"),
        hidden=["parts"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_decisions = checkpoint(
            decision_table.look_up(batch.select(*trace_key))
        )
        partition_ids = [
            row[0]
            for row in previous_decisions.select(explode("parts")).distinct().collect()
        ]
        buffered_spans = join_skewed(
            buffer_table.revisions(partition_ids),
            previous_decisions,
            trace_key,
            "left_semi",
        )
        trace_spans = checkpoint(
            batch.unionByName(buffered_spans, allowMissingColumns=True)
        )
        trace_partitions = trace_spans.groupBy(*trace_key).agg(
            collect_set(partitioner.number()).alias("parts")
        )
        decisions = checkpoint(
            apply_sampling_policy(trace_spans, policy)
            .join(trace_partitions, trace_key)
            .join(
                previous_decisions.select(
                    *trace_key, col("reason").alias("old_reason")
                ),
                trace_key,
                "left",
            )
        )
        has_changed = ~col("reason").eqNullSafe(col("old_reason"))
        annotated_spans = join_skewed(
            trace_spans, decisions.where(has_changed | expr(is_sampled)), trace_key
        )
        buffer_table.merge(batch, batch_id)
        sampled_table.merge(
            annotated_spans.where(has_changed | col("_batch").isNull()), batch_id
        )
        # Upsert the decisions last so that a replay of this batch still sees the previous ones.
        decision_table.merge(decisions, batch_id)

    run_batches(spans, process_batch, output)
    return sampled_table.read()
