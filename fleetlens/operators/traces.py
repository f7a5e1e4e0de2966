"""Distributed trace analysis over spans that may be duplicated, orphaned or cyclic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.columns import fill_null
from fleetlens.functions.times import micros_between
from fleetlens.operators.graphs import resolve_roots
from fleetlens.operators.skew import with_group_totals


@dataclass(frozen=True)
class SamplingPolicy:
    """Tail-based sampling policy, evaluated on spans that start within ``wait`` of the trace start.

    A trace is kept if any such span fails or ends more than ``slow`` after the trace start. The
    remaining traces are sampled at rate ``share``, using a hash of the trace ID.
    """

    wait: timedelta = timedelta(seconds=10)
    slow: timedelta = timedelta(seconds=1)
    share: float = 0.02


def _is_error() -> Column:
    return col("status").eqNullSafe("ERROR")


def _deduplicate_spans(spans: DataFrame, *columns: Column | str) -> DataFrame:
    return spans.select("trace_id", "span_id", *columns).distinct()


def spans_to_requests(spans: DataFrame) -> DataFrame:
    """Convert spans that have a service to requests with ``ts`` and ``is_bad``; keeps duplicates."""
    return spans.where(col("service").isNotNull()).select(
        "trace_id",
        "span_id",
        "service",
        col("start_ts").alias("ts"),
        _is_error().alias("is_bad"),
    )


def summarise_traces(spans: DataFrame) -> DataFrame:
    """Return each trace's size, duration, root span, slowest child of the root and orphan count."""
    deduplicated = _deduplicate_spans(
        spans,
        "parent_span_id",
        "service",
        "start_ts",
        greatest("start_ts", "end_ts").alias("end_ts"),
        _is_error().alias("failed"),
    )
    # Emit each span under its own ID and its parent's to group them without a self-join.
    is_self = col("to_parent") == 0
    is_root = col("parent_span_id").isNull()
    group_ids = array_compact(array("span_id", "parent_span_id"))
    slowest_first = struct(micros_between("end_ts", "start_ts"), "span_id")
    span = struct("service", "start_ts", "end_ts", "failed", is_root.alias("is_root"))
    span_groups = (
        deduplicated.select("*", posexplode(group_ids).alias("to_parent", "head_id"))
        .groupBy("trace_id", "head_id")
        .agg(
            F.max(when(is_self, span)).alias("head"),
            count_if(~is_self).alias("children"),
            F.min(when(~is_self, slowest_first))["span_id"].alias("slowest"),
        )
        .select("*", "head.*")
    )
    root = F.min(
        when(col("is_root"), struct("start_ts", "head_id", "service", "slowest"))
    )
    orphan_count = F.sum(when(col("head").isNull(), col("children")))
    return span_groups.groupBy("trace_id").agg(
        count("head").alias("span_count"),
        count_distinct("service").alias("services"),
        micros_between(F.min("start_ts"), F.max("end_ts")).alias("duration_us"),
        bool_or("failed").alias("has_error"),
        root["head_id"].alias("root_span_id"),
        root["service"].alias("root_service"),
        root["slowest"].alias("slowest_child_id"),
        fill_null(orphan_count, 0).alias("orphan_spans"),
    )


def compute_span_depths(spans: DataFrame) -> DataFrame:
    """For each span reachable from a root, return its root, depth and whether an ancestor failed."""
    nodes = _deduplicate_spans(spans, "parent_span_id", _is_error()).toDF(
        "trace_id", "node", "parent", "marked"
    )
    return resolve_roots(nodes, ["trace_id"]).withColumnsRenamed(
        {"node": "span_id", "root": "root_span_id", "below_mark": "under_error"}
    )


def estimate_latency(
    spans: DataFrame, percentiles: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Estimate duration percentiles per operation, with a relative rank error of ``1 / accuracy``."""
    finished = spans.dropna(subset=["service", "span_name"]).where("end_ts >= start_ts")
    durations = _deduplicate_spans(
        finished,
        "service",
        "span_name",
        micros_between("start_ts", "end_ts").alias("us"),
    )
    estimates = percentile_approx(
        "us", [percentile / 100 for percentile in percentiles], accuracy
    )
    return durations.groupBy("service", "span_name").agg(
        count("*").alias("span_count"),
        F.max("us").alias("max_us"),
        *[
            estimates[index].alias(f"p{percentile}_us")
            for index, percentile in enumerate(percentiles)
        ],
    )


def apply_sampling_policy(spans: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Return the ``reason`` to keep each trace: ``error``, ``slow``, ``sampled`` or null."""
    trace_start = col("began")
    hash_bucket = pmod(xxhash64("trace_id"), lit(1_000_000))
    reason = (
        when(bool_or(_is_error()), "error")
        .when(bool_or(col("end_ts") > trace_start + lit(policy.slow)), "slow")
        .when(hash_bucket < policy.share * 1_000_000, "sampled")
    )
    return (
        with_group_totals(spans, ["trace_id"], began=F.min("start_ts"))
        .where(col("start_ts") <= trace_start + lit(policy.wait))
        .groupBy("trace_id")
        .agg(reason.alias("reason"))
    )
