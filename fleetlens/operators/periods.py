"""Comparison of the logged workload before and after a change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when

from fleetlens.functions.columns import true_condition_names, fill_null
from fleetlens.operators import digest
from fleetlens.operators.ordered import (
    Ordering,
    running_row_number,
    with_running_measures,
)
from fleetlens.operators.replay import classify_timing_change, seconds_to_micros

_PERIODS = ("before", "after")


def compare_periods(events: DataFrame, periods: Mapping[str, Column]) -> DataFrame:
    """Compare call count, mean latency and p95 latency per query class between two periods.

    ``periods`` maps ``before`` and ``after`` to filter conditions. ``added_us`` is the total extra
    time of the ``after`` calls relative to the ``before`` mean, and ``impact_rank`` ranks it in
    descending order.
    """
    queries = events.where((col("cmd") == "Query") & (col("arg") != ""))
    calls = (
        digest.get_distinct_timed_events(
            queries.where(periods["before"] | periods["after"]), "query_id", "ts"
        )
        .withColumn("period", explode(true_condition_names(periods)))
        .withColumn(
            "total_us", seconds_to_micros(col("query_time")).cast("decimal(20,0)")
        )
    )
    measures = {
        "calls": col("calls"),
        "mean_us": expr("total_us div calls"),
        "p95": col("p95_time"),
    }
    pivot_columns = {
        f"{period}_{name}": F.max(when(col("period") == period, measure))
        for name, measure in measures.items()
        for period in _PERIODS
    }
    before_mean = col("before_mean_us")
    after_mean = col("after_mean_us")
    query_stats = (
        digest.build_latency_digest(
            calls, ["query_id", "period"], also_sum=["total_us"]
        )
        .select("*", digest.p95_time())
        .groupBy("query_id")
        .agg(*[column.alias(name) for name, column in pivot_columns.items()])
        .fillna(0, ["before_calls", "after_calls"])
        .withColumn(
            "added_us",
            col("after_calls") * (fill_null(after_mean, 0) - fill_null(before_mean, 0)),
        )
    )
    verdict = (
        when(col("before_calls") == 0, "new")
        .when(col("after_calls") == 0, "gone")
        .when(classify_timing_change(before_mean, after_mean).isNull(), "steady")
        .when(after_mean > before_mean, "slower")
        .otherwise("faster")
    )
    impact_ordering = Ordering([], [col("added_us").desc(), "query_id"])
    return with_running_measures(
        query_stats, impact_ordering, impact_rank=running_row_number()
    ).select(
        "query_id", "impact_rank", verdict.alias("verdict"), *pivot_columns, "added_us"
    )
