"""As-of joins and value change histories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from fleetlens.functions.columns import floor_div
from fleetlens.functions.times import epoch_micros, micros, micros_between
from fleetlens.operators.ordered import (
    BLOCK_DURATION,
    Ordering,
    forward_fill,
    with_run_numbers,
    with_running_measures,
)


def join_asof(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str = "ts",
    forward: bool = False,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """As-of join each event to a ``history`` row with the same key, added as struct ``match``.

    The match is the last row at or before the event, with ties going to the greatest row. With
    ``forward``, it is the first row at or after the event, with ties going to the least row.
    ``match`` is null if there is no row within ``tolerance`` or a key is null. The two sides are
    unioned and forward-filled, which avoids a range join.
    """
    payload = struct(
        time_col, *[name for name in history.columns if name not in (*keys, time_col)]
    )
    tie_breaker = F.min if forward else F.max
    grouped_history = history.dropna(subset=[*keys, time_col]).groupBy(*keys, time_col)
    combined = (
        events.withColumn("_is_event", lit(True))
        .unionByName(
            grouped_history.agg(tie_breaker(payload).alias("match")),
            allowMissingColumns=True,
        )
        .withColumn(
            "_at", -epoch_micros(time_col) if forward else epoch_micros(time_col)
        )
    )
    ordering = Ordering(
        keys, ("_at", "_is_event"), floor_div("_at", micros(BLOCK_DURATION))
    )
    joined = with_running_measures(
        combined, ordering, match=forward_fill("match")
    ).where("_is_event")
    if tolerance is not None:
        within_tolerance = F.abs(
            micros_between(time_col, f"match.{time_col}")
        ) <= micros(tolerance)
        joined = joined.withColumn("match", when(within_tolerance, col("match")))
    return joined.drop("_is_event", "_at")


def build_value_history(
    observations: DataFrame, keys: Sequence[str], value_col: str, time_col: str = "ts"
) -> DataFrame:
    """Build an SCD Type 2 history from observations, with one entry per change of ``value_col``.

    Entries are numbered by ``entry_no`` and are valid from ``valid_from`` up to ``valid_to``,
    which is null for the current entry.
    """
    deduplicated = (
        observations.select(*keys, time_col, value_col)
        .dropna(subset=[time_col])
        .distinct()
    )
    entries = (
        with_run_numbers(
            deduplicated, Ordering.by_time(keys, time_col, value_col), [value_col]
        )
        .groupBy(*keys, col("run_no").alias("entry_no"), value_col)
        .agg(F.min(time_col).alias("valid_from"))
    )
    end_times = entries.select(
        *keys,
        (col("entry_no") - 1).alias("entry_no"),
        col("valid_from").alias("valid_to"),
    )
    return entries.join(end_times, [*keys, "entry_no"], "left")
