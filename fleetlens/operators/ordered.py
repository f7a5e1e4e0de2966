"""Ordered per-key computations that stay parallel under key skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module splits each key's rows
into consecutive blocks by time, line number or row range. Window functions run within each block,
and one summary row per block is carried forward and merged into the later blocks. The result is
the same as with a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    last,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from fleetlens.functions.columns import as_column, floor_div, is_true, fill_null
from fleetlens.functions.times import MINUTE, time_bucket_index
from fleetlens.session import checkpoint

LINES_PER_BLOCK = 20_000
BLOCK_DURATION = 15 * MINUTE


@dataclass(frozen=True)
class Ordering:
    """Specification for partitioning by ``keys``, sorting by ``order`` and splitting into blocks.

    ``block`` must be non-decreasing along ``order``. Omit it if no such expression is known: rows
    are then range-partitioned into evenly sized blocks, at the cost of a checkpoint.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    block: Column | None = None

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        time: str,
        *tie_breakers: str,
        block: timedelta = BLOCK_DURATION,
    ) -> Ordering:
        """Order by a time column, in blocks of fixed duration."""
        return cls(keys, (time, *tie_breakers), time_bucket_index(time, block))

    @classmethod
    def by_line(cls, *keys: str) -> Ordering:
        """Order by line number, partitioned by file and any additional keys."""
        return cls(
            ("file_id", *keys), ("line_no",), floor_div("line_no", LINES_PER_BLOCK)
        )

    def then_by(self, *order: str) -> Ordering:
        """Append tie-breaker columns to the sort order."""
        return replace(self, order=(*self.order, *order))

    def pin(self, df: DataFrame) -> tuple[DataFrame, Ordering]:
        """Range-partition ``df`` into evenly sized blocks and return it with the updated ordering.

        Range boundaries are sampled, so the result is checkpointed to keep block assignments stable.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        checkpointed = checkpoint(
            partitioned.withColumn("_block", spark_partition_id())
        )
        return checkpointed, replace(self, block=col("_block"))


@dataclass(frozen=True)
class RunningMeasure:
    """A running aggregate, decomposed so that it can be computed block by block.

    ``within`` is the window function applied within a block. ``summary`` aggregates a whole
    block, given the sort columns. ``carry`` aggregates the summaries of all preceding blocks, and
    ``merge`` combines that carried value with the within-block value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Sequence[Column | str]], Column]
    carry: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _null_safe_add(carried: Column, within: Column) -> Column:
    return fill_null(carried, 0) + fill_null(within, 0)


def running_sum(value: Column | str) -> RunningMeasure:
    """Sum ``value`` up to and including the current row, treating nulls as 0."""
    return RunningMeasure(
        lambda w: F.sum(value).over(_cumulative_frame(w)),
        lambda _: F.sum(value),
        F.sum,
        _null_safe_add,
    )


def running_max(value: Column | str, include_current: bool = True) -> RunningMeasure:
    """Compute the running maximum of ``value``."""
    end = Window.currentRow if include_current else -1
    return RunningMeasure(
        lambda w: F.max(value).over(w.rowsBetween(Window.unboundedPreceding, end)),
        lambda _: F.max(value),
        F.max,
        greatest,
    )


def running_row_number() -> RunningMeasure:
    """Assign row numbers starting at 1."""
    return RunningMeasure(
        row_number().over, lambda _: count("*"), F.sum, _null_safe_add
    )


def rank() -> RunningMeasure:
    """Rank rows starting at 1; ties share a rank and leave gaps."""
    return RunningMeasure(F.rank().over, lambda _: count("*"), F.sum, _null_safe_add)


def forward_fill(value: Column | str) -> RunningMeasure:
    """Forward-fill the last non-null ``value``. The ordering must be ascending."""
    value = as_column(value)
    return RunningMeasure(
        lambda w: last(value, ignorenulls=True).over(_cumulative_frame(w)),
        lambda order: max_by(value, when(value.isNotNull(), struct(*order))),
        lambda summary: last(summary, ignorenulls=True),
        lambda carried, within: coalesce(within, carried),
    )


def previous_row(*columns: str) -> RunningMeasure:
    """Return the previous row's ``columns`` as a struct. The ordering must be ascending."""
    row = struct(*columns)
    return replace(forward_fill(row), within=lag(row).over)


def _with_blocks(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``_block``, one struct used as both partition and join key so they share a shuffle."""
    if ordering.block is None:
        df, ordering = ordering.pin(df)
    key = struct(*ordering.keys)
    return df.withColumn(
        "_block", struct(key.alias("key"), ordering.block.alias("number"))
    )


def _cross_block_window() -> WindowSpec:
    return Window.partitionBy("_block.key").orderBy("_block.number")


def with_running_measures(
    df: DataFrame, ordering: Ordering, **measures: RunningMeasure
) -> DataFrame:
    """Add one column per measure, computed over ``ordering``."""
    blocked = _with_blocks(df, ordering)
    summaries = blocked.groupBy("_block").agg(
        *[
            measure.summary(ordering.order).alias(name)
            for name, measure in measures.items()
        ]
    )
    preceding_blocks = _cross_block_window().rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(
        "_block",
        *[
            m.carry(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name, m in measures.items()
        ],
    ).dropna(how="all", subset=[f"_carried_{name}" for name in measures])

    block_window = Window.partitionBy("_block").orderBy(*ordering.order)
    return (
        blocked.withColumns(
            {name: m.within(block_window) for name, m in measures.items()}
        )
        .join(carried, "_block", "left")
        .withColumns(
            {
                name: m.merge(col(f"_carried_{name}"), col(name))
                for name, m in measures.items()
            }
        )
        .drop(*carried.columns)
    )


def with_run_numbers(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    continues: Callable[[Column, Column], Column] = lambda prev, curr: prev == curr,
) -> DataFrame:
    """Add ``run_no``, a 1-based number for each key's runs of consecutive rows (gaps and islands).

    ``continues`` receives structs of ``columns`` for the previous and current rows and returns
    whether the current row extends the run. The default is null-safe equality.
    """

    def run_start_flag(prev: Column, curr: Column) -> Column:
        return (~is_true(prev.isNotNull() & continues(prev, curr))).cast("bigint")

    block_window = Window.partitionBy("_block").orderBy(*ordering.order)
    row = struct(*columns)
    numbered = (
        _with_blocks(df, ordering)
        .withColumn("_starts", run_start_flag(lag(row).over(block_window), row))
        .withColumn("run_no", F.sum("_starts").over(_cumulative_frame(block_window)))
    )
    summaries = numbered.groupBy("_block").agg(
        min_by(row, struct(*ordering.order)).alias("first_row"),
        max_by(row, struct(*ordering.order)).alias("last_row"),
        F.sum("_starts").alias("runs"),
    )
    # Don't count a block's first run as new if it continues the previous block's last run.
    starts_new_run = run_start_flag(
        lag("last_row").over(_cross_block_window()), col("first_row")
    )
    offsets = summaries.withColumn("new_runs", col("runs") - 1 + starts_new_run).select(
        "_block",
        (
            F.sum("new_runs").over(_cumulative_frame(_cross_block_window()))
            - col("runs")
        ).alias("_offset"),
    )
    return (
        numbered.join(offsets, "_block")
        .withColumn("run_no", col("run_no") + col("_offset"))
        .drop("_block", "_starts", "_offset")
    )


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    reach: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    frames_per_block: int = 6,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` along the integer column ``axis``.

    Rows near the end of a block are replicated into the next block, so every frame is complete
    after a single shuffle.
    """
    block_size = reach * frames_per_block
    primary_block = floor_div(axis, block_size)
    target_blocks = sequence(primary_block, floor_div(col(axis) + reach, block_size))
    window = Window.partitionBy(*keys, "_block").orderBy(axis)
    return (
        df.withColumn("_block", explode(target_blocks))
        .withColumns(build_columns(window))
        .where(col("_block") == primary_block)
        .drop("_block")
    )
