"""Exact order statistics per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from fleetlens.functions.columns import floor_div
from fleetlens.operators.ordered import Ordering, running_sum, with_running_measures
from fleetlens.operators.skew import MAX_SMALL_GROUP_ROWS, split_by_group_size


@dataclass(frozen=True)
class Quantile:
    """A quantile, defined by its 0-based position among ``n`` ascending values, scaled by 100."""

    hundredths: Callable[[Column], Column]
    interpolates: bool = False

    def evaluate(self, n: Column, value_at: Callable[[Column], Column]) -> Column:
        """Compute the quantile, using ``value_at`` to look up values by index."""
        scaled_position = self.hundredths(n)
        lower = value_at(floor_div(scaled_position, 100))
        if not self.interpolates:
            return lower
        upper = value_at(floor_div(scaled_position + 99, 100))
        return lower + (upper.cast("double") - lower) * (scaled_position % 100 / 100)


def interpolated_quantile(percent: int) -> Quantile:
    """Interpolate linearly at the 0-based position ``(n - 1) * p``."""
    return Quantile(lambda n: (n - 1) * percent, interpolates=True)


def nearest_rank_quantile(percent: int) -> Quantile:
    """Select the value at the 1-based rank ``ceil(n * p)``."""
    return Quantile(lambda n: greatest(n * percent - 1, lit(0)))


def rounded_rank_quantile(percent: int) -> Quantile:
    """Select the value at the 1-based rank ``n * p``, rounded half up."""
    return Quantile(lambda n: greatest(n * percent - 50, lit(0)))


def floor_index_quantile(percent: int) -> Quantile:
    """Select the value at the 0-based index ``floor(n * p)``."""
    return Quantile(lambda n: least(n * percent, (n - 1) * 100))


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: dict[str, Quantile],
    max_small_group_rows: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute each group's non-null count ``n`` and one column per quantile.

    Groups are counted first. Those with at most ``max_small_group_rows`` values are sorted as one
    array; larger ones are aggregated to counts per value and ranked across many tasks.
    """
    values = df.select(*keys, col(value_col).alias("_value")).dropna(subset=["_value"])
    small_groups, large_groups = split_by_group_size(values, keys, max_small_group_rows)
    small_result = _compute_small_group_quantiles(small_groups, keys, quantiles)
    return (
        small_result
        if large_groups is None
        else small_result.unionByName(
            _compute_large_group_quantiles(large_groups, keys, quantiles)
        )
    )


def _quantile_columns(
    quantiles: dict[str, Quantile], value_at: Callable[[Column], Column]
) -> list[Column]:
    return [
        quantiles[name].evaluate(col("n"), value_at).alias(name) for name in quantiles
    ]


def _compute_small_group_quantiles(
    values: DataFrame, keys: Sequence[str], quantiles: dict[str, Quantile]
) -> DataFrame:
    groups = values.groupBy(*keys).agg(
        count("*").alias("n"), sort_array(collect_list("_value")).alias("_ascending")
    )
    quantile_cols = _quantile_columns(
        quantiles, lambda index: get("_ascending", index.cast("int"))
    )
    return groups.where(col("n") > 0).select(*keys, "n", *quantile_cols)


def _compute_large_group_quantiles(
    values: DataFrame, keys: Sequence[str], quantiles: dict[str, Quantile]
) -> DataFrame:
    value_counts = values.groupBy(*keys, col("group_size").alias("n"), "_value").count()
    ranked = with_running_measures(
        value_counts, Ordering(keys, ["_value"]), _at_most=running_sum("count")
    )
    quantile_cols = _quantile_columns(
        quantiles, lambda i: F.min(when(col("_at_most") > i, col("_value")))
    )
    return ranked.groupBy(*keys, "n").agg(*quantile_cols)
