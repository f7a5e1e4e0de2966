"""Joins and group aggregations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from fleetlens.session import checkpoint

MAX_SMALL_GROUP_ROWS = 20_000


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split a hot key in ``left``.

    AQE only splits a skewed join whose inputs are both shuffles. If ``right`` was just grouped by
    the same keys, Spark would reuse that partitioning and the hot key would stay in one task.
    Adding a hash of the keys to the join key forces both shuffles.
    """
    hashed = [side.withColumn("_hash", xxhash64(*keys)) for side in (left, right)]
    return hashed[0].join(hashed[1], ["_hash", *keys], how).drop("_hash")


def broadcast_if_small(df: DataFrame, max_bytes: int = 8 * 2**20) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if its measured size fits in ``max_bytes``."""
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_small_rows: int = MAX_SMALL_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of small groups and rows of large groups (None if there are none).

    Each small group can then be processed cheaply in a single task. Rows of large groups get a
    ``group_size`` column.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
    group_key = struct(*keys).alias("_group")
    large_groups = checkpoint(
        group_sizes.where(col("group_size") > max_small_rows).select(
            group_key, "group_size"
        )
    )
    if large_groups.isEmpty():
        return df, None
    keyed = df.select("*", group_key)
    large_groups = broadcast_if_small(large_groups)
    small_group_rows = keyed.join(large_groups, "_group", "left_anti")
    return small_group_rows.drop("_group"), keyed.join(large_groups, "_group").drop(
        "_group"
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, treating null as a regular key value.

    Unlike a window function, this never moves a whole group into one task: the aggregates combine
    map-side and AQE can split the join back to the rows.
    """
    keyed = df.withColumn("_group", struct(*keys))
    totals = keyed.groupBy("_group").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_skewed(keyed, totals, ["_group"], "left").drop("_group")
