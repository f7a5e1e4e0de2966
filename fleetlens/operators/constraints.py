"""Data integrity constraints, each represented by the rows that violate it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count, count_if, lit, struct, to_json

from fleetlens.functions.columns import fill_null
from fleetlens.operators.skew import broadcast_if_small, join_skewed
from fleetlens.session import checkpoint

# Bit flags indicating which sides of a foreign key relationship contain a value.
_OURS, _THEIRS, _BOTH = 1, 2, 3
_BROADCAST_THRESHOLD_BYTES = 2**20


@dataclass(frozen=True)
class Constraint:
    """The rows ``checked`` by a constraint and the subset ``violating`` it."""

    checked: DataFrame
    violating: DataFrame


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each combination of ``keys`` that occurs more than once, with its ``count``."""
    return df.groupBy(*keys).count().where(col("count") > 1)


def unique_constraint(df: DataFrame, *keys: str) -> Constraint:
    """Require ``keys`` to be unique; as in SQL, keys containing a null are never duplicates."""
    return Constraint(
        df, join_skewed(df, find_duplicate_keys(df, keys), keys, "left_semi")
    )


def check_constraint(df: DataFrame, condition: Column) -> Constraint:
    """Require ``condition`` to be true or null for every row."""
    return Constraint(df, df.where(~condition))


def not_null(df: DataFrame, column: str) -> Constraint:
    """Require ``column`` to be non-null."""
    return check_constraint(df, col(column).isNotNull())


def find_unmatched_values(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct non-null values found only in ``df`` and those only in ``other_df``.

    The result is checkpointed. A single shuffle of just the values covers both directions, and
    hot keys are combined map-side.
    """

    def tag_values(table: DataFrame, name: str, side: int) -> DataFrame:
        return table.select(col(name).alias("value"), lit(side).alias("side"))

    def select_side(side: int, name: str) -> DataFrame:
        return unmatched.where(col("sides") == side).select(col("value").alias(name))

    values = tag_values(df, column, _OURS).unionByName(
        tag_values(other_df, other_column, _THEIRS)
    )
    value_sides = values.groupBy("value").agg(bit_or("side").alias("sides"))
    unmatched = checkpoint(
        value_sides.where(col("value").isNotNull() & (col("sides") != _BOTH))
    )
    return select_side(_OURS, column), select_side(_THEIRS, other_column)


def _find_unmatched_rows(
    df: DataFrame,
    column: str,
    other_df: DataFrame,
    other_column: str,
    missing_keys: DataFrame | None,
) -> DataFrame:
    """Return the rows whose non-null value is missing from ``other_df``.

    The rows are shuffled only if the set of missing keys is too large to broadcast.
    """
    if missing_keys is None:
        missing_keys, _ = find_unmatched_values(df, column, other_df, other_column)
    # Cast back because the join hashes the keys, and the comparison may have widened their type.
    missing_keys = missing_keys.select(
        col(column).cast(df.select(column).schema[0].dataType)
    )
    return join_skewed(
        df,
        broadcast_if_small(missing_keys, _BROADCAST_THRESHOLD_BYTES),
        [column],
        "left_semi",
    )


def foreign_key_constraint(
    df: DataFrame,
    column: str,
    other_df: DataFrame,
    other_column: str,
    missing_keys: DataFrame | None = None,
) -> Constraint:
    """Require every non-null value of ``column`` to exist in ``other_column`` of ``other_df``.

    Pass ``missing_keys`` to reuse a precomputed :func:`find_unmatched_values` result for ``df``.
    """
    return Constraint(
        df, _find_unmatched_rows(df, column, other_df, other_column, missing_keys)
    )


def filter_not_in(
    df: DataFrame,
    column: str,
    other_df: DataFrame,
    other_column: str,
    missing_keys: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows for which SQL's ``column NOT IN (other_column)`` is true.

    Any null on the right side makes the result empty. Spark's built-in NOT IN would broadcast the
    right side regardless of size, so this uses the same lookup as :func:`foreign_key_constraint`
    plus two counts.
    """
    right_count = other_df.select(count("*")).scalar()
    right_null_count = other_df.select(count_if(col(other_column).isNull())).scalar()
    unmatched = _find_unmatched_rows(
        df.where(right_null_count == 0), column, other_df, other_column, missing_keys
    )
    return unmatched.unionByName(df.where(col(column).isNull() & (right_count == 0)))


def violations(constraints: Mapping[str, Constraint]) -> DataFrame:
    """Union the violating rows of all constraints as ``rule_name`` and ``row_json``."""
    violation_dfs = [
        constraint.violating.select(
            lit(name).alias("rule_name"), to_json(struct("*")).alias("row_json")
        )
        for name, constraint in constraints.items()
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def summarize_violations(
    constraints: Mapping[str, Constraint], violations_df: DataFrame
) -> DataFrame:
    """Count checked and violating rows per constraint, given the output of :func:`violations`."""
    checked_counts = [
        constraint.checked.select(
            lit(name).alias("rule_name"), count("*").alias("checked")
        )
        for name, constraint in constraints.items()
    ]
    return (
        reduce(DataFrame.unionByName, checked_counts)
        .join(violations_df.groupBy("rule_name").count(), "rule_name", "left")
        .select("rule_name", "checked", fill_null("count", 0).alias("violations"))
        .withColumn("passed", col("violations") == 0)
    )
