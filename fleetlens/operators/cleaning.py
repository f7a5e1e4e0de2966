"""Data cleaning and reshaping transformations."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lower,
    max_by,
    min_by,
    octet_length,
    sha2,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from fleetlens.operators.quantiles import compute_exact_quantiles, interpolated_quantile
from fleetlens.operators.skew import join_skewed, with_group_totals
from fleetlens.session import checkpoint


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns to snake case, e.g. ``Users Affected`` to ``users_affected``."""
    return df.toDF(*[re.sub(r"\W+", "_", name.strip()).lower() for name in df.columns])


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply ``updates`` where ``condition`` holds, evaluated on the original row as in SQL."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def fill_nulls_from_latest(
    df: DataFrame, lookup_df: DataFrame, key: str, column: str, newest: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``column`` with the latest non-null value per ``key`` in ``lookup_df``.

    The ``newest`` columns determine recency. ``<column>_filled`` flags the rows that changed.
    """
    latest_values = (
        lookup_df.where(col(column).isNotNull())
        .groupBy(key)
        .agg(max_by(column, struct(*newest)).alias("_found"))
    )
    updates = {
        f"{column}_filled": col(column).isNull() & col("_found").isNotNull(),
        column: coalesce(column, "_found"),
    }
    joined = join_skewed(df, latest_values, [key], "left").select(*df.columns, "_found")
    return joined.withColumns(updates).drop("_found")


def fill_with_median(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a numeric column with the exact median of its non-null values."""
    median = compute_exact_quantiles(
        df, [], column, {"median": interpolated_quantile(50)}
    )
    return df.withColumn(column, coalesce(column, median.select("median").scalar()))


def find_duplicate_rows(
    df: DataFrame, key: str, content_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose non-empty ``content_col`` duplicates an earlier row by ``order_by``.

    Each row includes the retained row's key (``kept``), the number of ``copies`` and its size in
    ``bytes``. Content is compared by SHA-256, so it is read once and never shuffled.
    """
    hashed = df.where(octet_length(content_col) > 0).select(
        key,
        struct(*order_by).alias("age"),
        unhex(sha2(content_col, 256)).alias("hash"),
        octet_length(content_col).cast("bigint").alias("bytes"),
    )
    groups = with_group_totals(
        checkpoint(hashed), ["hash"], kept=min_by(key, "age"), copies=count("*")
    )
    return groups.where(col(key) != col("kept")).select(key, "kept", "copies", "bytes")


def explode_list(df: DataFrame, key: str, column: str, item_col: str) -> DataFrame:
    """Explode a comma-separated list into one row per distinct, non-empty item.

    Items are trimmed and lowercased. ``first_position`` is the 1-based index of the item's first
    occurrence. No shuffle is required.
    """
    items = transform(split(column, ","), lambda item: lower(trim(item)))
    return (
        df.select(key, items.alias("_pieces"))
        .withColumn(item_col, explode(array_remove(array_distinct("_pieces"), "")))
        .withColumn(
            "first_position", array_position("_pieces", col(item_col)).cast("int")
        )
        .drop("_pieces")
    )


def unpivot_attributes(wide_df: DataFrame, key: str) -> DataFrame:
    """Unpivot non-key columns into ``attribute`` and string ``value`` rows, dropping nulls."""
    values = [
        col(name).cast("string").alias(name) for name in wide_df.columns if name != key
    ]
    return wide_df.unpivot(key, values, "attribute", "value").where(
        col("value").isNotNull()
    )


def pivot_attributes(long_df: DataFrame, key: str, schema: StructType) -> DataFrame:
    """Pivot attribute rows into the typed columns of ``schema``."""
    attributes = [name for name in schema.names if name != key]
    wide_df = long_df.groupBy(key).pivot("attribute", attributes).agg(F.max("value"))
    return wide_df.select(*[col(field.name).cast(field.dataType) for field in schema])
