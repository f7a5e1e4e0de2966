"""Incremental ingestion of growing, rotating logs into tables, without data loss or duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    min_by,
    startswith,
    struct,
    substring_index,
    when,
    xxhash64,
)

from fleetlens import filesystem
from fleetlens.operators.rows import keep_last_per_key
from fleetlens.operators.skew import broadcast_if_small, join_skewed
from fleetlens.session import checkpoint
from fleetlens.sinks.tables import append_new_rows, require_empty


def assign_file_ids(
    records_df: DataFrame,
    log_dirs_df: DataFrame,
    position_col: str,
    is_valid: Column | None = None,
) -> DataFrame:
    """Assign each log a ``file_id`` that is stable across renames, compression and appends.

    The ID is a hash of the log's ``home`` directory and its first valid record; logs without a
    ``home`` keep their existing ID. Also adds a ``content_hash``, which is null for each file's
    last record because the server may still be writing it.
    """

    def hash_record(statement: Column) -> Column:
        return xxhash64(*records_df.drop("file_id", "arg").columns, statement)

    records_df = checkpoint(records_df)
    first_line_hash = hash_record(substring_index("arg", "\n", 1))
    valid_first_order = struct(
        lit(False) if is_valid is None else ~is_valid, position_col
    )
    files_df = records_df.groupBy("file_id").agg(
        min_by(first_line_hash, valid_first_order).alias("_opening"),
        F.max(position_col).alias("_last"),
    )
    stable_file_id = when(col("home").isNotNull(), xxhash64("home", "_opening"))
    content_hash = when(col(position_col) < col("_last"), hash_record(col("arg")))
    return (
        join_skewed(
            records_df,
            checkpoint(files_df.join(log_dirs_df, "file_id", "left")),
            ["file_id"],
        )
        .withColumn("file_id", coalesce(stable_file_id, "file_id"))
        .select(*records_df.columns, content_hash.alias("content_hash"))
    )


def _find_conflicting_records(records_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return keys with conflicting records. Unhashed records may be partial, so are compared by prefix."""
    hashes_differ = F.min("content_hash") < F.max("content_hash")
    hash_conflicts_df = (
        records_df.groupBy(*key_cols).agg(hashes_differ.alias("differ")).where("differ")
    )
    partial_df = records_df.where(col("content_hash").isNull()).selectExpr(
        *key_cols, "arg AS begun"
    )
    is_prefix_match = startswith("arg", "begun") | startswith("begun", "arg")
    joined_df = records_df.select(*key_cols, "arg").join(
        broadcast_if_small(checkpoint(partial_df)), key_cols
    )
    return hash_conflicts_df.select(*key_cols).union(
        joined_df.where(~is_prefix_match).select(*key_cols)
    )


def append_records(
    records_df: DataFrame,
    path: str,
    position_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the records from :func:`assign_file_ids` that are new, and return the full table.

    Fails without writing if conflicting records share the same ``file_id`` and position.
    """
    spark = records_df.sparkSession
    key_cols = ["file_id", position_col]
    combined_df = records_df
    if filesystem.exists(spark, path):
        combined_df = records_df.unionByName(
            spark.read.schema(records_df.schema).parquet(path)
        )
    require_empty(
        _find_conflicting_records(combined_df, key_cols),
        f"two logs that begin alike then differ: {path}",
    )
    deduplicated_df = keep_last_per_key(records_df, key_cols, [length("arg")])
    return append_new_rows(deduplicated_df, path, key_cols, partition_by).drop(
        "content_hash"
    )
