"""Bounded, deterministic sampling of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from fleetlens.functions.columns import lookup

MAX_CLASSES = 1000


def balanced_sample(
    df: DataFrame, label_col: str, key: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows, roughly balanced across non-null values of ``label_col``.

    Rows are selected by the hash of ``key``, so the result is deterministic and only the sample is
    sorted. Adds ``sample_weight``, the number of input rows that each sampled row represents.
    """
    labelled = df.where(col(label_col).isNotNull())
    class_counts = labelled.groupBy(label_col).count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")
    if not class_counts:
        return labelled.withColumn("sample_weight", lit(1.0))
    sample_rate = lookup(
        {
            label: min(1.0, max_rows / len(class_counts) / count)
            for label, count in class_counts
        },
        label_col,
    )
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / 2**53
    sampled = (
        labelled.where(uniform_hash < sample_rate)
        .orderBy(uniform_hash, label_col)
        .limit(max_rows)
    )
    return sampled.withColumn("sample_weight", 1 / sample_rate)
