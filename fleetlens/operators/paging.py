"""Top-k, pagination and sampling. Each task keeps only its local top rows, avoiding a full sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, dense_rank, desc, lit, row_number, xxhash64


def paginate(
    df: DataFrame,
    order: Sequence[Column | str],
    limit: int,
    row_number_col: str,
    offset: int = 0,
) -> DataFrame:
    """Return ``limit`` sorted rows after ``offset``, numbered from 1 in ``row_number_col``."""
    page = df.orderBy(*order).offset(offset).limit(limit)
    return page.withColumn(row_number_col, row_number().over(Window.orderBy(*order)))


def is_after_cursor(cursor: Mapping[str, Column]) -> Column:
    """Build a keyset pagination predicate that matches the rows after ``cursor``.

    ``cursor`` maps each ascending sort column to a value. Columns are compared individually
    because a struct comparison cannot be pushed down to the scan.
    """
    (name, value), *rest = cursor.items()
    is_greater = col(name) > value
    return (
        is_greater | ((col(name) == value) & is_after_cursor(dict(rest)))
        if rest
        else is_greater
    )


def sample_rows(
    df: DataFrame, key: str, sample_size: int, seed: int, row_number_col: str
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly; the result depends only on ``seed`` and the keys."""
    return paginate(df, [xxhash64(lit(seed), key), key], sample_size, row_number_col)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the rows with a dense rank of at most ``n`` in each group, including ties.

    Spark also applies the limit before the shuffle, so a skewed group shuffles few rows.
    """
    ranked = df.withColumn(
        rank_col, dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def sort_and_limit(
    df: DataFrame, sort_spec: str, limit: int | None = None
) -> DataFrame:
    """Sort by a spec such as ``-calls,db``, where ``-`` means descending, and apply ``limit``."""
    sort_keys = [key.strip() for key in sort_spec.split(",")]
    sorted_df = df.orderBy(
        *[desc(key[1:]) if key[:1] == "-" else asc(key) for key in sort_keys]
    )
    return sorted_df if limit is None else sorted_df.limit(limit)
