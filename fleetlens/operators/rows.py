"""Row-level building blocks shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    max_by,
    min_by,
    regexp_replace,
    split,
    struct,
    try_divide,
)

from fleetlens.functions.columns import Predicate, as_predicate
from fleetlens.functions.times import TimeBound, in_time_range


class ParseResult(NamedTuple):
    """The result of parsing raw input: valid rows, and rejected rows for manual review."""

    accepted: DataFrame
    rejected: DataFrame


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan of few files before expensive per-row processing.

    A small file often has a single row group, which one task reads regardless of input splits,
    yet it can take minutes of regex matching. Large inputs already use every core and are
    returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= 2 * parallelism
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, *keys) if is_small else df


def filter_events(
    events: DataFrame,
    since: TimeBound | None = None,
    until: TimeBound | None = None,
    where: Predicate | None = None,
) -> DataFrame:
    """Filter events by ``since <= ts < until`` and the ``where`` predicate; each is optional."""
    return events.where(in_time_range("ts", since, until) & as_predicate(where))


def observe_count(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``df`` with an observation attached and a function counting ``condition`` matches.

    Call the function after an action has run on the returned DataFrame; the count is collected
    during that action. Spark drops the metric if its stage turns out empty, and only then is the
    input scanned again.
    """
    observation = Observation()

    def get_count() -> int:
        try:
            return observation.get["matches"]
        except (KeyError, Py4JJavaError):
            return df.where(condition).count()

    return df.observe(observation, count_if(condition).alias("matches")), get_count


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns used by downstream filters, evaluating each only once.

    With a plain projection, predicate pushdown inlines the whole expression into every filter
    that references it. The optimizer cannot do that with the output of a generator.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def extract_regex_groups(
    df: DataFrame, text_col: str, pattern: str, group_names: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``text_col`` fully matches ``pattern`` and add capture groups as columns.

    All groups come from one match. Unmatched groups are empty, and only the last may span lines.
    """
    anchored_pattern = rf"(?d)\A(?:{pattern})\z"
    replacement = "\n".join(f"${number}" for number in range(1, len(group_names) + 1))
    groups = split(
        regexp_replace(text_col, anchored_pattern, replacement), "\n", len(group_names)
    )
    matched = with_computed_once(
        df.where(col(text_col).rlike(anchored_pattern)), _groups=groups
    )
    group_cols = {name: get("_groups", index) for index, name in enumerate(group_names)}
    return matched.withColumns(group_cols).drop("_groups")


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Uses an aggregate so hot keys combine map-side."""
    values = struct(*[name for name in df.columns if name not in keys])
    last_rows = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_row"))
    return last_rows.select(*keys, "_row.*").select(*df.columns)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Uses an aggregate so hot keys combine map-side."""
    values = struct(*[name for name in df.columns if name not in keys])
    first_rows = df.groupBy(*keys).agg(min_by(values, struct(*order_by)).alias("_row"))
    return first_rows.select(*keys, "_row.*").select(*df.columns)


def share_of_total(df: DataFrame, value_col: str) -> Column:
    """Divide ``value_col`` by its sum over ``df``; the result is null if that sum is 0."""
    total = df.select(F.sum(value_col).cast("double")).scalar()
    return try_divide(col(value_col).cast("double"), total)
