"""Comparison of one workload replayed on two server versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_multiply,
    when,
)

from fleetlens.functions.columns import any_of, is_finite, is_true
from fleetlens.functions.times import MICROS_PER_SECOND
from fleetlens.operators.digest import with_query_class
from fleetlens.session import checkpoint

# Minimum percent change to report in each power-of-ten latency bucket, from 1 us to 10 s and above.
_CHANGE_THRESHOLD_PERCENTS = [500, 100, 100, 500, 50, 50, 20, 1]


def pair_runs(results: DataFrame) -> DataFrame:
    """Join each statement's results from the two runs as structs ``old`` and ``new``.

    Statements missing from either run are dropped. Null arrays become empty. ``micros`` is the
    query time in whole microseconds, or null unless the time is finite and non-negative.
    """
    seconds = col("query_time")
    micros = seconds_to_micros(seconds)
    result_rows = transform("result_rows", lambda row: coalesce(row, array()))
    outcome = struct(
        "arg",
        "error_code",
        when(is_finite(seconds) & (seconds >= 0), micros).alias("micros"),
        coalesce(array_compact("warning_codes"), array()).alias("warnings"),
        coalesce(result_rows, array()).alias("rows"),
    )

    def select_run(run_name: str) -> DataFrame:
        return results.where(col("run_name") == run_name).select(
            "statement_id", outcome.alias(run_name)
        )

    return select_run("old").join(select_run("new"), "statement_id")


def find_unpaired_statements(results: DataFrame) -> DataFrame:
    """Return the statements that appear in only one of the two runs."""
    run_counts = (
        results.where(col("run_name").isin("old", "new"))
        .groupBy("statement_id")
        .count()
    )
    return run_counts.where(col("count") == 1).select("statement_id")


def _error_count() -> Column:
    return sum(
        col(f"{run_name}.error_code").isNotNull().cast("int")
        for run_name in ("old", "new")
    )


def _filter_successful(pairs: DataFrame) -> DataFrame:
    return pairs.where(_error_count() == 0)


def _warnings_only_in(
    run_name: str, other_run_name: str, ignore_warnings: Sequence[int]
) -> Column:
    exclusive_codes = array_except(f"{run_name}.warnings", f"{other_run_name}.warnings")
    return sort_array(
        array_except(exclusive_codes, lit(list(ignore_warnings)).cast("array<int>"))
    )


def find_warning_differences(
    pairs: DataFrame, ignore_warnings: Sequence[int] = ()
) -> DataFrame:
    """Find warning codes raised by only one run, for statements that succeeded in both."""
    return (
        _filter_successful(pairs)
        .select(
            "statement_id",
            _warnings_only_in("old", "new", ignore_warnings).alias("gone_codes"),
            _warnings_only_in("new", "old", ignore_warnings).alias("new_codes"),
        )
        .where(size("gone_codes") + size("new_codes") > 0)
    )


def find_row_differences(pairs: DataFrame, max_examples: int = 3) -> DataFrame:
    """Diff result rows by position, returning each statement's first changed and unmatched rows."""
    old_rows = col("old.rows")
    new_rows = col("new.rows")
    changed_indices = array_compact(
        transform(old_rows, lambda row, i: when(row != get(new_rows, i), i))
    )
    min_size = least(size(old_rows), size(new_rows))
    max_size = greatest(size(old_rows), size(new_rows))
    unmatched_indices = F.filter(
        sequence(min_size, min_size + max_examples - 1), lambda i: i < max_size
    )
    index = col("index")
    difference = when(index >= size(new_rows), "missing").when(
        index >= size(old_rows), "extra"
    )
    return (
        _filter_successful(pairs)
        .withColumn(
            "index",
            explode(
                concat(F.slice(changed_indices, 1, max_examples), unmatched_indices)
            ),
        )
        .select(
            "statement_id",
            (index + 1).cast("bigint").alias("row_no"),
            difference.otherwise("changed").alias("difference"),
            get(old_rows, index).alias("old_row"),
            get(new_rows, index).alias("new_row"),
            size(old_rows).cast("bigint").alias("old_count"),
            size(new_rows).cast("bigint").alias("new_count"),
        )
    )


def seconds_to_micros(seconds: Column) -> Column:
    """Convert seconds to microseconds, rounded to the nearest integer."""
    return F.round(seconds * MICROS_PER_SECOND).try_cast("bigint")


def _latency_bucket(micros: Column) -> Column:
    return (
        least(length(micros.cast("string")), lit(len(_CHANGE_THRESHOLD_PERCENTS))) - 1
    )


def classify_timing_change(old_us: Column, new_us: Column) -> Column:
    """Classify a latency change as ``different_bin``, ``within_bin`` or null if insignificant."""
    abs_diff = F.abs(new_us - old_us).cast("decimal(20,0)")
    min_us = least(old_us, new_us)
    is_significant = (abs_diff > 0) & (
        abs_diff * 100
        >= min_us * get(lit(_CHANGE_THRESHOLD_PERCENTS), _latency_bucket(old_us))
    )
    return when(
        _latency_bucket(old_us) != _latency_bucket(new_us), "different_bin"
    ).when(is_significant, "within_bin")


def find_timing_changes(pairs: DataFrame) -> DataFrame:
    """Find statements whose latency moved to another bucket or changed significantly within one."""
    old_us, new_us = col("old_us"), col("new_us")
    return (
        _filter_successful(pairs)
        .selectExpr("statement_id", "old.micros AS old_us", "new.micros AS new_us")
        .dropna()
        .withColumns(
            {"old_bin": _latency_bucket(old_us), "new_bin": _latency_bucket(new_us)}
        )
        .withColumns(
            {
                "change_kind": classify_timing_change(old_us, new_us),
                "is_slower": new_us > old_us,
            }
        )
        .where(col("change_kind").isNotNull())
    )


def count_regressions_by_class(
    pairs: DataFrame,
    slowdown_factor: int = 10,
    max_examples: int = 3,
    ignore_warnings: Sequence[int] = (),
) -> DataFrame:
    """Count statements with errors, slowdowns or differing warnings or rows per query class."""
    old_us = col("old.micros")
    new_us = col("new.micros")
    changed_codes = concat(
        _warnings_only_in("old", "new", ignore_warnings),
        _warnings_only_in("new", "old", ignore_warnings),
    )
    both_succeeded = _error_count() == 0
    regression_flags = {
        "one_failed": _error_count() == 1,
        "slower": both_succeeded
        & (old_us > 0)
        & (new_us >= try_multiply(old_us, lit(slowdown_factor))),
        "warning_diffs": both_succeeded & (size(changed_codes) > 0),
        "row_diffs": both_succeeded & (col("old.rows") != col("new.rows")),
    }
    flags = {"both_failed": _error_count() == 2, **regression_flags}
    flagged = checkpoint(
        with_query_class(pairs, "old.arg").select(
            "query_id",
            "statement_id",
            *[is_true(flag).alias(name) for name, flag in flags.items()],
        )
    )
    counts = flagged.groupBy("query_id").agg(
        count("*").alias("pairs"), *[count_if(name).alias(name) for name in flags]
    )
    # Spark also applies a row_number limit before the shuffle, so a skewed class shuffles few rows.
    row_number = F.row_number().over(
        Window.partitionBy("query_id").orderBy("statement_id")
    )
    first_examples = (
        flagged.where(any_of(col(name) for name in regression_flags))
        .withColumn("place", row_number)
        .where(col("place") <= max_examples)
        .groupBy("query_id")
        .agg(sort_array(collect_list("statement_id")).alias("example_ids"))
    )
    report = counts.join(first_examples, "query_id", "left")
    return report.withColumn("example_ids", coalesce("example_ids", array()))
