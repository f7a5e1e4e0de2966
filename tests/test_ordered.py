"""Test that block-wise ordered operators match Spark window functions for any block boundaries."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    last,
    lit,
    row_number,
    struct,
)

from fleetlens.operators import ordered, quantiles
from fleetlens.operators.ordered import Ordering
from tests.support import assert_same_rows, group_by_key


@pytest.fixture(scope="module")
def rows(spark):
    choice = random.Random(1).choice
    data = [
        (choice(["hot"] * 4 + ["cold", None]), n, choice([None, 1, 1, 7]))
        for n in range(-50, 250)
    ]
    return spark.createDataFrame(data, "key string, n bigint, value bigint")


@pytest.fixture(params=[1, 16, None], ids=["one row", "some rows", "by range"])
def ordering(request, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return Ordering(["key"], ["n"], request.param and floor(col("n") / request.param))


@pytest.fixture
def window(spark):
    return Window.partitionBy("key").orderBy("n")


def test_running_measures(rows, ordering, window):
    actual = ordered.with_running_measures(
        rows,
        ordering,
        total=ordered.running_sum("value"),
        peak=ordered.running_max("value", include_current=False),
        place=ordered.running_row_number(),
        filled=ordered.forward_fill("value"),
        before=ordered.previous_row("value"),
    )
    expected = rows.select(
        "*",
        coalesce(F.sum("value").over(window), lit(0)),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        row_number().over(window),
        last("value", ignorenulls=True).over(window),
        lag(struct("value")).over(window),
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_run_numbers_continue_across_blocks(rows, ordering, window):
    changed = ~struct("value").eqNullSafe(lag(struct("value")).over(window))
    expected = rows.withColumn("run", changed).withColumn(
        "run", count_if("run").over(window)
    )
    actual = ordered.with_run_numbers(rows, ordering, ["value"])
    assert_same_rows(actual.collect(), expected.collect())


def test_trailing_window_includes_rows_from_previous_block(rows, window):
    def trailing_sum(window_spec):
        return {"recent": F.sum("value").over(window_spec.rangeBetween(-5, 0))}

    actual = ordered.with_trailing_window(
        rows, ["key"], "n", 5, trailing_sum, frames_per_block=2
    )
    assert_same_rows(actual.collect(), rows.withColumns(trailing_sum(window)).collect())


@pytest.mark.parametrize("max_small", [0, 100, 1000])
def test_quantiles_are_exact_for_small_and_large_groups(rows, configure, max_small):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    quantile_specs = {
        "between": quantiles.interpolated_quantile(95),
        "nearest": quantiles.nearest_rank_quantile(50),
        "closest": quantiles.rounded_rank_quantile(95),
        "last": quantiles.floor_index_quantile(100),
    }
    squares_df = rows.withColumn("square", col("n") * col("n"))
    actual = quantiles.compute_exact_quantiles(
        squares_df, ["key"], "square", quantile_specs, max_small
    )
    expected = []
    for key, group in group_by_key(squares_df.collect(), lambda row: row.key).items():
        values = sorted(row.square for row in group)
        n = len(group)
        discrete_quantiles = (
            values[math.ceil(n / 2) - 1],
            values[math.floor(0.95 * n + 0.5) - 1],
            values[-1],
        )
        expected.append((key, n, float(np.percentile(values, 95)), *discrete_quantiles))
    assert_same_rows(actual.collect(), expected)
