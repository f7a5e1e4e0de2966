"""Log-scale latency histograms.

A histogram is an array of ``(bucket, n)`` structs in ascending order. There are at most 1,000
buckets, each 5% wide, so its size is bounded. Two histograms can be merged by summing counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    least,
    lit,
    log,
    rint,
    sqrt,
    struct,
    when,
)

from fleetlens.functions.columns import as_column, bind, floor_div

MIN_TIME = 0.000001
BUCKET_GROWTH_FACTOR = 1.05
LAST_BUCKET = 998
_UNDERFLOW_BUCKET = -1

# Indexes of the buckets containing 10 us, 100 us, 1 ms, 10 ms, 100 ms, 1 s and 10 s.
_DECADE_START_BUCKETS = (47, 94, 141, 188, 235, 283, 330)


def bucket_lower_bound(bucket: Column) -> Column:
    """Return a bucket's lower bound in seconds, or 0 for the bucket below :data:`MIN_TIME`."""
    return when(bucket == _UNDERFLOW_BUCKET, 0.0).otherwise(
        MIN_TIME * F.pow(lit(BUCKET_GROWTH_FACTOR), bucket)
    )


def time_bucket(seconds: Column | str) -> Column:
    """Return the bucket index for a finite, non-negative duration."""
    seconds = as_column(seconds)
    # The logarithm only finds the nearest edge; comparing against it keeps bucket boundaries exact.
    edge = least(
        rint(log(BUCKET_GROWTH_FACTOR, seconds / MIN_TIME)), lit(LAST_BUCKET)
    ).cast("int")
    bucket = edge - (bucket_lower_bound(edge) > seconds).cast("int")
    return when(seconds < MIN_TIME, _UNDERFLOW_BUCKET).otherwise(bucket)


def decade(bucket: Column | str) -> Column:
    """Map a bucket to its order of magnitude, from 0 (1 microsecond) to 7 (10 s and above)."""
    return sum(
        (as_column(bucket) >= start).cast("int") for start in _DECADE_START_BUCKETS
    )


def _entry_index_at_rank(histogram: Column, rank: Column) -> Column:
    """Return the index of the entry containing the value at the 1-based ``rank``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        cumulative_count = acc["seen"] + entry["n"]
        index = acc["index"] + (cumulative_count < rank).cast("int")
        return struct(cumulative_count.alias("seen"), index.alias("index"))

    initial = struct(lit(0).cast("bigint").alias("seen"), lit(0).alias("index"))
    return aggregate(histogram, initial, accumulate)["index"]


def _p95_rank(count: Column) -> Column:
    return when(count < 10, count).otherwise(floor_div(count * 19, 20))


def histogram_p95(histogram: Column, count: Column) -> Column:
    """Return the 95th percentile, or the maximum if there are fewer than ten values."""
    return bucket_lower_bound(
        get(histogram, _entry_index_at_rank(histogram, _p95_rank(count)))["bucket"]
    )


def histogram_median(histogram: Column, count: Column) -> Column:
    """Return the median; a middle bucket with one value may be averaged with the next bucket."""

    def median_at(index: Column) -> Column:
        middle_entry = get(histogram, index)
        next_entry = get(histogram, index + 1)
        value = bucket_lower_bound(middle_entry["bucket"])
        use_mean = (
            (_p95_rank(count) % 2 == 0)
            & (middle_entry["n"] == 1)
            & next_entry.isNotNull()
        )
        return when(
            use_mean, (value + bucket_lower_bound(next_entry["bucket"])) / 2
        ).otherwise(value)

    return bind(_entry_index_at_rank(histogram, floor_div(count, 2) + 1), median_at)


def histogram_stddev(histogram: Column, count: Column) -> Column:
    """Return the population standard deviation of the bucket values."""

    def moment(centre: Column, power: int) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            return acc + entry["n"] * F.pow(
                bucket_lower_bound(entry["bucket"]) - centre, power
            )

        return aggregate(histogram, lit(0.0), accumulate) / count

    return bind(moment(lit(0.0), 1), lambda mean: sqrt(moment(mean, 2)))
