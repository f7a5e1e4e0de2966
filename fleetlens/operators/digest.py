"""Query digests: events aggregated by query class, with totals, latency statistics and ranks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    grouping,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from fleetlens.functions import histograms
from fleetlens.functions.columns import is_finite, is_true, fill_null, divide_or_zero
from fleetlens.functions.sql_text import fingerprint, query_id
from fleetlens.functions.times import seconds_between
from fleetlens.operators.ordered import (
    Ordering,
    running_row_number,
    running_sum,
    with_running_measures,
)
from fleetlens.operators.rows import share_of_total, with_computed_once
from fleetlens.operators.skew import with_group_totals


def with_query_class(events: DataFrame, text_col: str = "arg") -> DataFrame:
    """Filter to events with a non-null statement and add ``fingerprint`` and ``query_id``."""
    fingerprinted = with_computed_once(
        events.where(col(text_col).isNotNull()), fingerprint=fingerprint(text_col)
    )
    return fingerprinted.withColumn("query_id", query_id("fingerprint"))


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null statement and a finite, non-negative ``query_time``."""
    query_time = col("query_time")
    return events.where(
        col("arg").isNotNull() & is_finite(query_time) & (query_time >= 0)
    )


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate redelivered events, shuffling only ``event_id`` and the requested columns."""
    return events.select("event_id", *columns).distinct()


def get_distinct_timed_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated timed events with ``query_time`` and the given event or class columns."""
    return deduplicate_events(
        with_query_class(filter_timed_events(events)), "query_time", *columns
    )


def _min_max_aggregates() -> list[Column]:
    return [
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _aggregate_buckets(
    bucketed: DataFrame, group_cols: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per bucket, then per class, so a hot class is reduced to at most 1,000 rows."""
    sums = [
        F.sum(name).alias(name)
        for name in ("partials", "calls", "total_time", *also_sum)
    ]
    histogram = sort_array(collect_list(struct("bucket", col("calls").alias("n"))))
    bucket_totals = bucketed.groupBy(*group_cols, "bucket").agg(
        *sums, *_min_max_aggregates()
    )
    return bucket_totals.groupBy(*group_cols).agg(
        *sums, *_min_max_aggregates(), histogram.alias("histogram")
    )


def build_latency_digest(
    events: DataFrame, group_cols: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Aggregate timed events into one mergeable, bounded-size row per class.

    Each row holds ``calls``, total, minimum and maximum time, first and last ``ts``, a
    ``histogram``, and the sums of any additional columns named in ``also_sum``.
    """
    query_time, ts = col("query_time"), col("ts")
    bucketed = events.withColumns(
        {
            "bucket": histograms.time_bucket(query_time),
            "partials": lit(0),
            "calls": lit(1),
            **dict.fromkeys(("total_time", "min_time", "max_time"), query_time),
            **dict.fromkeys(("first_seen", "last_seen"), ts),
        }
    )
    return _aggregate_buckets(bucketed, group_cols, also_sum).drop("partials")


def merge_latency_digests(digests: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up latency digests to a coarser grain; ``partials`` counts the merged input rows."""
    is_first_entry = col("entry_no") == 0
    bucketed = digests.select(
        "*", posexplode("histogram").alias("entry_no", "entry")
    ).withColumns(
        {
            "bucket": col("entry.bucket"),
            "calls": col("entry.n"),
            "partials": is_first_entry.cast("int"),
            "total_time": when(is_first_entry, col("total_time")),
        }
    )
    return _aggregate_buckets(bucketed, group_cols)


def _exact_or_approximate(exact: Column, approximate: Column) -> Column:
    """Use the exact value if min and max time determine it, else an estimate within one bucket."""
    is_exact = (col("min_time") == col("max_time")) | (col("calls") == 2)
    return when(is_exact, exact).otherwise(approximate)


def median_time() -> Column:
    """Return the median query time of a latency digest row."""
    approximate = histograms.histogram_median(col("histogram"), col("calls"))
    return _exact_or_approximate(
        (col("min_time") + col("max_time")) / 2, approximate
    ).alias("median_time")


def p95_time() -> Column:
    """Return the 95th percentile query time of a latency digest row."""
    approximate = histograms.histogram_p95(col("histogram"), col("calls"))
    return _exact_or_approximate(col("max_time"), approximate).alias("p95_time")


def stddev_time() -> Column:
    """Return the standard deviation of query time for a latency digest row."""
    time_range = col("max_time") - col("min_time")
    approximate = histograms.histogram_stddev(col("histogram"), col("calls"))
    return _exact_or_approximate(
        time_range / 2**0.5, least(approximate, time_range / 2)
    ).alias("stddev_time")


def _order_by_total_time_desc() -> Ordering:
    # Round to microseconds so that floating-point summation order cannot change the ranking.
    return Ordering([], [F.round("total_time", 6).desc(), col("fingerprint").desc()])


def with_class_rank(digest: DataFrame) -> DataFrame:
    """Add ``class_rank``, starting at 1 for the class with the highest total time."""
    return with_running_measures(
        digest, _order_by_total_time_desc(), class_rank=running_row_number()
    )


def _build_fingerprint_digest(events: DataFrame) -> DataFrame:
    """Build a latency digest per ``fingerprint``, deduplicating events that have an ``event_id``.

    To reduce shuffle size, event rows carry only the ``query_id``. The fingerprint text is emitted
    in a separate row, deduplicated map-side, and reattached to its class after aggregation.
    """
    if "event_id" not in events.columns:
        return build_latency_digest(events, ["fingerprint"])
    is_text = col("is_text")
    event_and_text_rows = events.withColumn(
        "is_text", explode(lit([False, True]))
    ).select(
        "query_id",
        when(is_text, col("fingerprint")).alias("text"),
        *[
            when(~is_text, col(name)).alias(name)
            for name in ("event_id", "query_time", "ts")
        ],
    )
    return (
        build_latency_digest(event_and_text_rows.distinct(), ["query_id", "text"])
        .withColumn("fingerprint", F.max("text").over(Window.partitionBy("query_id")))
        .where(col("text").isNull())
    )


def profile(
    events: DataFrame,
    top_count: int = 20,
    top_share: float = 0.95,
    outlier_calls: int = 10,
    outlier_p95: float = 1.0,
) -> DataFrame:
    """Rank the fingerprints of timed events by total time and flag top and outlier classes.

    ``reason`` is ``top`` for up to ``top_count`` classes, until they cover ``top_share`` of total
    time; ``outlier`` for other classes that are both frequent and slow; otherwise ``misc``.
    """
    digest, ordering = _order_by_total_time_desc().pin(
        _build_fingerprint_digest(events)
    )
    ranked = with_running_measures(
        digest.withColumn("time_share", share_of_total(digest, "total_time")),
        ordering,
        class_rank=running_row_number(),
        share_so_far=running_sum("time_share"),
    )
    preceding_share = col("share_so_far") - col("time_share")
    is_top = (col("class_rank") <= top_count) & (preceding_share < top_share)
    is_outlier = (col("calls") >= outlier_calls) & (col("p95_time") >= outlier_p95)
    time_per_call = col("total_time") / col("calls")
    return ranked.select("*", p95_time(), stddev_time()).select(
        query_id("fingerprint").alias("query_id"),
        "fingerprint",
        "class_rank",
        "calls",
        "total_time",
        "time_share",
        time_per_call.alias("time_per_call"),
        "p95_time",
        divide_or_zero(F.pow("stddev_time", 2), time_per_call).alias(
            "variance_to_mean"
        ),
        when(is_top, "top")
        .when(is_outlier, "outlier")
        .otherwise("misc")
        .alias("reason"),
    )


def build_digest_with_samples(events: DataFrame, log_order: Sequence[str]) -> DataFrame:
    """Aggregate each class and keep its slowest statement, the latest by ``log_order`` on a tie."""
    slowest_statement = F.max(struct("query_time", *log_order, "arg"))["arg"]
    return events.groupBy("query_id", "fingerprint").agg(
        count("*").alias("calls"),
        count_distinct("server").alias("servers"),
        F.sum("query_time").alias("total_time"),
        F.min("query_time").alias("min_time"),
        F.max("query_time").alias("max_time"),
        F.sum("lock_time").alias("total_lock_time"),
        F.sum("rows_examined").alias("total_rows_examined"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        slowest_statement.alias("worst_sample"),
    )


def build_cost_digest(
    events: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Aggregate calls, query time and examined rows per class; supports batch and streaming."""
    return events.groupBy(*group_cols).agg(
        count("*").alias("calls"),
        F.sum("query_time").alias("total_time"),
        F.max("query_time").alias("max_time"),
        F.sum("rows_examined").alias("total_rows_examined"),
    )


def build_measure_digest(
    events: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute count, sum, min, max, mean and share of the total per class and measure.

    Events with a null in ``group_cols`` are skipped, as are null and non-finite values.
    """
    measure_cols = [
        value.cast("double").alias(name) for name, value in measures.items()
    ]
    digest = (
        events.dropna(subset=list(group_cols))
        .unpivot(list(group_cols), measure_cols, "measure", "value")
        .where(is_finite("value"))
        .groupBy(*group_cols, "measure")
        .agg(
            count("*").alias("events"),
            F.sum("value").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            avg("value").alias("mean"),
        )
    )
    with_totals = with_group_totals(digest, ["measure"], overall=F.sum("total"))
    return with_totals.withColumn("share", try_divide("total", "overall")).drop(
        "overall"
    )


def compute_overall_totals(events: DataFrame) -> DataFrame:
    """Compute totals, QPS and concurrency of timed events, per server and fleet-wide."""
    class_totals = events.groupBy("server", "query_id").agg(
        count("*").alias("events"),
        F.sum("query_time").alias("total_time"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    measures = {
        "events": F.sum("events"),
        "classes": count_distinct("query_id"),
        "total_time": F.sum("total_time"),
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
    }
    totals = class_totals.rollup("server").agg(
        when(grouping("server") == 1, "fleet").otherwise("server").alias("scope"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    elapsed_seconds = seconds_between("first_seen", "last_seen")
    return totals.select(
        "scope",
        fill_null("server", "").alias("server"),
        *measures,
        try_divide("events", elapsed_seconds).alias("qps"),
        try_divide("total_time", elapsed_seconds).alias("concurrency"),
    )


def build_decade_histogram(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count calls per class and latency order of magnitude, excluding times under a microsecond."""
    counts = (
        events.where(col("query_time") >= histograms.MIN_TIME)
        .withColumn("bucket", histograms.time_bucket("query_time"))
        .groupBy(*group_cols, histograms.decade("bucket").alias("decade"))
        .agg(count("*").alias("calls"))
    )
    class_calls = F.sum("calls").over(Window.partitionBy(*group_cols))
    return counts.withColumn("call_share", col("calls") / class_calls)


def compute_daily_metrics(events: DataFrame) -> DataFrame:
    """Aggregate the metrics of timed events per day and query class."""
    timestamped_events = events.where(col("ts").isNotNull())
    return timestamped_events.groupBy(
        col("ts").cast("date").alias("log_date"), "query_id"
    ).agg(
        count("*").alias("calls"),
        F.min("ts").alias("ts_min"),
        F.max("ts").alias("ts_max"),
        F.sum("query_time").alias("total_time"),
        F.min("query_time").alias("min_time"),
        F.max("query_time").alias("max_time"),
        avg("query_time").alias("mean_time"),
        F.sum("rows_sent").alias("total_rows_sent"),
        F.sum("rows_examined").alias("total_rows_examined"),
    )


def upsert_review_table(
    review_table: DataFrame | None, events: DataFrame, batch_no: int
) -> DataFrame:
    """Upsert a batch's query classes into the review table.

    New classes are inserted. Existing classes only have ``first_seen`` and ``last_seen`` extended;
    all other columns, including reviewer annotations, are preserved.
    """
    batch_classes = events.groupBy("query_id", "fingerprint").agg(
        min_by("arg", "event_id").alias("sample_arg"),
        lit(batch_no).alias("first_batch"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        lit(None).cast("string").alias("reviewed_by"),
        lit(None).cast("date").alias("reviewed_on"),
        lit(None).cast("string").alias("comments"),
    )
    if review_table is None:
        return batch_classes
    combined = review_table.withColumn("_known", lit(True)).unionByName(
        batch_classes, allowMissingColumns=True
    )
    preserved_cols = [
        name
        for name in review_table.columns
        if name not in ("query_id", "first_seen", "last_seen")
    ]
    merged = combined.groupBy("query_id").agg(
        max_by(struct(*preserved_cols), is_true(col("_known"))).alias("kept"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("*", "kept.*").select(*review_table.columns)
