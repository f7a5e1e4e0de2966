"""Service levels, burn-rate alerts, incident statistics and change-log retention.

Requests are pre-aggregated per day or minute, so window partition sizes are bounded by the time
range, no matter how skewed traffic is towards one service.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from fleetlens.functions.columns import fill_null
from fleetlens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    from_epoch_micros,
    micros,
    time_bucket_index,
    seconds_between,
)


@dataclass(frozen=True)
class BurnRateRule:
    """Alert rule that fires when the error budget burn rate exceeds ``factor`` in both windows."""

    severity: str
    long_window: timedelta
    short_window: timedelta
    factor: float


BURN_RATE_RULES = (
    BurnRateRule("page_now", HOUR, 5 * MINUTE, 14.4),
    BurnRateRule("page", 6 * HOUR, 30 * MINUTE, 6),
    BurnRateRule("ticket", 3 * DAY, 6 * HOUR, 1),
)


def _error_budget(objective: float) -> Fraction:
    return 1 - Fraction(str(objective))


def _exceeds_ratio(
    bad_count: Column, total_count: Column, threshold: Fraction
) -> Column:
    """Compare using integer arithmetic, so a ratio exactly at the threshold never exceeds it."""
    return bad_count * threshold.denominator > total_count * threshold.numerator


def count_requests(requests: DataFrame, period: Column) -> DataFrame:
    """Count total and ``is_bad`` requests per service and period, for batch or streaming input."""
    return requests.groupBy("service", period).agg(
        count("*").alias("requests"), count_if("is_bad").alias("bad_requests")
    )


def compute_service_levels(
    requests: DataFrame, objective: float, window_days: int = 30
) -> DataFrame:
    """Compute rolling ``window_days`` and month-to-date availability per service and day."""
    daily_counts = count_requests(requests, col("ts").cast("date").alias("report_date"))
    rolling_window = (
        Window.partitionBy("service")
        .orderBy(unix_date("report_date"))
        .rangeBetween(1 - window_days, 0)
    )
    month_window = Window.partitionBy("service", trunc("report_date", "month")).orderBy(
        "report_date"
    )
    bad_count = F.sum("bad_requests")
    total_count = F.sum("requests")
    error_ratio = bad_count.over(rolling_window) / total_count.over(rolling_window)
    return daily_counts.withColumns(
        {
            "rolling_sli": 1 - error_ratio,
            "month_sli": 1
            - bad_count.over(month_window) / total_count.over(month_window),
            "budget_used": error_ratio / float(_error_budget(objective)),
            "slo_met": ~_exceeds_ratio(
                bad_count.over(rolling_window),
                total_count.over(rolling_window),
                _error_budget(objective),
            ),
        }
    )


def evaluate_burn_rate_alerts(
    requests: DataFrame,
    objective: float,
    rules: Sequence[BurnRateRule] = BURN_RATE_RULES,
) -> DataFrame:
    """Evaluate the rules at the end of every minute in which a service had a request."""
    budget = _error_budget(objective)
    service_window = Window.partitionBy("service").orderBy("minute")

    def rolling_sum(count_col: str, window: timedelta) -> Column:
        # Subtract two cumulative sums: unlike a sliding sum, the cost is independent of frame size.
        expired_frame = service_window.rangeBetween(
            Window.unboundedPreceding, -(window // MINUTE)
        )
        return F.sum(count_col).over(service_window) - fill_null(
            F.sum(count_col).over(expired_frame), 0
        )

    def evaluate_rule(rule: BurnRateRule) -> Column:
        long_counts, short_counts = (
            (rolling_sum("bad_requests", window), rolling_sum("requests", window))
            for window in (rule.long_window, rule.short_window)
        )
        threshold = budget * Fraction(str(rule.factor))
        return struct(
            lit(rule.severity).alias("severity"),
            (try_divide(*long_counts) / float(budget)).alias("long_burn"),
            (try_divide(*short_counts) / float(budget)).alias("short_burn"),
            (
                _exceeds_ratio(*long_counts, threshold)
                & _exceeds_ratio(*short_counts, threshold)
            ).alias("fires"),
        )

    minute_end = from_epoch_micros((col("minute") + 1) * micros(MINUTE))
    return (
        count_requests(requests, time_bucket_index("ts", MINUTE).alias("minute"))
        .withColumn("verdicts", array(*[evaluate_rule(rule) for rule in rules]))
        .select("service", minute_end.alias("evaluated_at"), inline_outer("verdicts"))
        .where("fires")
        .drop("fires")
    )


def compute_incident_statistics(incidents: DataFrame) -> DataFrame:
    """Compute MTTD, MTTA, MTTM, MTTR and MTBF in minutes per service and severity."""

    def mean_minutes(start_col: str, end_col: str) -> Column:
        return (
            avg(
                when(
                    col(end_col) >= col(start_col), seconds_between(start_col, end_col)
                )
            )
            / 60
        )

    # The gaps between consecutive starts sum to the total span, so their mean needs no sort.
    span_minutes = seconds_between(F.min("started_at"), F.max("started_at")) / 60
    return (
        incidents.dropna(subset=["service", "severity", "started_at"])
        .groupBy("service", "severity")
        .agg(
            count("*").alias("incidents"),
            mean_minutes("started_at", "detected_at").alias("mttd"),
            mean_minutes("detected_at", "acknowledged_at").alias("mtta"),
            mean_minutes("started_at", "mitigated_at").alias("mttm"),
            mean_minutes("started_at", "resolved_at").alias("mttr"),
            try_divide(span_minutes, count("*") - 1).alias("mtbf"),
        )
    )


def summarise_log_retention(messages: DataFrame, recent_window: timedelta) -> DataFrame:
    """Count messages per partition and routing key, and add each partition's retained hours."""
    deduplicated = messages.select(
        "log_pos",
        "partition_no",
        fill_null("routing_key", "").alias("routing_key"),
        "ts",
        col("payload").isNull().alias("is_tombstone"),
    ).distinct()
    cutoff = messages.select(F.max("ts") - lit(recent_window)).scalar()
    key_counts = (
        deduplicated.withColumn("is_recent", col("ts") > cutoff)
        .groupBy("partition_no", "routing_key")
        .agg(
            count("*").alias("messages"),
            count_if("is_tombstone").alias("tombstones"),
            count_if("is_recent").alias("recent_messages"),
        )
    )
    retained_hours = seconds_between(F.min("ts"), F.max("ts")) / HOUR.total_seconds()
    partition_retention = messages.groupBy("partition_no").agg(
        retained_hours.alias("retained_hours")
    )
    return key_counts.join(partition_retention, "partition_no")
