"""Analyses of polled connection lists. Every function deduplicates redelivered rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    inline,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from fleetlens.functions.columns import all_of, any_of, is_true, fill_null
from fleetlens.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from fleetlens.operators.graphs import distances_to_sinks
from fleetlens.operators.ordered import (
    Ordering,
    previous_row,
    with_run_numbers,
    with_running_measures,
)
from fleetlens.operators.skew import with_group_totals
from fleetlens.session import checkpoint

_POLL_KEY = ("server", "poll_ts")


@dataclass(frozen=True)
class KillPolicy:
    """Thresholds and filters for detecting stuck sessions and stampedes of identical statements.

    ``match`` and ``ignore`` map a column to a regex that is tested against its full value. A
    session must match every ``match`` pattern and no ``ignore`` pattern.
    """

    busy_seconds: int = 60
    idle_seconds: int = 300
    match: Mapping[str, str] = field(default_factory=dict)
    ignore: Mapping[str, str] = field(default_factory=dict)
    stampede_size: int = 3
    stampede_seconds: int = 90


def _deduplicate_sessions(polls: DataFrame, *columns: Column | str) -> DataFrame:
    return polls.select(*_POLL_KEY, "conn_id", *columns).distinct()


def summarise_sessions(polls: DataFrame) -> DataFrame:
    """Aggregate session counts and active time by command, user, host, database and state."""
    dimensions = {
        "command": col("command"),
        "user_name": col("user_name"),
        "host": substring_index("host", ":", 1),
        "db": col("db"),
        "state": col("state"),
    }
    sessions = _deduplicate_sessions(
        polls,
        (~col("command").eqNullSafe("Sleep")).alias("is_working"),
        fill_null("time_s", 0).alias("time_s"),
        *[fill_null(value, "").alias(name) for name, value in dimensions.items()],
    )
    seconds = when(col("is_working") | (col("dimension") == "command"), col("time_s"))
    return (
        sessions.unpivot(
            ["is_working", "time_s"], list(dimensions), "dimension", "dimension_value"
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            count("*").alias("sessions"),
            count_if("is_working").alias("working"),
            fill_null(F.sum(seconds), 0).alias("total_time_s"),
            fill_null(F.max(seconds), 0).alias("max_time_s"),
        )
    )


def find_kill_candidates(polls: DataFrame, policy: KillPolicy) -> DataFrame:
    """Return the sessions that match ``policy``, with a flag for each kill strategy.

    Matching sessions are grouped by poll and statement. ``kill_oldest`` flags the longest-running
    session in a group; ``kill_stampede`` flags all the others if the group meets the stampede size
    and duration thresholds. Replication threads never match.
    """

    def build_conditions(patterns: Mapping[str, str]) -> list[Column]:
        return [
            is_true(col(name).rlike(rf"(?s)\A(?:{p})\z"))
            for name, p in patterns.items()
        ]

    command = col("command")
    seconds = col("time_s")
    reason = when((command == "Query") & (seconds >= policy.busy_seconds), "busy").when(
        (command == "Sleep") & (seconds >= policy.idle_seconds), "idle"
    )
    exclusions = build_conditions(
        {"command": "Binlog Dump", "user_name": "system user"}
    ) + build_conditions(policy.ignore)
    matched = polls.where(
        reason.isNotNull()
        & all_of(build_conditions(policy.match))
        & ~any_of(exclusions)
    )
    candidates = with_group_totals(
        _deduplicate_sessions(matched, reason.alias("reason"), "time_s", "info"),
        [*_POLL_KEY, "info"],
        class_size=count("*"),
        longest=F.max("time_s"),
        oldest=min_by("conn_id", struct(-seconds, "conn_id")),
    )
    is_oldest = col("conn_id") == col("oldest")
    is_stampede = (col("class_size") >= policy.stampede_size) & (
        col("longest") > policy.stampede_seconds
    )
    return candidates.withColumns(
        {"kill_oldest": is_oldest, "kill_stampede": ~is_oldest & is_stampede}
    ).drop("info", "longest", "oldest")


def _is_same_execution(before: Column, row: Column) -> Column:
    timer_delta = row["time_s"] - before["time_s"]
    start_drift = (
        micros_between(before["poll_ts"], row["poll_ts"])
        - timer_delta * MICROS_PER_SECOND
    )
    restarted = is_true((timer_delta < 0) | (start_drift > MICROS_PER_SECOND))
    return (
        (before["next_poll"] == row["poll_ts"])
        & (before["info"] == row["info"])
        & ~restarted
    )


def reconstruct_executions(polls: DataFrame) -> DataFrame:
    """Reconstruct completed statement executions from the polls in which they were running.

    An execution ends when its connection disappears, its SQL text changes or its timer restarts.
    """
    poll_times = polls.select(*_POLL_KEY).distinct()
    next_polls = with_running_measures(
        poll_times,
        Ordering.by_time(["server"], "poll_ts"),
        before=previous_row("poll_ts"),
    ).select("server", "before.poll_ts", col("poll_ts").alias("next_poll"))
    running = _deduplicate_sessions(
        polls.where(col("info") != ""), "time_s", "user_name", "db", "info"
    ).join(next_polls, list(_POLL_KEY), "left")
    executions = (
        with_run_numbers(
            running,
            Ordering.by_time(["server", "conn_id"], "poll_ts"),
            ["poll_ts", "next_poll", "time_s", "info"],
            _is_same_execution,
        )
        .groupBy("server", "conn_id", "run_no")
        .agg(
            F.min(struct("poll_ts", "time_s", "user_name", "db", "info")).alias(
                "first"
            ),
            max_by("next_poll", "poll_ts").alias("ended_at"),
            count("*").alias("polls"),
        )
    )
    observed_seconds = seconds_between("first.poll_ts", "ended_at")
    return executions.where(col("ended_at").isNotNull()).select(
        "server",
        "conn_id",
        col("first.poll_ts").alias("first_seen"),
        "ended_at",
        "polls",
        greatest(col("first.time_s").cast("double"), observed_seconds).alias(
            "duration_s"
        ),
        "first.user_name",
        "first.db",
        "first.info",
    )


def _explode_locks(polls: DataFrame) -> DataFrame:
    return _deduplicate_sessions(polls, "command", "time_s", inline("lock_rows"))


def _select_blockers(locks: DataFrame) -> DataFrame:
    return locks.select(
        *_POLL_KEY,
        col("lock_id").alias("waits_for"),
        col("conn_id").alias("blocking_conn"),
        col("lock_mode").alias("blocking_mode"),
        col("command").alias("blocking_command"),
    )


def find_lock_wait_pairs(polls: DataFrame) -> DataFrame:
    """Join each waiting lock to its blocking lock in the same poll."""
    locks = _explode_locks(polls).where(col("lock_id").isNotNull())
    locks_with_counts = with_group_totals(
        locks, [*_POLL_KEY, "tbl"], table_locks=count("*")
    )
    return locks_with_counts.join(
        _select_blockers(locks), [*_POLL_KEY, "waits_for"]
    ).select(
        *_POLL_KEY,
        col("conn_id").alias("waiting_conn"),
        col("lock_id").alias("waiting_lock"),
        "blocking_conn",
        "tbl",
        col("lock_mode").alias("waiting_mode"),
        "blocking_mode",
        col("time_s").alias("waited_s"),
        "blocking_command",
        "table_locks",
    )


def find_root_blockers(polls: DataFrame) -> DataFrame:
    """Find the sessions that block others without waiting themselves, and count their waiters."""
    locks = _explode_locks(polls)
    wait_edges = (
        locks.join(_select_blockers(locks), [*_POLL_KEY, "waits_for"])
        .where(col("conn_id") != col("blocking_conn"))
        .select(
            *_POLL_KEY,
            struct("conn_id", "command").alias("node"),
            struct(
                col("blocking_conn").alias("conn_id"),
                col("blocking_command").alias("command"),
            ).alias("parent"),
        )
        .distinct()
    )
    return (
        distances_to_sinks(checkpoint(wait_edges), _POLL_KEY)
        .groupBy(
            *_POLL_KEY,
            col("sink.conn_id").alias("root_conn"),
            col("sink.command").alias("root_command"),
        )
        .agg(
            count_if(col("distance") == 1).alias("direct_waiters"),
            count("*").alias("all_waiters"),
            F.max("distance").alias("max_depth"),
        )
    )
