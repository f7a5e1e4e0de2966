"""Jobs that analyse polled process list snapshots from the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import sessions
from fleetlens.sources.tables import load_table

_IGNORE_BACKUPS_POLICY = sessions.KillPolicy(ignore={"user_name": "backup"})


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "session_polls")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise polled sessions by command, user, host, database and state."""
    return sessions.summarise_sessions(_load_polls(spark, data_dir))


def session_kill_report(
    spark: SparkSession,
    data_dir: str,
    policy: sessions.KillPolicy = _IGNORE_BACKUPS_POLICY,
) -> DataFrame:
    """Dry-run a kill policy and list the sessions it would have terminated."""
    return sessions.find_kill_candidates(_load_polls(spark, data_dir), policy)


def queries_from_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct query executions and durations from polls, for servers without a query log."""
    return sessions.reconstruct_executions(_load_polls(spark, data_dir))


def lock_wait_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each waiting lock request with its blocking session, per poll."""
    return sessions.find_lock_wait_pairs(_load_polls(spark, data_dir))


def lock_root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blocker of each lock wait chain and count all sessions waiting on it."""
    return sessions.find_root_blockers(_load_polls(spark, data_dir))
