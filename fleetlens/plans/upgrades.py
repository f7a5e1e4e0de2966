"""Jobs that evaluate a server upgrade by comparing the same workload replayed on both versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import replay
from fleetlens.operators.rows import repartition_small_scan
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.tables import load_table


def _load_replay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.pair_runs(load_table(spark, data_dir, "replay_results"))


def upgrade_regression_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the statements per query class that fail, slow down or return different results."""
    output = JobOutput(spark, out_dir)
    runs = repartition_small_scan(
        load_table(spark, data_dir, "replay_results"), "statement_id"
    )
    output.report(unpaired_statements=replay.find_unpaired_statements(runs).count())
    return output.table("report").publish(
        replay.count_regressions_by_class(replay.pair_runs(runs))
    )


def replay_row_differences(
    spark: SparkSession, data_dir: str, examples: int = 3
) -> DataFrame:
    """Return the first result rows that differ between the two versions, per statement."""
    return replay.find_row_differences(_load_replay_pairs(spark, data_dir), examples)


def replay_timing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statements that became significantly slower or faster."""
    return replay.find_timing_changes(_load_replay_pairs(spark, data_dir))


def replay_warning_differences(
    spark: SparkSession, data_dir: str, ignore: Sequence[int] = ()
) -> DataFrame:
    """List the warning codes raised by only one of the two versions, per statement."""
    return replay.find_warning_differences(_load_replay_pairs(spark, data_dir), ignore)
