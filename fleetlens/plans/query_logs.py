"""Jobs that ingest and analyse raw slow, general and binary logs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from fleetlens.functions.columns import Predicate
from fleetlens.functions.times import TimeBound
from fleetlens.operators.digest import (
    build_digest_with_samples,
    with_class_rank,
    with_query_class,
)
from fleetlens.operators.rows import observe_count, filter_events
from fleetlens.operators.sessions import reconstruct_executions
from fleetlens.session import checkpoint
from fleetlens.sinks.exports import write_json_lines
from fleetlens.sinks.log_tables import append_records, assign_file_ids
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import append_new_rows
from fleetlens.sources.binlog import read_binlog
from fleetlens.sources.general_log import read_general_log
from fleetlens.sources.slow_log import (
    parse_slow_log,
    read_slow_log,
    split_events_and_rejects,
)
from fleetlens.sources.tables import load_table
from fleetlens.sources.text_files import (
    TextFiles,
    load_collected_files,
    list_log_directories,
    read_raw_files,
    unpack_collected_files,
)


def _read_identified_records(
    spark: SparkSession,
    log_dir: str,
    reader: Callable[[TextFiles], DataFrame],
    position_col: str,
    is_valid: Column | None = None,
) -> DataFrame:
    records = reader(TextFiles.from_folder(spark, log_dir))
    return assign_file_ids(
        records, list_log_directories(spark, log_dir), position_col, is_valid
    )


def slow_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Load slow logs into an event table partitioned by date and quarantine malformed records.

    The job is idempotent: only new records are appended, and log files are identified by content
    rather than by name, so it can be rerun at any time while logs grow and rotate.
    """
    output = JobOutput(spark, out_dir)
    log_dir = raw_dir or unpack_collected_files(spark, data_dir, "slow")
    is_valid = col("reason").isNull()
    events, rejected = split_events_and_rejects(
        _read_identified_records(spark, log_dir, parse_slow_log, "record_no", is_valid)
    )
    dated_events = events.withColumn("log_date", col("ts").cast("date"))
    stored_events = append_records(
        dated_events, output.path("events"), "record_no", ["log_date"]
    )
    append_new_rows(
        rejected.distinct(), output.path("rejected"), ["file_id", "record_no"]
    )
    return stored_events.drop("attrs", "log_date")


def slow_log_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    since: TimeBound | None = None,
    until: TimeBound | None = None,
    where: Predicate | None = None,
) -> DataFrame:
    """Aggregate slow logs into a ranked JSON report with the slowest statement per query class.

    Only events in the time range [``since``, ``until``) that match ``where`` are included.
    """
    output = JobOutput(spark, out_dir)
    parsed = parse_slow_log(read_raw_files(spark, data_dir, "slow", raw_dir))
    parsed, get_rejected_count = observe_count(parsed, col("reason").isNotNull())
    events = filter_events(
        split_events_and_rejects(parsed).accepted, since, until, where
    )
    digest = checkpoint(
        build_digest_with_samples(with_query_class(events), ["file_id", "record_no"])
    )
    id_cols = ("query_id", "fingerprint", "class_rank")
    metric_cols = digest.drop(*id_cols, "worst_sample").columns
    ranked = checkpoint(
        with_class_rank(digest).select(*id_cols, *metric_cols, "worst_sample")
    )
    report = ranked.select(
        *id_cols,
        struct(*metric_cols).alias("metrics"),
        expr("struct(worst_sample AS statement, max_time AS query_time)").alias(
            "sample"
        ),
    )
    output.table("report").publish_files(
        partial(write_json_lines, report.orderBy("class_rank"))
    )
    output.report(rejected_records=get_rejected_count())
    return ranked


def general_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Load general query logs into an event table, with the database of each statement."""
    log_dir = raw_dir or unpack_collected_files(spark, data_dir, "general")
    events = _read_identified_records(spark, log_dir, read_general_log, "line_no")
    path = JobOutput(spark, out_dir).path("events")
    return append_records(events, path, "line_no").drop("query_time")


def binlog_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Load text dumps of binary logs into a table of statements and their log positions."""
    log_dir = raw_dir or unpack_collected_files(spark, data_dir, "binlog")
    statements = _read_identified_records(spark, log_dir, read_binlog, "event_no")
    return append_records(
        statements, JobOutput(spark, out_dir).path("statements"), "event_no"
    )


def multi_source_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per query class in all three logs and the session polls to show coverage gaps."""
    polled_executions = reconstruct_executions(
        load_table(spark, data_dir, "session_polls")
    )
    sources = {
        "slow": read_slow_log(load_collected_files(spark, data_dir, "slow")).accepted,
        "general": read_general_log(load_collected_files(spark, data_dir, "general")),
        "binlog": read_binlog(load_collected_files(spark, data_dir, "binlog")),
        "polled": polled_executions.withColumnsRenamed(
            {"info": "arg", "first_seen": "ts"}
        ),
    }
    statements = reduce(
        DataFrame.unionByName,
        [
            df.select("arg", "ts", lit(name).alias("source"))
            for name, df in sources.items()
        ],
    )
    return (
        with_query_class(statements)
        .groupBy("query_id", "fingerprint")
        .agg(
            *[
                count_if(col("source") == name).alias(f"{name}_calls")
                for name in sources
            ],
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
