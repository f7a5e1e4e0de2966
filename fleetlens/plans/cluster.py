"""Jobs that reconstruct the history of replicated clusters from their nodes' error logs.

Jobs that take ``messages_dir`` can read the table written there by :func:`pod_log_ingest` instead
of error logs. ``since`` and ``until`` filter the log lines to a time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from fleetlens.functions.columns import Predicate
from fleetlens.functions.times import TimeBound
from fleetlens.operators import cluster
from fleetlens.operators.ordered import (
    Ordering,
    running_row_number,
    with_running_measures,
)
from fleetlens.operators.rows import filter_events
from fleetlens.rules.cluster_log import ALL_RULES, LogRule
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import VersionedTable
from fleetlens.sources.cluster_log import read_cluster_log
from fleetlens.sources.pod_log import read_pod_log
from fleetlens.sources.text_files import load_collected_files, read_raw_files


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cluster_log(load_collected_files(spark, data_dir, "cluster"))


def _read_selected_log_lines(
    spark: SparkSession, data_dir: str, raw_dir: str | None, messages_dir: str | None
) -> DataFrame:
    if messages_dir:
        return _messages_to_lines(VersionedTable(spark, messages_dir).read())
    return read_cluster_log(read_raw_files(spark, data_dir, "cluster", raw_dir))


def _messages_to_lines(messages: DataFrame) -> DataFrame:
    """Convert pod messages to the log line schema, renumbering them within each source file."""
    numbered = with_running_measures(
        messages.select(
            "file_id", "line_no", "part_no", *cluster.NODE_KEY, "ts", "message"
        ),
        Ordering.by_line().then_by("part_no"),
        place=running_row_number(),
    )
    select_exprs = ("place AS line_no", *cluster.NODE_KEY, "ts", "message AS line")
    return numbered.selectExpr("file_id", *select_exprs)


def pod_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Parse Kubernetes pod JSON logs into timestamped messages and quarantine malformed lines."""
    output = JobOutput(spark, out_dir)
    messages, rejected = read_pod_log(
        read_raw_files(spark, data_dir, "pod", raw_dir, "node_logs")
    )
    output.table("rejected").publish(rejected)
    return output.table("messages").publish(messages)


def cluster_log_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    extra_rules: Sequence[LogRule] = (),
    messages_dir: str | None = None,
    since: TimeBound | None = None,
    until: TimeBound | None = None,
) -> DataFrame:
    """Load node logs into a table of timestamped events, such as starts, crashes and state changes."""
    lines = filter_events(
        _read_selected_log_lines(spark, data_dir, raw_dir, messages_dir), since, until
    )
    events = cluster.extract_timeline_events(lines, extra_rules)
    return JobOutput(spark, out_dir).table("events").publish(events)


def cluster_log_all_rules(
    spark: SparkSession, data_dir: str, messages_dir: str | None = None
) -> DataFrame:
    """Classify node logs with the full rule catalog, serializing each event's fields as JSON."""
    if messages_dir:
        lines = _messages_to_lines(VersionedTable(spark, messages_dir).read())
    else:
        lines = _read_log_lines(spark, data_dir)
    return cluster.classify_lines(lines, ALL_RULES).withColumn(
        "fields", to_json("fields")
    )


def cluster_timeline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    messages_dir: str | None = None,
    since: TimeBound | None = None,
    until: TimeBound | None = None,
    where: Predicate | None = None,
) -> DataFrame:
    """Merge all nodes' rotated logs into one ordered timeline per cluster and publish it.

    ``where`` filters the events, for example by ``server`` or ``rule_name``.
    """
    events = cluster.extract_timeline_events(
        _read_selected_log_lines(spark, data_dir, raw_dir, messages_dir)
    )
    timeline = cluster.build_timeline(filter_events(events, since, until, where))
    table = JobOutput(spark, out_dir).table("timeline")
    return table.publish(timeline.orderBy("cluster_name", "seq_no"))


def cluster_node_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's state, version and member count at every point in the timeline."""
    events = cluster.extract_timeline_events(_read_log_lines(spark, data_dir))
    return cluster.track_node_states(checkpoint(cluster.build_timeline(events)))


def cluster_conflict_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each consistency vote to identify the node that was outvoted and evicted."""
    return cluster.summarize_consistency_votes(
        load_collected_files(spark, data_dir, "cluster").lines()
    )


def cluster_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve tags, addresses and names to node identities across restarts and renames."""
    return cluster.resolve_node_identities(
        load_collected_files(spark, data_dir, "cluster").lines()
    )


def cluster_peer_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the node name history and use it to look up each membership event's peer name."""
    lines = _read_log_lines(spark, data_dir)
    history = (
        JobOutput(spark, out_dir)
        .table("name_history")
        .publish(cluster.name_history(lines))
    )
    return cluster.with_peer_names(
        checkpoint(cluster.extract_timeline_events(lines)), history
    )


def cluster_state_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's role (donor or joiner) in the state transfers it logged."""
    return cluster.match_state_transfers(
        cluster.extract_timeline_events(_read_log_lines(spark, data_dir))
    )


def cluster_transfer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, outcome and duration of each state transfer in the host and pod logs."""
    host_lines = read_cluster_log(
        load_collected_files(spark, data_dir, "cluster", "node_logs")
    )
    pod_messages = read_pod_log(
        load_collected_files(spark, data_dir, "pod", "node_logs")
    ).accepted
    lines = host_lines.select(*cluster.NODE_KEY, "ts", "line")
    return cluster.get_transfer_outcomes(
        lines.union(pod_messages.select(*cluster.NODE_KEY, "ts", "message"))
    )
