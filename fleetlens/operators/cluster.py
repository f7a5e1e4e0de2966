"""Reconstruct the history of replicated clusters from timestamped node logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    least,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from fleetlens.functions.columns import any_of, fill_null
from fleetlens.functions.times import DAY, epoch_micros, micros_between, time_literal
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.ordered import (
    Ordering,
    forward_fill,
    running_row_number,
    running_max,
    with_run_numbers,
    with_running_measures,
)
from fleetlens.operators.rows import extract_regex_groups
from fleetlens.operators.skew import join_skewed, with_group_totals
from fleetlens.operators.temporal import join_asof, build_value_history
from fleetlens.rules.cluster_log import TIMELINE_RULES, LogRule
from fleetlens.session import checkpoint

NODE_KEY = ("cluster_name", "server")

_EVENT_KEY = ("file_id", "line_no", "rule_name")
_MEMBER_LINE = r"\s+\d+: (\w+)-\w+-\w+-(\w+)-\w+, (.+)"
_ADDRESS_LINE = r".*?(?:declaring (\S+) at |forgetting (\S+) \()tcp://([^:]+):.*"
_VOTE_LINE = r".*?Member [\d.]+\(([^)]*)\) (initiates|responds to) vote on [^:]+:(\d+),([^:]*):.*"
_WINNER_LINE = r".*?Winner: (\w+).*"
_TRANSFER_REQUEST = (
    r"(?s)\(([^()]*)\) requested state transfer.*Selected [^ ]+ \(([^()]*)\)"
)
_TRANSFER_END = r"\(([^()]*)\): State transfer to [^ ]+ \(([^()]*)\) (complete|failed)"
# Log messages that distinguish a full transfer (SST) from an incremental one (IST).
_FULL_TRANSFER_HINT = (
    "Proceeding with SST|Failed to prepare for incremental|IST receiver for 0-"
)
_INCREMENTAL_TRANSFER_HINT = (
    "Prepared IST receiver|IST sender starting|Bypassing SST|_ist received"
)
# Tie-break order for a donor's events at the same timestamp. A new request takes precedence and
# leaves the previous transfer open.
_TRANSFER_OUTCOMES = ["open", "joiner_left", "failed", "complete"]


def classify_lines(lines: DataFrame, rules: Sequence[LogRule]) -> DataFrame:
    """Return one row per line and matching rule, with ``rule_name``, ``family`` and ``fields``."""

    def match_rule(rule: LogRule) -> Column:
        values = [
            regexp_extract("line", rule.jvm_pattern, n) for n in rule.fields.values()
        ]
        fields = map_from_arrays(lit(list(rule.fields)), array(*values))
        event = struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.family).alias("family"),
            fields.cast("map<string,string>").alias("fields"),
        )
        line = col("line")
        return when(line.contains(rule.guard) & line.rlike(rule.jvm_pattern), event)

    events = array_compact(array(*[match_rule(rule) for rule in rules]))
    return lines.select("*", inline(events)).drop("line")


def extract_timeline_events(
    lines: DataFrame, extra_rules: Sequence[LogRule] = ()
) -> DataFrame:
    """Extract events matching the timeline rules or ``extra_rules``, with their ``detail``."""
    events = classify_lines(lines, (*TIMELINE_RULES, *extra_rules))
    return events.select(
        *_EVENT_KEY, *NODE_KEY, "ts", col("fields")["detail"].alias("detail")
    )


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return the ``version`` each server logged at its most recent startup."""
    starts = classify_lines(
        lines, [rule for rule in TIMELINE_RULES if rule.name == "start"]
    )
    version = max_by(col("fields")["detail"], struct("ts", "file_id", "line_no"))
    return starts.groupBy("server").agg(version.alias("version"))


def deduplicate_rotated_logs(events: DataFrame) -> DataFrame:
    """Keep only events that are later than all events in the same node's earlier files.

    Duplicate and fully overlapped files are dropped and partial overlaps are trimmed. Only one row
    per file is sorted.
    """
    file_ranges = events.groupBy(*NODE_KEY, "file_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (-epoch_micros(F.max("ts"))).alias("longest_first"),
    )
    cutoffs = with_running_measures(
        file_ranges,
        Ordering.by_time(NODE_KEY, "first_ts", "longest_first", "file_id", block=DAY),
        covered_to=running_max("last_ts", include_current=False),
    )
    return (
        events.join(cutoffs.select("file_id", "covered_to"), "file_id")
        .where(col("covered_to").isNull() | (col("ts") > col("covered_to")))
        .drop("covered_to")
    )


def collapse_repeated_events(events: DataFrame) -> DataFrame:
    """Collapse each node's consecutive identical events to the first and last occurrence.

    ``repeats`` on the first row counts the dropped events.
    """
    position = struct("ts", "file_id", "line_no")
    runs = (
        with_run_numbers(
            events, Ordering(NODE_KEY, ("ts", *_EVENT_KEY)), ["rule_name", "detail"]
        )
        .groupBy(*NODE_KEY, "run_no", "rule_name", "detail")
        .agg(
            count("*").alias("n"), array(F.min(position), F.max(position)).alias("ends")
        )
    )
    repeats = when((col("end_no") == 0) & (col("n") > 2), col("n") - 2).otherwise(0)
    return (
        runs.select("*", posexplode(array_distinct("ends")).alias("end_no", "end"))
        .withColumn("repeats", repeats)
        .select(
            *NODE_KEY,
            "end.ts",
            "rule_name",
            "detail",
            "repeats",
            "end.file_id",
            "end.line_no",
        )
    )


def build_timeline(events: DataFrame) -> DataFrame:
    """Deduplicate and collapse each node's timestamped events, then number them per cluster."""
    timestamped = checkpoint(events.where(col("ts").isNotNull()))
    collapsed = collapse_repeated_events(deduplicate_rotated_logs(timestamped))
    # Use range-based blocks rather than time buckets so that log bursts do not cause skew.
    ordering = Ordering(["cluster_name"], ("ts", "server", *_EVENT_KEY))
    numbered = with_running_measures(collapsed, ordering, seq_no=running_row_number())
    return numbered.select("cluster_name", "seq_no", *collapsed.columns[1:])


def track_node_states(timeline: DataFrame) -> DataFrame:
    """Forward-fill each node's state, version and observed cluster size along the timeline."""
    rule, detail = col("rule_name"), col("detail")
    state = (
        when(rule == "shift", detail)
        .when(rule == "start", "OPEN")
        .when(rule.isin("stop", "crash", "abort"), "CLOSED")
    )
    measures = {
        "node_state": forward_fill(state),
        "server_version": forward_fill(when(rule == "start", detail)),
        "member_count": forward_fill(when(rule == "view", detail.try_cast("int"))),
    }
    filled = with_running_measures(timeline, Ordering(NODE_KEY, ["seq_no"]), **measures)
    last_seq_nos = timeline.groupBy(*NODE_KEY).agg(F.max("seq_no").alias("last_no"))
    is_latest = (col("seq_no") == col("last_no")).alias("is_latest")
    return join_skewed(filled, last_seq_nos, NODE_KEY).select(
        "cluster_name", "seq_no", "server", "ts", *measures, is_latest
    )


def summarize_consistency_votes(lines: DataFrame) -> DataFrame:
    """Return each node's last vote code and the winning code per initiated consistency vote."""
    vote_lines = checkpoint(lines.where(col("line").rlike(" vote on |Winner: ")))
    votes = extract_regex_groups(
        vote_lines, "line", _VOTE_LINE, ["node_name", "verb", "seqno", "code"]
    )
    votes = votes.withColumn("seqno", col("seqno").try_cast("bigint"))
    results = extract_regex_groups(vote_lines, "line", _WINNER_LINE, ["code"])
    last_code = max_by("code", struct("file_id", "line_no"))

    vote_keys = ["cluster_name", "seqno"]
    events = votes.unionByName(results, allowMissingColumns=True)
    winners = (
        with_running_measures(
            events, Ordering.by_line().then_by("verb"), seqno=forward_fill("seqno")
        )
        .where(col("verb").isNull())
        .groupBy(*vote_keys)
        .agg(last_code.alias("winner_code"))
    )
    is_initiator = col("verb") == "initiates"
    return (
        votes.groupBy(*vote_keys, "node_name")
        .agg(last_code.alias("vote_code"), bool_or(is_initiator).alias("initiated"))
        .join(
            votes.where(is_initiator).select(*vote_keys).distinct(),
            vote_keys,
            "left_semi",
        )
        .join(winners, vote_keys, "left")
        .withColumn("outvoted", col("vote_code") != col("winner_code"))
    )


def _parse_member_lists(lines: DataFrame) -> DataFrame:
    """Parse member lists and derive each node's tag, the short ID used in other log lines.

    A tag consists of the first and fourth groups of the node's UUID.
    """
    members = extract_regex_groups(
        lines, "line", _MEMBER_LINE, ["first", "fourth", "peer_name"]
    )
    return members.withColumn("peer_tag", concat_ws("-", "first", "fourth"))


def resolve_node_identities(lines: DataFrame) -> DataFrame:
    """Group each cluster's node tags, IP addresses and names into connected components."""

    def build_edges(df: DataFrame, tag: Column, id_type: str, id_col: str) -> DataFrame:
        return df.select(
            "cluster_name",
            concat(lit("tag:"), tag).alias("a"),
            concat(lit(f"{id_type}:"), id_col).alias("b"),
        )

    addresses = extract_regex_groups(
        lines, "line", _ADDRESS_LINE, ["joined", "left", "ip"]
    )
    edges = build_edges(addresses, concat("joined", "left"), "ip", "ip").unionByName(
        build_edges(_parse_member_lists(lines), col("peer_tag"), "name", "peer_name")
    )
    components = connected_components(edges, ["cluster_name"]).withColumnsRenamed(
        {"node": "node_identifier", "component": "group_id"}
    )
    return with_group_totals(
        components, ["cluster_name", "group_id"], group_size=count("*")
    )


def name_history(lines: DataFrame) -> DataFrame:
    """Return the validity periods of each peer tag's names."""
    return build_value_history(
        _parse_member_lists(lines), ["cluster_name", "peer_tag"], "peer_name"
    )


def with_peer_names(events: DataFrame, history: DataFrame) -> DataFrame:
    """Add the peer's name as of each membership event, falling back to its earliest name."""
    keys = ["cluster_name", "peer_tag"]
    membership_events = events.where(
        col("ts").isNotNull() & col("rule_name").isin("joined", "left", "suspect")
    ).withColumnRenamed("detail", "peer_tag")
    entries = history.withColumnRenamed("valid_from", "ts")
    first_entries = entries.where(col("entry_no") == 1).select(
        *keys, struct("ts", "peer_name").alias("first")
    )
    entry = coalesce("match", "first")
    return (
        join_asof(membership_events, entries.select(*keys, "ts", "peer_name"), keys)
        .join(first_entries, keys, "left")
        .select(
            *_EVENT_KEY,
            "cluster_name",
            "ts",
            "peer_tag",
            entry["peer_name"].alias("peer_name"),
            entry["ts"].alias("valid_from"),
        )
    )


def match_state_transfers(
    events: DataFrame, tolerance: timedelta = timedelta(milliseconds=10)
) -> DataFrame:
    """Match each donor selection to the node's next DONOR or JOINER shift within ``tolerance``."""
    rule = col("rule_name")
    is_request = rule == "transfer_request"
    is_role_shift = (rule == "shift") & col("detail").isin("DONOR", "JOINER")
    transfer_events = checkpoint(
        events.where(col("ts").isNotNull() & (is_request | is_role_shift))
        .select(*NODE_KEY, "ts", "rule_name", "detail")
        .distinct()
    )
    requests = transfer_events.where(is_request)
    shifts = transfer_events.where(is_role_shift)
    return join_asof(
        requests, shifts, NODE_KEY, forward=True, tolerance=tolerance
    ).select(
        *NODE_KEY,
        col("ts").alias("selected_at"),
        col("detail").alias("joiner_name"),
        col("match.detail").alias("local_role"),
        micros_between("ts", "match.ts").alias("delay_us"),
    )


def get_transfer_outcomes(lines: DataFrame) -> DataFrame:
    """Return the outcome, duration and type (SST or IST) of each state transfer a node logged.

    A transfer ends at its donor's next end message, unless the donor gets another request first.
    Its type comes from the last hint logged before it ends and before any subsequent request.
    """
    line = col("line")
    epsilon = timedelta(microseconds=1)
    has_keyword = any_of(
        line.contains(word) for word in ("tate transfer", "ST", "incremental", "_ist ")
    )
    candidates = checkpoint(
        lines.where(col("ts").isNotNull() & has_keyword).select(*NODE_KEY, "ts", "line")
    )

    def extract_events(pattern: str, *names: str) -> DataFrame:
        fields = [
            regexp_extract(line, pattern, n).alias(name)
            for n, name in enumerate(names, 1)
        ]
        return (
            candidates.where(line.rlike(pattern))
            .select(*NODE_KEY, "ts", *fields)
            .distinct()
        )

    def rank_outcomes(events: DataFrame, outcome: Column) -> DataFrame:
        rank = array_position(lit(_TRANSFER_OUTCOMES), outcome)
        return events.select(
            *NODE_KEY, "donor", "ts", rank.alias("rank"), outcome.alias("outcome")
        )

    requests = checkpoint(extract_events(_TRANSFER_REQUEST, "joiner", "donor"))
    joiner_left = when(col("name") == "left the group", "joiner_left")
    end_events = rank_outcomes(
        extract_events(_TRANSFER_END, "donor", "name", "word"),
        joiner_left.otherwise(col("word")),
    )
    donor_events = end_events.union(rank_outcomes(requests, lit("open")))
    hint = when(line.rlike(_FULL_TRANSFER_HINT), "SST").when(
        line.rlike(_INCREMENTAL_TRANSFER_HINT), "IST"
    )
    hints = candidates.select(*NODE_KEY, "ts", hint.alias("type")).dropna(subset="type")

    transfers = requests.withColumns(
        {"requested_at": col("ts"), "ts": col("ts") + epsilon}
    )
    outcome = fill_null("match.outcome", "open")
    transfers = checkpoint(
        join_asof(transfers, donor_events, [*NODE_KEY, "donor"], forward=True)
        .withColumns(
            {"outcome": outcome, "ended_at": when(outcome != "open", col("match.ts"))}
        )
        .drop("match")
    )
    hint_cutoff = least("ended_at", "match.ts", time_literal(datetime.max)) - epsilon
    transfers = checkpoint(
        join_asof(transfers, requests.select(*NODE_KEY, "ts"), NODE_KEY, forward=True)
        .withColumn("ts", hint_cutoff)
        .drop("match")
    )
    transfer_type = when(col("match.ts") > col("requested_at"), col("match.type"))
    return join_asof(transfers, hints, NODE_KEY).select(
        *NODE_KEY,
        "requested_at",
        "joiner",
        "donor",
        "outcome",
        micros_between("requested_at", "ended_at").alias("duration_us"),
        transfer_type.alias("transfer_type"),
    )
