"""Reference models for the jobs that process cluster node logs."""

from __future__ import annotations

import json
import re
from collections import namedtuple
from datetime import datetime, timedelta
from itertools import groupby

from fleetlens.rules.cluster_log import ALL_RULES
from tests.models.common import (
    load_files,
    parse_json_object,
    parse_leading_timestamp,
    micros,
)
from tests.models.sql_text import fingerprint
from tests.support import group_by_key

Event = namedtuple("Event", "file_id line_no rule cluster server ts detail")

_RULE_PATTERNS = {
    "start": r"\(mysqld (\S+)\) starting as process",
    "stop": "mysqld: Shutdown complete",
    "crash": "mysqld got signal ([0-9]+)",
    "abort": "Aborting",
    "overload": "Too many connections",
    "shift": "(?:Shifting|Restored state) .*? -> ([A-Z]+)",
    "view": "New COMPONENT:.*memb_num = ([0-9]+)",
    "joined": "declaring ([-0-9a-f]+) at.*stable",
    "left": "forgetting ([-0-9a-f]+)",
    "suspect": "suspecting node: ([-0-9a-f]+)",
    "transfer_request": r"\((\S+)\) requested state transfer.*Selected",
    "transfer_done": "State transfer to.*complete",
    "transfer_failed": "State transfer to.*failed:",
    "vote": "initiates vote on",
}
_STATEMENT_START_PATTERN = re.compile(
    r"\b(CREATE TABLE|CREATE VIEW|DROP DATABASE|DROP TABLE|DROP VIEW|INSERT INTO|REPLACE INTO"
    r"|UPDATE|SET|SHOW TABLES|SHOW DATABASES|COMMIT|LOAD DATA|SELECT\b.*\bFROM)\b",
    re.I,
)
HOST_OR_IP_PATTERN = (
    r"([A-Za-z0-9-]*[A-Za-z0-9]\.)+[A-Za-z]+|([0-9]{1,3}\.){3}[0-9]{1,3}"
)


def _iter_timestamped_lines(data_dir, table="collected_files"):
    for file, lines in load_files(data_dir, "cluster", table):
        ts = None
        for line_no, line in enumerate(lines, start=1):
            ts = parse_leading_timestamp(line) or ts
            yield file, line_no, ts, line


def _parse_member(line):
    if match := re.fullmatch(r"\s+\d+: (\S+), (.+)", line):
        uuid_parts = match[1].split("-")
        return f"{uuid_parts[0]}-{uuid_parts[3]}", match[2]
    return None


def cluster_log_events(data_dir):
    for file, line_no, ts, line in _iter_timestamped_lines(data_dir):
        for rule, pattern in _RULE_PATTERNS.items():
            if match := re.search(pattern, line):
                detail = match[1] if match.groups() else None
                yield Event(
                    file.file_id,
                    line_no,
                    rule,
                    file.cluster_name,
                    file.server,
                    ts,
                    detail,
                )


def cluster_log_all_rules(data_dir):
    for file, line_no, ts, line in _iter_timestamped_lines(data_dir):
        line_metadata = file.file_id, line_no, file.cluster_name, file.server, ts
        for rule in ALL_RULES:
            if match := re.search(rule.pattern, line, re.ASCII):
                fields = json.dumps(
                    match.groupdict(""), separators=",:", ensure_ascii=False
                )
                yield *line_metadata, rule.name, rule.family, fields


def _merge_log_events(events):
    def file_sort_key(file_events):
        timestamps = [micros(event.ts) for event in file_events]
        return min(timestamps), -max(timestamps), file_events[0].file_id

    merged, watermark = [], datetime.min
    for file_events in sorted(
        group_by_key(events, lambda event: event.file_id).values(), key=file_sort_key
    ):
        merged += [event for event in file_events if event.ts > watermark]
        watermark = max(watermark, *(event.ts for event in file_events))
    return sorted(merged, key=lambda event: (event.ts, *event[:3]))


def cluster_timeline(data_dir):
    collapsed = []
    timestamped_events = [event for event in cluster_log_events(data_dir) if event.ts]
    for events in group_by_key(
        timestamped_events, lambda event: (event.cluster, event.server)
    ).values():
        for _, run in groupby(
            _merge_log_events(events), lambda event: (event.rule, event.detail)
        ):
            first, *rest = run
            collapsed += [(first, len(rest[:-1])), *[(last, 0) for last in rest[-1:]]]
    collapsed.sort(key=lambda row: (row[0].ts, row[0].server, *row[0][:3]))
    for cluster, rows in group_by_key(collapsed, lambda row: row[0].cluster).items():
        for seq_no, (e, repeats) in enumerate(rows, start=1):
            yield cluster, seq_no, e.server, e.ts, e.rule, e.detail, repeats, e.file_id, e.line_no


def cluster_node_states(data_dir):
    for rows in group_by_key(
        cluster_timeline(data_dir), lambda row: (row[0], row[2])
    ).values():
        state = version = member_count = None
        for row in rows:
            rule, detail = row[4:6]
            if rule == "shift":
                state = detail
            elif rule == "start":
                state, version = "OPEN", detail
            elif rule in ("stop", "crash", "abort"):
                state = "CLOSED"
            elif rule == "view":
                member_count = int(detail)
            yield *row[:4], state, version, member_count, row is rows[-1]


def cluster_conflict_votes(data_dir):
    codes = {}
    initiators = set()
    winners = {}
    current_vote = {}
    for file, _, _, line in _iter_timestamped_lines(data_dir):
        if vote := re.search(
            r"Member \d+\((.+?)\) (initiates|responds to) vote on (.*)", line
        ):
            seqno, code = vote[3].split(":")[1].split(",")
            current_vote[file.file_id] = file.cluster_name, int(seqno)
            codes[*current_vote[file.file_id], vote[1]] = code
            if vote[2] == "initiates":
                initiators.add((*current_vote[file.file_id], vote[1]))
        elif "Winner: " in line and file.file_id in current_vote:
            winners[current_vote[file.file_id]] = line.partition("Winner: ")[2].split()[
                0
            ]
    for key, code in codes.items():
        if key[:2] in {initiator[:2] for initiator in initiators}:
            winner = winners.get(key[:2])
            yield *key, code, key in initiators, winner, winner and code != winner


def cluster_identity_groups(data_dir):
    groups = {}
    for file, _, _, line in _iter_timestamped_lines(data_dir):
        edge = []
        if match := re.search(
            r"(?:declaring (\S+) at |forgetting (\S+) \()tcp://(.*?):", line
        ):
            edge = [f"tag:{match[1] or match[2]}", f"ip:{match[3]}"]
        elif member := _parse_member(line):
            edge = [f"tag:{member[0]}", f"name:{member[1]}"]
        merged = set(edge).union(
            *(groups.get((file.cluster_name, vertex), ()) for vertex in edge)
        )
        groups.update({(file.cluster_name, vertex): merged for vertex in merged})
    return [(*key, min(group), len(group)) for key, group in groups.items()]


def cluster_peer_names(data_dir):
    observations_by_peer = {}
    for file, _, ts, line in _iter_timestamped_lines(data_dir):
        if ts and (member := _parse_member(line)):
            observations_by_peer.setdefault((file.cluster_name, member[0]), set()).add(
                (ts, member[1])
            )
    for event in cluster_log_events(data_dir):
        if event.ts and event.rule in ("joined", "left", "suspect"):
            observations = sorted(
                observations_by_peer.get((event.cluster, event.detail), ())
            )
            history = [
                next(run) for _, run in groupby(observations, lambda entry: entry[1])
            ]
            prior_entries = [entry for entry in history if entry[0] <= event.ts]
            valid_from, name = (prior_entries[-1:] or history[:1] or [(None, None)])[0]
            yield *event[:4], event.ts, event.detail, name, valid_from


def cluster_state_transfers(data_dir):
    timestamped_events = [event for event in cluster_log_events(data_dir) if event.ts]
    for node, events in group_by_key(
        timestamped_events, lambda event: (event.cluster, event.server)
    ).items():
        role_changes = [
            e for e in events if e.rule == "shift" and e.detail in ("DONOR", "JOINER")
        ]
        for ts, joiner in {
            (e.ts, e.detail) for e in events if e.rule == "transfer_request"
        }:
            in_window = [
                e for e in role_changes if ts <= e.ts <= ts + timedelta(milliseconds=10)
            ]
            candidates = [
                (micros(event.ts) - micros(ts), event.detail) for event in in_window
            ]
            delay, role = min(candidates, default=(None, None))
            yield *node, ts, joiner, role, delay


def log_redaction(data_dir):
    for file, lines in load_files(data_dir, "cluster"):
        numbered_lines = enumerate(lines, start=1)
        for line_no, entry in numbered_lines:
            if _STATEMENT_START_PATTERN.match(entry):
                while not entry.endswith(";") and (
                    next_line := next(numbered_lines, None)
                ):
                    entry += "\n" + next_line[1]
            if match := _STATEMENT_START_PATTERN.search(entry):
                entry = entry[: match.start()] + fingerprint(entry[match.start() :])
            yield file.file_id, line_no, re.sub(HOST_OR_IP_PATTERN, "hostname", entry)


def _unwrap_pod_log_line(line):
    if not line.startswith("{"):
        return [line], None
    text, path = ((parse_json_object(line) or {}).get(name) for name in ("log", "file"))
    messages = (
        text.removesuffix("\n").split("\n") if text and isinstance(text, str) else []
    )
    return messages, path.rpartition("/")[2] if isinstance(path, str) else None


def pod_log_ingest(data_dir):
    for file, lines in load_files(data_dir, "pod", "node_logs"):
        ts = None
        node_name = None
        node_ip = None
        pod_fields = [None] * 3
        for line_no, (messages, inner_log) in enumerate(
            map(_unwrap_pod_log_line, lines), start=1
        ):
            for part_no, message in enumerate(messages, start=1):
                ts = parse_leading_timestamp(message) or ts
                value = message.partition("=")[2]
                if message.startswith("+ NODE_NAME="):
                    node_name = value.partition(".")[0]
                elif message.startswith("+ NODE_IP="):
                    node_ip = value
                elif (
                    message.startswith("wsrep_node_incoming_address=")
                    and value.count(".") > 2
                ):
                    pod_fields = value.split(".")[:3]
                line_metadata = (
                    file.file_id,
                    line_no,
                    part_no,
                    file.cluster_name,
                    file.server,
                )
                yield *line_metadata, ts, inner_log, message, node_name, node_ip, *pod_fields


def _detect_transfer_type(line):
    if re.search(
        "Proceeding with SST|Failed to prepare for incremental|IST receiver for 0-",
        line,
    ):
        return "SST"
    phrases = (
        "Prepared IST receiver",
        "IST sender starting",
        "Bypassing SST",
        "_ist received",
    )
    return "IST" if any(phrase in line for phrase in phrases) else None


def cluster_transfer_outcomes(data_dir):
    host_lines = _iter_timestamped_lines(data_dir, "node_logs")
    lines = [
        ((file.cluster_name, file.server), ts, line) for file, _, ts, line in host_lines
    ]
    lines += [(row[3:5], row[5], row[7]) for row in pod_log_ingest(data_dir)]
    name_pattern = r"\(([^()]*)\)"
    for node, node_lines in group_by_key(
        (line for line in lines if line[1]), lambda line: line[0]
    ).items():
        requests, end_events = set(), []
        type_hints = [
            (ts, hint)
            for _, ts, line in node_lines
            if (hint := _detect_transfer_type(line))
        ]
        for _, ts, line in node_lines:
            if match := re.search(
                rf"{name_pattern} requested state transfer.*Selected \S+ {name_pattern}",
                line,
            ):
                requests.add((ts, *match.groups()))
            if match := re.search(
                rf"{name_pattern}: State transfer to \S+ {name_pattern} (complete|failed)",
                line,
            ):
                end_events.append(
                    (
                        ts,
                        match[1],
                        "joiner_left" if "left the" in match[2] else match[3],
                    )
                )
        for request_ts, joiner, donor in requests:
            later_requests = [
                request for request in requests if request[0] > request_ts
            ]
            next_request_ts = min(
                [
                    datetime.max,
                    *(
                        ts
                        for ts, _, next_donor in later_requests
                        if next_donor == donor
                    ),
                ]
            )
            end_ts = min(
                (
                    ts
                    for ts, sender, _ in end_events
                    if sender == donor and request_ts < ts < next_request_ts
                ),
                default=None,
            )
            outcome = max(
                (end[2] for end in end_events if end[:2] == (end_ts, donor)),
                default="open",
            )
            cutoff_ts = min(
                [end_ts or datetime.max, *(request[0] for request in later_requests)]
            )
            _, transfer_type = max(
                (hint for hint in type_hints if request_ts < hint[0] < cutoff_ts),
                default=(None, None),
            )
            yield *node, request_ts, joiner, donor, outcome, end_ts and micros(
                end_ts
            ) - micros(request_ts), transfer_type
