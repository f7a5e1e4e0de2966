"""Line-by-line reference models for the jobs that process raw query logs and session polls."""

from __future__ import annotations

import re
from collections import Counter, namedtuple
from datetime import timedelta

from tests.models.common import (
    EPOCH,
    TIME,
    load_files,
    finite,
    parse_leading_timestamp,
    aggregate_non_null,
)
from tests.models.sql_text import fingerprint, query_id
from tests.models.workload import rank_query_classes
from tests.support import distinct_rows, group_by_key

SlowEvent = namedtuple(
    "SlowEvent",
    "file_id record_no server ts cmd arg user_name host db thread_id"
    " query_time lock_time rows_sent rows_examined",
)


def _parse_number(kind, text):
    try:
        return kind(text) if finite(kind(text)) else None
    except (TypeError, ValueError):
        return None


def _split_slow_log_records(lines):
    records, prev_line = [], ""
    for line in lines:
        if line.endswith("started with:") or re.match(
            "Tcp port:|Time +Id Command", line
        ):
            continue
        is_user_line = line.startswith("# User@Host:")
        if (
            line.startswith("# Time:")
            or is_user_line
            and not prev_line.startswith("# Time:")
        ):
            records.append([])
        if records:
            records[-1].append(line)
        prev_line = line
    return records


def _pop_slow_log_headers(lines):
    """Remove a record's leading header lines in place and return their parsed values."""
    headers = {}
    while lines and re.match(
        "#(?! administrator command:)|use |SET timestamp=", lines[0]
    ):
        line = lines.pop(0)
        if line.startswith("# Time:"):
            headers["time"] = parse_leading_timestamp(line[7:].strip())
        elif client := re.match(
            r"# User@Host: (.*?)\[.*?\] @ (.*?) ?\[(.*?)\](.*)", line
        ):
            headers.update(user=client[1], host=client[2].strip() or client[3])
            headers.update(re.findall(r"(Id): +(\S+)", client[4]))
        elif line.startswith("#"):
            headers.update(re.findall(r"(\w+): (\S+)", line))
        elif line.startswith("use "):
            headers["db"] = line[4:].removesuffix(";")
        else:
            headers["epoch"] = EPOCH + timedelta(
                seconds=int(line[14:].removesuffix(";"))
            )
    return headers


def slow_log_ingest(data_dir):
    for file, lines in load_files(data_dir, "slow"):
        for record_no, record in enumerate(_split_slow_log_records(lines), start=1):
            get_header = _pop_slow_log_headers(record).get
            statement = "\n".join(record)
            durations = [
                _parse_number(float, get_header(name))
                for name in ("Query_time", "Lock_time")
            ]
            if not statement.endswith(";") or durations[0] is None:
                continue
            yield SlowEvent(
                *(file.file_id, record_no, file.server),
                (
                    get_header("time").replace(microsecond=0)
                    if get_header("time")
                    else get_header("epoch")
                ),
                "Admin" if statement.startswith("# ") else "Query",
                statement.removeprefix("# ")[:-1],
                *[get_header(name) or None for name in ("user", "host", "db")],
                _parse_number(int, get_header("Id") or get_header("Thread_id")),
                *durations,
                *[
                    _parse_number(int, get_header(name))
                    for name in ("Rows_sent", "Rows_examined")
                ],
            )


def slow_log_digest(data_dir):
    for rank, (class_id, events) in rank_query_classes(slow_log_ingest(data_dir)):
        columns = SlowEvent(*zip(*events, strict=True))
        slowest = max(
            events, key=lambda event: (event.query_time, event.file_id, event.record_no)
        )
        yield (
            *(
                class_id,
                fingerprint(slowest.arg),
                rank,
                len(events),
                len(set(columns.server)),
            ),
            *[aggregate(columns.query_time) for aggregate in (sum, min, max)],
            *[
                aggregate_non_null(sum, values)
                for values in (columns.lock_time, columns.rows_examined)
            ],
            *[aggregate_non_null(aggregate, columns.ts) for aggregate in (min, max)],
            slowest.arg,
        )


def _parse_general_log_entries(lines):
    entries = []
    for line_no, line in enumerate(lines, start=1):
        ts_match = TIME.match(line)
        rest = line[ts_match.end() :] if ts_match else line
        if entry := re.match(r"\s+(\d+) ([A-Za-z ]+)\t(.*)", rest):
            entries.append(
                [
                    line_no,
                    parse_leading_timestamp(line),
                    int(entry[1]),
                    entry[2],
                    entry[3],
                ]
            )
        elif entries and entries[-1][3] == "Query":
            entries[-1][4] += "\n" + line
    return entries


def general_log_ingest(data_dir):
    for file, lines in load_files(data_dir, "general"):
        db_by_thread = {}
        for line_no, ts, thread_id, command, argument in _parse_general_log_entries(
            lines
        ):
            user = host = db = None
            cmd = "Admin"
            arg = f"administrator command: {command}"
            if command == "Query":
                cmd = "Query"
                arg = argument
                db = db_by_thread.get(thread_id)
            elif command == "Init DB":
                db = db_by_thread[thread_id] = argument.strip()
            elif command == "Connect" and argument.startswith("Access denied"):
                arg = f"administrator command: {argument}"
            elif command == "Connect":
                account, _, db_name = argument.partition(" on")
                user, _, host = account.partition("@")
                db = db_by_thread[thread_id] = db_name.strip()
            yield file.file_id, line_no, file.server, ts, thread_id, cmd, arg, user, host, db or None


def _parse_binlog_event(offset_line, header, *body):
    ts = parse_leading_timestamp(header[1:])
    match = re.search(r"server id (\d+) +end_log_pos (\d+).*?\t(Query|Xid)", header)
    db, body = None, list(body)
    while body and body[0].startswith(("use ", "SET ")):
        line = body.pop(0)
        db = (
            line[4:].replace("/*!*/;", "").replace("`", "")
            if line.startswith("use ")
            else db
        )
    arg = "\n".join(body).replace("/*!*/;", "").strip()
    if not (ts and match and arg):
        return None
    header_fields = dict(re.findall(r"(\w+) ?= ?(\d+)", header))
    field_names = ("thread_id", "exec_time", "error_code", "Xid")
    field_values = [_parse_number(int, header_fields.get(name)) for name in field_names]
    return (
        int(offset_line[5:]),
        ts,
        int(match[1]),
        int(match[2]),
        match[3],
        *field_values,
        db,
        arg,
    )


def binlog_ingest(data_dir):
    for file, lines in load_files(data_dir, "binlog"):
        events, current_event = [], []
        for line in lines:
            if re.fullmatch(r"# at \d+", line):
                events.append(current_event := [])
            elif line.startswith("DELIMITER"):
                current_event = []
            current_event.append(line)
        for event_no, event in enumerate(events, start=1):
            if len(event) > 1 and (row := _parse_binlog_event(*event)):
                yield file.file_id, event_no, *row


def _is_same_execution(last, row):
    if row is None or row.info != last.info:
        return False
    if row.time_s is None or last.time_s is None:
        return True
    start_times = [r.poll_ts - timedelta(seconds=r.time_s) for r in (last, row)]
    return row.time_s >= last.time_s and start_times[1] - start_times[0] <= timedelta(
        seconds=1
    )


def queries_from_polls(data_dir):
    polls = distinct_rows(data_dir, "session_polls")
    for server, rows in group_by_key(polls, lambda row: row.server).items():
        running = {}
        for poll_ts, poll in sorted(
            group_by_key(rows, lambda row: row.poll_ts).items()
        ):
            active = {row.conn_id: row for row in poll if row.info}
            for conn_id in [
                c
                for c, samples in running.items()
                if not _is_same_execution(samples[-1], active.get(c))
            ]:
                first, *_ = samples = running.pop(conn_id)
                duration_s = float(
                    max(first.time_s or 0, (poll_ts - first.poll_ts).total_seconds())
                )
                context = first.user_name, first.db, first.info
                yield server, conn_id, first.poll_ts, poll_ts, len(
                    samples
                ), duration_s, *context
            for conn_id, row in active.items():
                running.setdefault(conn_id, []).append(row)


def multi_source_digest(data_dir):
    statements = [
        *[(0, row.arg, row.ts) for row in slow_log_ingest(data_dir)],
        *[(1, row[6], row[3]) for row in general_log_ingest(data_dir)],
        *[(2, row[-1], row[3]) for row in binlog_ingest(data_dir)],
        *[(3, row[-1], row[2]) for row in queries_from_polls(data_dir)],
    ]
    for class_id, rows in group_by_key(
        statements, lambda row: query_id(row[1])
    ).items():
        sources, queries, timestamps = zip(*rows, strict=True)
        time_range = aggregate_non_null(min, timestamps), aggregate_non_null(
            max, timestamps
        )
        yield class_id, fingerprint(queries[0]), *map(
            sources.count, range(4)
        ), *time_range


def lock_root_blockers(data_dir):
    polls = group_by_key(
        distinct_rows(data_dir, "session_polls"), lambda r: (r.server, r.poll_ts)
    )
    for poll_key, rows in polls.items():
        locks = [
            (row.conn_id, lock) for row in rows for lock in row.lock_rows or [] if lock
        ]
        wait_edges = {
            (waiter, blocker)
            for waiter, requested in locks
            for blocker, held in locks
            if waiter != blocker and held["lock_id"] is not None
            if requested["waits_for"] == held["lock_id"]
        }
        root_ids = {blocker for _, blocker in wait_edges} - {
            waiter for waiter, _ in wait_edges
        }
        for root in (row for row in rows if row.conn_id in root_ids):
            depths, frontier, depth = {}, {root.conn_id}, 0
            while frontier := {
                src for src, dst in wait_edges if dst in frontier and src not in depths
            }:
                depth += 1
                depths.update(dict.fromkeys(frontier, depth))
            yield *poll_key, root.conn_id, root.command, Counter(depths.values())[
                1
            ], len(depths), depth
