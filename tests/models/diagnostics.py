"""Reference models for the jobs that process diagnostic dumps, captures, traces and exports."""

from __future__ import annotations

import csv
import io
import re
import statistics
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

from tests.models.common import (
    EPOCH,
    TIME,
    load_files,
    is_digits,
    parse_json_object,
    parse_leading_timestamp,
    micros,
    aggregate_non_null,
    safe_divide,
    squeeze,
)
from tests.models.sql_text import query_id
from tests.models.workload import load_events
from tests.support import group_by_key

_SYSCALL_FAMILIES = (
    "read",
    "write",
    "sync",
    "open",
    "close",
    "getdents",
    "seek",
    "fcntl",
    "ftrunc",
)


def _extract_sections(data_dir, title):
    for file, lines in load_files(data_dir, "status"):
        if title in lines:
            text = re.split(
                r"\n---+(?:\n|\Z)", "\n".join(lines[lines.index(title) + 2 :])
            )[0]
            if ts := parse_leading_timestamp(text):
                yield file, ts, text[TIME.match(text).end() :]


def _group(pattern, text):
    match = re.search(pattern, text)
    return match[1] if match else ""


def _parse_lock(blocks, number):
    for heading in ("WAITING FOR", "HOLDS"):
        for block in blocks:
            if block.startswith(f"{number} {heading}"):
                db, _, table = (
                    _group(r"table (`\S+`)", block).replace("`", "").partition(".")
                )
                index = _group(r"index (\S+) of", block).replace("`", "")
                lock_type = _group("(RECORD|TABLE) LOCK", block)
                mode = _group(r"lock.mode (\S+)", block)
                return db, table, index, lock_type, mode, heading[0].lower()
    return ("",) * 6


def deadlock_log(data_dir):
    transactions = {}
    for file, ts, text in _extract_sections(data_dir, "LATEST DETECTED DEADLOCK"):
        blocks = text.split("\n*** ")
        for block in blocks:
            number = _group(r"^(\(\d+\)) TRANSACTION:", block)
            thread_match = re.search(r"MySQL thread id (\d+).*query id \d+ (.*)", block)
            if not (number and thread_match):
                continue
            tokens = thread_match[2].split()
            host, ip, user, *_ = (
                ["", *tokens] if re.fullmatch(r"[\d.]+", tokens[0]) else tokens
            )
            txn_fields = [
                _group(rf"{keyword} (\d+)", block)
                for keyword in ("TRANSACTION", "ACTIVE")
            ]
            row = (
                *[int(field) if field else None for field in txn_fields],
                *(user, host, ip, *_parse_lock(blocks, number)),
                f"WE ROLL BACK TRANSACTION {number}" in text,
                squeeze(block[thread_match.end() :]),
            )
            transactions.setdefault((file.server, ts, int(thread_match[1])), row)
    return [key + row for key, row in transactions.items()]


def deadlock_hotspots(data_dir):
    query_counts = Counter(query_id(event.arg) for event in load_events(data_dir))
    for key, rows in group_by_key(
        deadlock_log(data_dir), lambda r: (*r[8:10], query_id(r[15]))
    ).items():
        servers, timestamps, *_, victims, _ = zip(*rows, strict=True)
        yield *key, len(rows), sum(victims), len(set(servers)), max(
            timestamps
        ), query_counts[key[2]]


def foreign_key_error_log(data_dir):
    sections = _extract_sections(data_dir, "LATEST FOREIGN KEY ERROR")
    dump_counts = Counter(
        (file.server, ts, text.strip()) for file, ts, text in sections
    )
    return [(*error, count) for error, count in dump_counts.items()]


def tcp_request_ingest(data_dir):
    for file, lines in load_files(data_dir, "tcp"):
        requests, current_requests = [], {}
        for line_no, line in enumerate(lines, start=1):
            packet = re.search(r" IP (\S+) > (\S+): tcp \d+$", line)
            ts = parse_leading_timestamp(line)
            if not (packet and ts):
                continue
            source, destination = packet.groups()
            if destination.endswith(".3306"):
                if source not in current_requests or current_requests[source][1]:
                    current_requests[source] = [], []
                    requests.append((line_no, source, *current_requests[source]))
                current_requests[source][0].append(ts)
            elif destination in current_requests:
                current_requests[destination][1].append(ts)
        for line_no, client, request_times, response_times in requests:
            if response_times:
                timestamps = (
                    request_times[0],
                    request_times[-1],
                    response_times[0],
                    response_times[-1],
                )
                elapsed_us = micros(response_times[0]) - micros(request_times[-1])
                yield file.file_id, line_no, file.server, client, *timestamps, elapsed_us


def tcp_concurrency(data_dir):
    window_us = 10_000_000
    valid_requests = [row for row in tcp_request_ingest(data_dir) if row[-1] >= 0]
    for file_id, rows in group_by_key(valid_requests, lambda row: row[0]).items():
        spans = [(micros(row[5]), micros(row[6])) for row in rows]
        min_start = min(start for start, _ in spans)
        max_end = max(end for _, end in spans)
        for low in {
            n * window_us
            for a, b in spans
            for n in range(a // window_us, b // window_us + 1)
        }:
            high = low + window_us
            clipped = [
                (max(a, low), min(b, high)) for a, b in spans if a < high and b >= low
            ]
            segments = pairwise(sorted({bound for span in clipped for bound in span}))
            busy_us = sum(
                y - x for x, y in segments if any(a <= x < b for a, b in clipped)
            )
            weighted_us = sum(b - a for a, b in clipped)
            observed_us = min(max_end, high) - max(min_start, low)
            latencies = sorted((b - a) / 1e6 for a, b in spans if low <= a < high)
            n = len(latencies)
            yield (
                *(file_id, EPOCH + timedelta(microseconds=low), n),
                *(
                    sum(low <= end < high for _, end in spans),
                    busy_us / 1e6,
                    weighted_us / 1e6,
                ),
                *(
                    safe_divide(n * 1e6, observed_us),
                    safe_divide(weighted_us, observed_us),
                ),
                (
                    safe_divide(
                        statistics.pvariance(latencies), statistics.mean(latencies), 0.0
                    )
                    if n
                    else 0.0
                ),
                latencies[(19 * n + 10) // 20 - 1] if n else 0.0,
            )


def _compute_disk_metrics(seconds, deltas):
    (
        reads,
        r_merged,
        r_sectors,
        r_ms,
        writes,
        w_merged,
        w_sectors,
        w_ms,
        in_flight,
        busy_ms,
        weighted_ms,
    ) = deltas
    requests = reads + writes + r_merged + w_merged
    service_ms = safe_divide(busy_ms, requests, 0.0)
    return (
        *(
            (reads + writes) / seconds,
            r_sectors / 2048 / seconds,
            w_sectors / 2048 / seconds,
        ),
        safe_divide(r_sectors / 2, reads, 0.0),
        *[
            safe_divide(total, requests, 0.0)
            for total in (100 * (r_merged + w_merged), r_ms + w_ms)
        ],
        *((r_ms + w_ms) / 1000 / seconds, busy_ms / 10 / seconds, service_ms),
        (
            weighted_ms / (requests + in_flight) - service_ms
            if requests and requests + in_flight
            else 0.0
        ),
    )


def disk_io_report(data_dir):
    for file, lines in load_files(data_dir, "disk"):
        ts, last_samples = None, {}
        for line_no, line in enumerate(lines, start=1):
            fields = line.split()
            if line.startswith("TS "):
                ts = EPOCH + timedelta(microseconds=int(Decimal(fields[1]) * 10**6))
            elif (
                ts
                and len(fields) in (14, 18, 20)
                and is_digits("".join(fields[:2] + fields[3:]))
            ):
                device, counters = fields[2], [int(field) for field in fields[3:]]
                prev_ts, prev_counters = last_samples.get(device, (ts, counters))
                last_samples[device] = ts, counters
                deltas = [
                    new - old for new, old in zip(counters, prev_counters, strict=False)
                ]
                if ts > prev_ts and min(deltas[:8] + deltas[9:]) >= 0:
                    metrics = _compute_disk_metrics(
                        (ts - prev_ts).total_seconds(), deltas[:11]
                    )
                    yield file.file_id, line_no, file.server, device, ts, *metrics


def _parse_status_variables(lines):
    for prev_line, line in pairwise(["", *lines]):
        cells = line.strip("|").split("|") if line.startswith("|") else line.split("\t")
        if line.strip().startswith("Value:") and prev_line.startswith("Variable_name:"):
            cells = [prev_line.partition(":")[2], line.partition(":")[2]]
        if len(cells) == 2 and is_digits(cells[1].strip()):
            yield cells[0].strip(), int(cells[1])


def status_counter_deltas(data_dir):
    files = load_files(data_dir, "counters")
    snapshots = {
        (f.server, f.collected_at): dict(_parse_status_variables(lines))
        for f, lines in files
        if lines
    }
    last_samples = {}
    for (server, ts), counters in sorted(snapshots.items()):
        for name, value in counters.items():
            delta = rate = None
            if (server, name) in last_samples:
                prev_ts, prev_value = last_samples[server, name]
                delta = value - prev_value
                rate = (value - prev_value) / (ts - prev_ts).total_seconds()
            last_samples[server, name] = ts, value
            per_day = safe_divide(value * 86400, counters.get("Uptime"))
            yield server, name, ts, value, delta, rate, per_day


def _parse_frame_name(line):
    tokens = line.split()
    name, depth = "", 0
    for char in tokens[3] if tokens[1].startswith("0x") else tokens[1]:
        depth += char == "<"
        name += "" if depth else char
        depth -= char == ">"
    return name.partition("@@")[0]


def stack_profile(data_dir):
    threads = []
    for file, lines in load_files(data_dir, "stacks"):
        frames = []
        for line in lines:
            if line.startswith("Thread"):
                threads.append((file.server, frames := []))
            elif line.startswith("#"):
                frames.append(_parse_frame_name(line))
    for depth in (0, 2):
        stacks = [
            (",".join(names[: depth or None]), server)
            for server, names in threads
            if names
        ]
        for signature, group in group_by_key(stacks, lambda stack: stack[0]).items():
            yield depth, signature, len(group), len(set(group))


def _parse_file_syscalls(lines):
    paths_by_fd, unfinished, cwd = {}, {}, "."
    for line in lines:
        call_match = re.match(
            r"\[pid +(\d+)\] (?:<\.\.\. )?(\w+)(\(| resumed>)(.*)", line
        )
        if not call_match:
            if len(fields := line.split(maxsplit=8)) == 9 and fields[4] == "REG":
                paths_by_fd[re.match(r"\d*", fields[3])[0] or "none"] = fields[8]
            cwd = fields[8] if fields[3:4] == ["cwd"] else cwd
            continue
        pid, syscall, delimiter, arguments = call_match.groups()
        if line.endswith("<unfinished ...>"):
            unfinished[pid, syscall] = arguments
        if delimiter != "(":
            arguments = unfinished.get((pid, syscall), "")
        family = next(
            (family for family in _SYSCALL_FAMILIES if family in syscall), None
        )
        result_match = re.search(r"= (-?\d+)[^=]* <([\d.]+)>$", line)
        if not (family and result_match):
            continue
        fd = result_match[1] if family == "open" else re.match(r"\d*", arguments)[0]
        if family == "open" and int(fd) >= 0:
            path = arguments.split('"')[1]
            paths_by_fd[fd] = cwd + path[1:] if path.startswith("./") else path
        if fd in paths_by_fd:
            byte_count = 0 if family == "open" else max(0, int(result_match[1]))
            yield paths_by_fd[fd], family, byte_count, float(result_match[2])


def file_io_profile(data_dir):
    files = load_files(data_dir, "syscalls")
    calls = [
        (file.server, *call)
        for file, lines in files
        for call in _parse_file_syscalls(lines)
    ]
    for key, group in group_by_key(calls, lambda call: call[:3]).items():
        yield *key, len(group), sum(call[3] for call in group), sum(
            call[4] for call in group
        )


def app_log_search(data_dir):
    schema = {
        "timestamp": str,
        "service": str,
        "message": str,
        "error": str,
        "duration_ms": int,
    }
    for file, lines in load_files(data_dir, "app"):
        for line_no, line in enumerate(lines, start=1):
            entry = parse_json_object(line) or {}
            valid_fields = {
                name: value
                for name, value in entry.items()
                if type(value) is schema.get(name)
            }
            raw_ts, *values = map(valid_fields.get, schema)
            tokens = {
                token.lower() for token in re.findall("[A-Za-z0-9]+", values[1] or "")
            }
            is_match = tokens & {"timeout", "deadlock"} and "retry" not in tokens
            if entry.get("level") == "ERROR" and is_match:
                yield file.file_id, line_no, parse_leading_timestamp(
                    raw_ts or ""
                ), *values


def _parse_incident_time(text):
    if is_digits(text):
        return EPOCH + timedelta(seconds=int(text))
    time_format = re.sub("[0-9]", "9", text)
    supported_formats = (
        "9999-99-99 99:99:99",
        "9999-99-99T99:99:99Z",
        "999999 99:99:99",
    )
    is_supported = time_format in (
        *supported_formats,
        "999999 9:99:99",
        "999999  9:99:99",
    )
    return parse_leading_timestamp(text) if is_supported else None


def incident_csv_load(data_dir):
    records = set()
    for file, _ in load_files(data_dir, "incidents"):
        parsed = list(csv.reader(io.StringIO(file.body, newline="")))[1:]
        records |= {
            tuple(record) for record in parsed if len(record) == 10 and record[0]
        }
    median = aggregate_non_null(
        statistics.median, [float(r[8]) for r in records if is_digits(r[8])]
    )
    for record in records:
        user_count_fields = (
            (float(record[8]), False) if is_digits(record[8]) else (median, True)
        )
        text_fields = [text or None for text in record[:3]]
        yield *text_fields, *map(
            _parse_incident_time, record[3:8]
        ), *user_count_fields, record[9] or None


def incident_metrics(data_dir):
    valid_incidents = [
        row for row in incident_csv_load(data_dir) if None not in row[1:4]
    ]
    for key, rows in group_by_key(valid_incidents, lambda row: row[1:3]).items():
        phases = [
            [(row[a], row[b]) for row in rows]
            for a, b in ((3, 4), (4, 5), (3, 6), (3, 7))
        ]
        phases.append(pairwise(sorted(row[3] for row in rows)))
        phase_minutes = [
            [
                (end - start).total_seconds() / 60
                for start, end in phase
                if start and end
            ]
            for phase in phases
        ]
        means = [
            aggregate_non_null(statistics.fmean, [m for m in phase if m >= 0])
            for phase in phase_minutes
        ]
        yield *key, len(rows), *means
