"""Reference models for the query event, profiler record and replay jobs."""

from __future__ import annotations

import math
import re
import statistics
from bisect import bisect_right
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, zip_longest

from tests.models.common import (
    finite,
    floor_time,
    parse_json_object,
    aggregate_non_null,
    safe_divide,
    squeeze,
)
from tests.models.sql_text import (
    code_of,
    compacted,
    fingerprint,
    get_query_label,
    query_id,
    tables_of,
)
from tests.support import distinct_rows, group_by_key

BUCKET_EDGES = [0.000001 * 1.05**k for k in range(999)]


def load_events(data_dir):
    return [
        event
        for event in distinct_rows(data_dir, "query_events")
        if event.arg is not None
    ]


def _load_timed_events(data_dir):
    return [
        e for e in load_events(data_dir) if finite(e.query_time) and e.query_time >= 0
    ]


def _group_by_class(events):
    return group_by_key(events, lambda event: query_id(event.arg)).items()


def _get_query_times(events):
    return [event.query_time for event in events]


def _get_first_and_last_seen(events):
    timestamps = [event.ts for event in events]
    return aggregate_non_null(min, timestamps), aggregate_non_null(max, timestamps)


def _sum_rows_examined(events):
    return aggregate_non_null(sum, [event.rows_examined for event in events])


def rank_query_classes(events):
    def sort_key(item):
        return round(sum(_get_query_times(item[1])), 6), fingerprint(item[1][0].arg)

    return enumerate(
        sorted(_group_by_class(events), key=sort_key, reverse=True), start=1
    )


def _compute_latency_stats(times):
    n = len(times)
    if min(times) == max(times):
        return times[0], times[0], 0.0
    if n == 2:
        return statistics.mean(times), max(times), statistics.stdev(times)
    values = sorted(
        BUCKET_EDGES[bisect_right(BUCKET_EDGES, t) - 1] if t >= BUCKET_EDGES[0] else 0.0
        for t in times
    )
    cutoff = n if n < 10 else 19 * n // 20
    median = values[n // 2]
    if cutoff % 2 == 0 and values.count(median) == 1:
        median = (median + values[n // 2 + 1]) / 2
    return (
        median,
        values[cutoff - 1],
        min(statistics.pstdev(values), (max(times) - min(times)) / 2),
    )


def query_fingerprints(data_dir):
    return [
        (e.event_id, fingerprint(e.arg), query_id(e.arg)) for e in load_events(data_dir)
    ]


def query_profile(data_dir):
    grand_total = sum(_get_query_times(_load_timed_events(data_dir)))
    running_total = 0.0
    for rank, (class_id, events) in rank_query_classes(_load_timed_events(data_dir)):
        calls = len(events)
        total = sum(_get_query_times(events))
        _, p95, stddev = _compute_latency_stats(_get_query_times(events))
        reason = "outlier" if calls >= 10 and p95 >= 1 else "misc"
        if rank <= 20 and running_total < 0.95 * grand_total:
            reason = "top"
        running_total += total
        time_stats = (total, safe_divide(total, grand_total), total / calls, p95)
        variance_to_mean = safe_divide(stddev**2, total / calls, 0.0)
        yield class_id, fingerprint(
            events[0].arg
        ), rank, calls, *time_stats, variance_to_mean, reason


def _compute_period_metrics(events):
    micros = [
        Decimal(time * 10**6).to_integral_value(ROUND_HALF_UP)
        for time in _get_query_times(events)
    ]
    if not events:
        return 0, None, None
    return (
        len(events),
        int(sum(micros)) // len(events),
        _compute_latency_stats(_get_query_times(events))[1],
    )


def _classify_change(old_mean, new_mean):
    if old_mean is None or new_mean is None:
        return "new" if old_mean is None else "gone"
    old_bin, new_bin = (min(len(str(mean)), 8) - 1 for mean in (old_mean, new_mean))
    threshold_pct = (500, 100, 100, 500, 50, 50, 20, 1)[old_bin]
    if old_mean == new_mean or (
        old_bin == new_bin
        and 100 * abs(new_mean - old_mean) < threshold_pct * min(old_mean, new_mean)
    ):
        return "steady"
    return "slower" if new_mean > old_mean else "faster"


def workload_period_comparison(data_dir):
    comparisons = []
    queries = [
        e for e in _load_timed_events(data_dir) if e.cmd == "Query" and e.ts and e.arg
    ]
    for key, events in _group_by_class(queries):
        periods = group_by_key(
            events, lambda event: event.ts >= datetime(2025, 3, 18, 12)
        )
        calls, means, p95s = zip(
            _compute_period_metrics(periods[False]),
            _compute_period_metrics(periods[True]),
        )
        added_micros = calls[1] * ((means[1] or 0) - (means[0] or 0))
        comparisons.append(
            (key, _classify_change(*means), *calls, *means, *p95s, added_micros)
        )
    comparisons.sort(key=lambda row: (-row[-1], row[0]))
    return [
        (key, rank, *rest) for rank, (key, *rest) in enumerate(comparisons, start=1)
    ]


def latency_percentiles(data_dir):
    return [
        (key, len(events), *_compute_latency_stats(_get_query_times(events)))
        for key, events in _group_by_class(_load_timed_events(data_dir))
    ]


def latency_histogram(data_dir):
    decade_edges = [BUCKET_EDGES[k] for k in (47, 94, 141, 188, 235, 283, 330)]
    for class_id, events in _group_by_class(
        e for e in _load_timed_events(data_dir) if e.query_time >= BUCKET_EDGES[0]
    ):
        for decade, calls in Counter(
            bisect_right(decade_edges, t) for t in _get_query_times(events)
        ).items():
            yield class_id, decade, calls, calls / len(events)


def workload_totals(data_dir):
    for scope_key in (lambda event: ("server", event.server), lambda _: ("fleet", "")):
        for key, events in group_by_key(
            _load_timed_events(data_dir), scope_key
        ).items():
            (first_seen, last_seen), total = _get_first_and_last_seen(events), sum(
                _get_query_times(events)
            )
            span_seconds = first_seen and (last_seen - first_seen).total_seconds()
            rates = safe_divide(len(events), span_seconds), safe_divide(
                total, span_seconds
            )
            yield *key, len(events), len(
                _group_by_class(events)
            ), total, first_seen, last_seen, *rates


def workload_mix(data_dir):
    events_by_label = group_by_key(
        _load_timed_events(data_dir), lambda event: get_query_label(event.arg)
    )
    return [
        (label, len(events), sum(_get_query_times(events)))
        for label, events in events_by_label.items()
    ]


def digest_by_table(data_dir):
    events = _load_timed_events(data_dir)
    for table in {name for event in events for name in tables_of(event.arg)}:
        table_events = [event for event in events if table in tables_of(event.arg)]
        yield table, len(table_events), sum(_get_query_times(table_events)), max(
            _get_query_times(table_events)
        ), _sum_rows_examined(table_events)


def table_lineage(data_dir):
    edges = []
    for event in load_events(data_dir):
        verb = re.match(r"\w*", code_of(event.arg))[0].upper()
        tables = tables_of(event.arg)
        if tables and verb in ("SELECT", "INSERT", "REPLACE", "UPDATE", "DELETE"):
            target, *sources = ["", *tables] if verb == "SELECT" else tables
            edges += [
                (source, target, verb, event.server) for source in set(sources) or [""]
            ]
    for edge, occurrences in group_by_key(edges, lambda edge: edge[:3]).items():
        yield *edge, len(occurrences), len(set(occurrences))


def attribute_breakdown(data_dir):
    value_counts, totals = Counter(), Counter()
    for event in load_events(data_dir):
        pairs = [("user_name", event.user_name), ("host", event.host), ("db", event.db)]
        pairs += [(entry["attr"], entry["val"]) for entry in event.attrs or [] if entry]
        for name, value in dict(pair for pair in pairs if None not in pair).items():
            value_counts[query_id(event.arg), name, value] += 1
            totals[query_id(event.arg), name] += 1
    return [
        (*key, count, 100 * count / totals[key[:2]])
        for key, count in value_counts.items()
    ]


def query_event_runs(data_dir):
    sorted_events = sorted(
        (e for e in load_events(data_dir) if e.ts), key=lambda e: (e.ts, e.event_id)
    )
    for server, server_events in group_by_key(
        sorted_events, lambda event: event.server
    ).items():
        for run_number, (class_id, run) in enumerate(
            groupby(server_events, lambda e: query_id(e.arg)), start=1
        ):
            events = list(run)
            times = list(filter(finite, _get_query_times(events)))
            time_stats = [
                aggregate_non_null(aggregate, times) for aggregate in (sum, min, max)
            ]
            yield server, run_number, class_id, len(events), *_get_first_and_last_seen(
                events
            ), *time_stats


def risky_statements(data_dir):
    for event in load_events(data_dir):
        normalized = fingerprint(event.arg)
        risk_flags = {
            "drop_table": normalized.startswith("drop table "),
            "truncate": normalized.startswith("truncate "),
            "drop_column": normalized.startswith("alter table ")
            and " drop column " in normalized,
            "grant": normalized.startswith("grant ") and " to " in normalized,
            "create_user": normalized.startswith("create user "),
            "change_password": normalized.startswith("alter user ")
            and "password" in normalized,
            "terminate": "pg_terminate_backend" in normalized,
        }
        for kind in filter(risk_flags.get, risk_flags):
            yield event.event_id, kind, event.server, event.ts, event.user_name, event.host, normalized


def statement_summary(data_dir):
    for db, db_events in group_by_key(
        _load_timed_events(data_dir), lambda event: event.db
    ).items():
        classes = sorted(
            _group_by_class(db_events),
            key=lambda c: (-round(sum(_get_query_times(c[1])), 6), c[0]),
        )
        for rank, (class_id, events) in enumerate(
            classes if db is not None else [], start=1
        ):
            n = len(events)
            total = sum(_get_query_times(events))
            sent = sum(e.rows_sent or 0 for e in events)
            examined = _sum_rows_examined(events) or 0
            flag_counts = [
                sum(
                    {"attr": name, "val": "Yes"} in (event.attrs or [])
                    for event in events
                )
                for name in ("Full_scan", "Tmp_table_on_disk")
            ]
            is_inefficient = sent > 0 and examined > 100 * sent
            yield db, class_id, rank, n, total, 1000 * total / n, examined / n, *flag_counts, is_inefficient


def workload_lint(data_dir):
    rules = {
        ("select_star", "H"): r"select \*",
        ("join_without_equality", "H"): "join[^=]+?(left|right|join|where|case)",
        ("null_usage", "N"): "null",
        ("concatenation", "L"): r"\|\|",
        ("group_by", "L"): "group by",
        ("order_by_rand", "M"): r"order by rand\(",
        ("pattern_matching", "M"): r"\b(like|regexp|similar to)\b",
        ("implicit_columns", "L"): "insert into [^ ]+ values",
        ("having", "L"): r"\bhaving\b",
        ("or_usage", "L"): r"\bor\b",
        ("union", "L"): "union",
        ("distinct_join", "L"): "distinct.*join",
        ("readable_password", "L"): "(password|pwd) (varchar|text|=)",
        ("long_query", "L"): "^.{500}",
        ("many_joins", "L"): r"^(?>.*?\bjoin\b){6}",
        ("many_distincts", "L"): r"^(?>.*?\bdistinct\b){6}",
        ("nesting", "L"): r"^(?>.*?\bselect\b){3}",
    }
    queries = [
        (e.server, squeeze(e.arg.lower()))
        for e in load_events(data_dir)
        if e.cmd == "Query"
    ]
    for rule, pattern in rules.items():
        if servers := [server for server, text in queries if re.search(pattern, text)]:
            yield *rule, len(servers), len(set(servers))


def index_usage(data_dir):
    usages = []
    for event in load_events(data_dir):
        for step in filter(None, event.plan_rows or []):
            chosen = set((step["chosen_keys"] or "").split(",")) - {""}
            unused = set((step["possible_keys"] or "").split(",")) - {""} - chosen
            group_key = (event.server, event.db, step["tbl"], query_id(event.arg))
            usages += [
                (group_key, index_name, unused)
                for index_name in chosen
                if None not in group_key
            ]
    totals = Counter(usage[0] for usage in usages)
    for (group_key, index_name), index_usages in group_by_key(
        usages, lambda usage: usage[:2]
    ).items():
        alternatives = sorted(set().union(*(usage[2] for usage in index_usages)))
        yield *group_key, index_name, len(index_usages), len(index_usages) / totals[
            group_key
        ], ",".join(alternatives)


def query_review_upsert(data_dir):
    for class_id, events in _group_by_class(load_events(data_dir)):
        recent = [
            event for event in events if event.ts and event.ts >= datetime(2025, 3, 18)
        ]
        sample = min(recent or events, key=lambda event: event.event_id).arg
        yield class_id, fingerprint(sample), sample, (
            1 if recent else 2
        ), *_get_first_and_last_seen(events)


def query_history_load(data_dir):
    dated_events = [event for event in _load_timed_events(data_dir) if event.ts]
    for key, events in group_by_key(
        dated_events, lambda e: (e.ts.date(), query_id(e.arg))
    ).items():
        time_stats = [
            aggregate(_get_query_times(events))
            for aggregate in (sum, min, max, statistics.fmean)
        ]
        sent = aggregate_non_null(sum, [event.rows_sent for event in events])
        yield *key, len(events), *_get_first_and_last_seen(
            events
        ), *time_stats, sent, _sum_rows_examined(events)


def merge_digests(data_dir):
    for class_id, events in _group_by_class(_load_timed_events(data_dir)):
        times = _get_query_times(events)
        partial_count = len(
            {(event.server, event.ts and event.ts.date()) for event in events}
        )
        time_stats = (
            sum(times),
            min(times),
            max(times),
            _compute_latency_stats(times)[1],
        )
        yield class_id, partial_count, len(
            events
        ), *time_stats, *_get_first_and_last_seen(events)


def stream_query_digest(data_dir):
    dated_events = [event for event in _load_timed_events(data_dir) if event.ts]
    for key, events in group_by_key(
        dated_events, lambda e: (floor_time(e.ts, 3600), query_id(e.arg))
    ).items():
        yield *key, len(events), sum(_get_query_times(events)), max(
            _get_query_times(events)
        ), _sum_rows_examined(events)


def compact_query_text(data_dir):
    for event in load_events(data_dir):
        compact_text = compacted(event.arg)
        yield event.event_id, compact_text, len(event.arg) - len(compact_text)


def slow_log_export(data_dir):
    for e in load_events(data_dir):
        text = e.arg.partition("*/")[2] if re.match(r"/\*(?!!)", e.arg) else e.arg
        in_time_range = e.ts and datetime(2025, 3, 18) <= e.ts < datetime(2025, 4, 1)
        if (
            e.cmd == "Query"
            and in_time_range
            and text.lstrip().lower().startswith(("select", "set"))
        ):
            exact_seconds = (
                Decimal(str(e.query_time)) if finite(e.query_time) else Decimal(0)
            )
            seconds = float(exact_seconds.quantize(Decimal("0.000001"), ROUND_HALF_UP))
            examined = e.rows_examined or 0
            yield e.event_id, floor_time(
                e.ts, 1
            ), e.db, e.thread_id, seconds, examined, e.arg


def _collect_field_names(value):
    if isinstance(value, dict):
        return set(value) | _collect_field_names(list(value.values()))
    return (
        set().union(*map(_collect_field_names, value))
        if isinstance(value, list)
        else set()
    )


def _string_or_empty(value):
    return value if isinstance(value, str) else ""


def _get_query_shape(record, body):
    is_write = record.op in ("update", "remove") and record.command_json is not None
    selector_keys = [
        name for name in ["q"] * is_write + ["query", "filter"] if name in body
    ]
    selector = (
        body[selector_keys[0]]
        if selector_keys
        else body if list(body) != ["find"] else None
    )
    keys = _collect_field_names([selector, body.get("sort"), body.get("orderby")])
    operation = "find" if record.op == "query" else record.op or ""
    collection = (record.ns or "").partition(".")[2]
    if record.op == "command" and body:
        operation, value = next(iter(body.items()))
        collection = _string_or_empty(value)
        if operation == "group":
            group = value if isinstance(value, dict) else {}
            collection, keys = _string_or_empty(group.get("ns")), _collect_field_names(
                [group.get("key"), group.get("cond")]
            )
        elif operation == "distinct" and isinstance(body.get("key"), str):
            keys.add(body["key"])
        elif operation == "aggregate":
            keys = _collect_field_names(body.get("pipeline"))
        elif operation in ("explain", "geoNear", "drop", "createIndexes"):
            keys = set()
    elif record.op not in ("query", "update", "remove"):
        keys = set()
    fields = ",".join(sorted(key for key in keys if not key.startswith("$")))
    shape = " ".join(filter(None, [operation.upper(), collection, fields]))
    return operation.upper(), collection, shape


def _load_shaped_records(data_dir):
    for record in distinct_rows(data_dir, "profile_docs"):
        text = next(
            t for t in (record.command_json, record.query_json, "{}") if t is not None
        )
        if (body := parse_json_object(text)) is not None:
            yield record, _get_query_shape(record, body)


def document_fingerprints(data_dir):
    return [
        (record.profile_id, *shape) for record, shape in _load_shaped_records(data_dir)
    ]


def document_digest(data_dir):
    classes = {}
    for record, (operation, _, shape) in _load_shaped_records(data_dir):
        if not (record.ns or "").endswith("system.profile"):
            db = "" if operation == "EXPLAIN" else (record.ns or "").partition(".")[0]
            classes.setdefault((db, shape), []).append(record)
    first_seen, last_seen = _get_first_and_last_seen(sum(classes.values(), []))
    span_seconds = first_seen and (last_seen - first_seen).total_seconds()
    for rank, key in enumerate(
        sorted(classes, key=lambda k: (-len(classes[k]), k)), start=1
    ):
        records = classes[key]
        n, times = len(records), sorted(record.millis or 0 for record in records)
        examined = [r.docs_examined for r in records if (r.docs_examined or 0) > 0]
        returned = max(0, sum(record.nreturned or 0 for record in records))
        yield (
            *(*key, rank, n, safe_divide(n, span_seconds), sum(times), times[-1]),
            *(float(statistics.median(times)), statistics.pstdev(times)),
            *[times[math.ceil(percent * n / 100) - 1] for percent in (95, 99)],
            *[
                safe_divide(sum(examined), count, 0.0)
                for count in (len(examined), returned)
            ],
            sum(record.plan_summary == "COLLSCAN" for record in records),
            *_get_first_and_last_seen(records),
        )


def _load_replay_pairs(data_dir):
    runs = {
        (r.statement_id, r.run_name): r
        for r in distinct_rows(data_dir, "replay_results")
    }
    paired_ids = [
        statement_id
        for statement_id, run_name in sorted(runs)
        if run_name == "old" and (statement_id, "new") in runs
    ]
    return [
        (runs[statement_id, "old"], runs[statement_id, "new"])
        for statement_id in paired_ids
    ]


def _get_result_rows(run):
    return [row or [] for row in run.result_rows or []]


def _compare_runs(old, new):
    error_count = (old.error_code is not None) + (new.error_code is not None)
    old_micros, new_micros = (
        round(r.query_time * 1e6) if finite(r.query_time) else 0 for r in (old, new)
    )
    warning_codes = [set(run.warning_codes or []) - {None} for run in (old, new)]
    changes = (
        0 < 10 * old_micros <= new_micros,
        warning_codes[0] != warning_codes[1],
        _get_result_rows(old) != _get_result_rows(new),
    )
    return (
        error_count == 2,
        error_count == 1,
        *[changed and not error_count for changed in changes],
    )


def upgrade_regression_report(data_dir):
    for class_id, pairs in group_by_key(
        _load_replay_pairs(data_dir), lambda p: query_id(p[0].arg)
    ).items():
        counts = [
            sum(column)
            for column in zip(*(_compare_runs(*p) for p in pairs), strict=True)
        ]
        example_ids = [
            pair[0].statement_id for pair in pairs if any(_compare_runs(*pair)[1:])
        ]
        yield class_id, len(pairs), *counts, example_ids[:3]


def replay_row_differences(data_dir):
    for old, new in _load_replay_pairs(data_dir):
        if old.error_code is not None or new.error_code is not None:
            continue
        reported_counts = Counter()
        row_counts = (len(_get_result_rows(old)), len(_get_result_rows(new)))
        for row_number, (old_row, new_row) in enumerate(
            zip_longest(_get_result_rows(old), _get_result_rows(new)), start=1
        ):
            kind = (
                "extra"
                if old_row is None
                else "missing" if new_row is None else "changed"
            )
            if old_row != new_row and reported_counts[kind] < 3:
                reported_counts[kind] += 1
                yield old.statement_id, row_number, kind, old_row, new_row, *row_counts
