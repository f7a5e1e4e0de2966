"""Validate each job's output against its SQL equivalent, brute-force model or invariants."""

from __future__ import annotations

import math
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise

import pytest

from fleetlens.cli import discover_jobs
from fleetlens.plans.sql import sql_equivalents
from tests.models import find_model
from tests.models.common import micros
from tests.support import assert_same_rows, distinct_rows, group_by_key

JOBS = discover_jobs()
SQL = sql_equivalents()
JOBS_WITH_MODELS = [name for name in JOBS if find_model(name)]


@pytest.fixture(scope="module")
def started_runs(request, spark, locate):
    """Submit all selected runs to a thread pool, since query planning dominates on small data."""

    def run_job(job, dataset):
        result_df = JOBS[job](spark, locate(dataset))
        return result_df.columns, result_df.collect()

    items = request.session.items
    selected_params = [
        item.callspec.params for item in items if "started_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        keys = dict.fromkeys(
            (params["job"], params["dataset"]) for params in selected_params
        )
        yield {key: pool.submit(run_job, *key) for key in keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(started_runs, job, dataset):
    return started_runs[job, dataset].result()


@pytest.fixture
def rows(run):
    return run[1]


@pytest.fixture
def data_dir(locate, dataset):
    return locate(dataset)


def parametrize_jobs(*names):
    return pytest.mark.parametrize("job", names)


def test_every_job_has_test_coverage():
    jobs_without_reference = set(JOBS) - set(SQL) - set(JOBS_WITH_MODELS)
    assert all(
        any(test.startswith(f"test_{name}_") for test in globals())
        for name in jobs_without_reference
    )


@parametrize_jobs(*JOBS_WITH_MODELS)
def test_job_matches_reference_model(job, data_dir, rows):
    assert_same_rows(rows, find_model(job)(data_dir))


@parametrize_jobs("balanced_chunk_ranges")
def test_balanced_chunk_ranges_partitions_keys_evenly(data_dir, rows):
    source_keys, replica_keys = (
        [order.order_id for order in distinct_rows(data_dir, name)]
        for name in ("shop_orders", "shop_orders_replica")
    )
    chunk_count = max(1, math.ceil(len(source_keys) / 1000))
    ranges = sorted(rows)
    assert [chunk.chunk_no for chunk in ranges] == list(range(1, chunk_count + 1))
    assert ranges[0].lower_bound is None and ranges[-1].upper_bound is None
    assert all(a.upper_bound == b.lower_bound for a, b in pairwise(ranges))
    for chunk in ranges:
        low = -math.inf if chunk.lower_bound is None else chunk.lower_bound
        high = math.inf if chunk.upper_bound is None else chunk.upper_bound
        assert chunk.source_rows == sum(low <= key < high for key in source_keys)
        assert chunk.replica_rows == sum(low <= key < high for key in replica_keys)
        assert abs(chunk.source_rows - len(source_keys) / chunk_count) < 1


@parametrize_jobs("protect_columns")
def test_protect_columns_masks_encrypts_and_decrypts_emails(data_dir, rows):
    emails = {
        order.order_id: order.email for order in distinct_rows(data_dir, "shop_orders")
    }
    assert {row.order_id: row.email_restored for row in rows} == emails
    for row in rows:
        email = emails[row.order_id]
        assert row.email_masked == (email and re.sub("[^@.]", "x", email))
        assert (row.email_cipher is None) == (email is None)
        assert not email or email.encode() not in row.email_cipher
    ciphertexts = [bytes(row.email_cipher) for row in rows if row.email_cipher]
    assert len(set(ciphertexts)) == len(ciphertexts)


@parametrize_jobs("daily_visitors_approx")
def test_daily_visitors_approx_is_within_five_percent(data_dir, rows):
    hits = distinct_rows(data_dir, "web_log")
    periods = group_by_key(hits, lambda hit: str(hit.access_ts.date())) | {"all": hits}
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(periods[day])) for day in periods
    )
    for row in rows:
        for estimate, column in ((row.sessions, "session_id"), (row.addresses, "ip")):
            exact = len({getattr(hit, column) for hit in periods[row.period]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


@parametrize_jobs("span_latency_approx")
def test_span_latency_approx_rank_error_is_within_half_percent(data_dir, rows):
    spans = distinct_rows(data_dir, "trace_spans")
    finished_spans = [
        span for span in spans if span.end_ts and span.end_ts >= span.start_ts
    ]
    operations = group_by_key(
        finished_spans, lambda span: (span.service, span.span_name)
    )
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in operations if None not in key
    )
    for row in rows:
        durations = sorted(
            micros(span.end_ts) - micros(span.start_ts) for span in operations[row[:2]]
        )
        n = len(durations)
        assert (row.span_count, row.max_us) == (n, durations[-1])
        for quantile, estimate in (
            (0.5, row.p50_us),
            (0.95, row.p95_us),
            (0.99, row.p99_us),
        ):
            low = math.floor((quantile - 0.005) * n)
            high = math.ceil((quantile + 0.005) * n) + 1
            assert durations[max(low, 1) - 1] <= estimate <= durations[min(high, n) - 1]


def _get_sampling_reason(trace):
    trace_start = min(span.start_ts for span in trace)
    decision_spans = [
        span for span in trace if span.start_ts <= trace_start + timedelta(seconds=10)
    ]
    if any(span.status == "ERROR" for span in decision_spans):
        return "error"
    is_slow = any(
        span.end_ts and span.end_ts > trace_start + timedelta(seconds=1)
        for span in decision_spans
    )
    return "slow" if is_slow else None


@parametrize_jobs("stream_tail_sample")
def test_stream_tail_sample_keeps_full_error_and_slow_traces_and_samples_others(
    data_dir, rows
):
    traces = group_by_key(
        distinct_rows(data_dir, "trace_spans"), lambda span: span.trace_id
    )
    reasons = {key: _get_sampling_reason(trace) for key, trace in traces.items()}
    normal_ids = {key for key, reason in reasons.items() if reason is None}
    sampled_ids = normal_ids & {row.trace_id for row in rows}
    assert (
        abs(len(sampled_ids) - 0.02 * len(normal_ids))
        <= 4 * math.sqrt(0.02 * len(normal_ids)) + 1
    )
    reasons.update(dict.fromkeys(sampled_ids, "sampled"))
    spans = [span for key, trace in traces.items() if reasons[key] for span in trace]
    expected = [
        (s.trace_id, s.span_id, reasons[s.trace_id], s.service, s.start_ts)
        for s in spans
    ]
    assert_same_rows(rows, expected)


@parametrize_jobs("config_advice_all_rules")
def test_config_advice_all_rules_is_superset_of_config_advice(data_dir, rows):
    actual = {(server, rule.partition(":")[0], *rest) for server, rule, *rest in rows}
    assert actual >= set(find_model("config_advice")(data_dir))


def test_database_sync_finds_no_differences_for_same_directory(spark, awkward_dir):
    table_pattern = "^(query_events|table_catalog)$"
    assert (
        JOBS["database_sync"](
            spark, awkward_dir, awkward_dir, include=table_pattern
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "total"),
    [
        ("daily_visitors_approx", ("all", 0, 0, 0)),
        ("storage_summary", ("fleet", "", "", 0, 0, 0, 0, 0, None)),
    ],
)
def test_empty_input_returns_grand_total_row(spark, locate, name, total):
    assert JOBS[name](spark, locate("empty")).collect() == [total]
