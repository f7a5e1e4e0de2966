"""Test rate limiters against naive reference implementations, including pruned and split bursts."""

from __future__ import annotations

import random
from dataclasses import asdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.sinks.output import JobOutput
from fleetlens.streaming import quotas, throttle
from fleetlens.streaming.throttle import Throttle
from tests.models import services
from tests.models.common import micros
from tests.support import group_by_key

REFERENCE_LIMITERS = {
    quotas.FixedWindow: services.fixed_window,
    quotas.SlidingLog: services.sliding_log,
    quotas.SlidingCounter: services.sliding_counter,
    quotas.TokenBucket: services.token_bucket,
    quotas.LeakyBucket: services.leaky_bucket,
}
MICROS_PER_SECOND = 10**6

sizes = st.integers(1, 4)
lengths = st.integers(1, 12)
quota_strategy = st.one_of(
    *[
        st.builds(quota_cls, sizes, lengths)
        for quota_cls in REFERENCE_LIMITERS
        if quota_cls is not quotas.FixedWindow
    ],
    st.builds(quotas.TokenBucket, st.integers(1, 7), lengths, sizes),
)
hit_times_strategy = st.lists(
    st.sampled_from([0, 0, 0, 1, 1, 2, 9, 60]), min_size=30, max_size=90
).map(lambda gaps: list(accumulate(gaps, initial=-40)))


def compute_reference_decisions(quota, times):
    return list(REFERENCE_LIMITERS[type(quota)](times, **asdict(quota)))


@settings(max_examples=600, deadline=None, derandomize=True)
@given(quota_strategy, hit_times_strategy)
def test_quota_decisions_match_reference_limiters(quota, times):
    _, admitted_indices = quotas.apply_quota(quota, [], times)
    assert [
        index in admitted_indices for index in range(len(times))
    ] == compute_reference_decisions(quota, times)


@settings(max_examples=600, deadline=None, derandomize=True)
@given(quota_strategy, hit_times_strategy)
def test_pruned_and_expired_hits_do_not_affect_state(quota, times):
    bucket_width, burst_size, state_ttl, guaranteed_hits = quota.reach()
    assert all(compute_reference_decisions(quota, times)[:guaranteed_hits])
    buckets = group_by_key(times, lambda time: time // bucket_width).values()
    pruned_times = [
        time
        for bucket in buckets
        for time in bucket[:burst_size] + bucket[burst_size:][-burst_size:]
    ]
    state, _ = quotas.apply_quota(quota, [], times)
    assert quotas.apply_quota(quota, [], pruned_times)[0] == state
    if state_ttl is not None:
        times_after_expiry = [time - times[0] + times[-1] + state_ttl for time in times]
        assert (
            quotas.apply_quota(quota, state, times_after_expiry)[1]
            == quotas.apply_quota(quota, [], times_after_expiry)[1]
        )


@pytest.mark.parametrize("kind", REFERENCE_LIMITERS)
def test_hot_key_decisions_match_reference(spark, configure, monkeypatch, kind):
    monkeypatch.setattr(throttle, "_TIMES_PER_ROW", 20)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    quota = kind(3, 7 * MICROS_PER_SECOND)
    rng = random.Random(3)
    start = datetime(2025, 3, 9, 2)
    hits = [
        (
            start + timedelta(seconds=rng.randrange(1200) / 2),
            hit_id,
            rng.choice("aaaaab"),
        )
        for hit_id in range(3000)
    ]
    hits_df = spark.createDataFrame(hits, "ts timestamp_ntz, id int, client string")
    decisions = sorted(
        Throttle(quota, ["client"], "ts", "id").decide(hits_df).collect()
    )
    assert len(decisions) == len(hits)
    for client_hits in group_by_key(decisions, lambda hit: hit.client).values():
        assert [hit.allowed for hit in client_hits] == compute_reference_decisions(
            quota, [micros(h.ts) for h in client_hits]
        )


@pytest.mark.parametrize("kind", REFERENCE_LIMITERS)
def test_bursty_batches_with_late_data_match_reference(
    spark, tmp_path, monkeypatch, kind
):
    quota = kind(3, 20 * MICROS_PER_SECOND)
    rng = random.Random(6)
    times = accumulate(
        rng.choices([0, 1, 3, 11, 50, 70, 900], [4, 4, 4, 4, 2, 2, 1], k=500)
    )
    hits = [
        (datetime(2025, 3, 9) + timedelta(seconds=second), hit_id, rng.choice("aab"))
        for hit_id, second in enumerate(times)
    ]
    hits_by_batch = group_by_key(
        hits, lambda hit: min(2, hit[1] // 200 + (rng.random() < 0.02))
    )
    schema = "ts timestamp_ntz, id int, client string"
    batches = [
        spark.createDataFrame(hits_by_batch[batch_id], schema) for batch_id in range(3)
    ]
    monkeypatch.setattr(
        throttle,
        "run_batches",
        lambda _, process_batch, __: list(map(process_batch, batches, range(3))),
    )
    limiter = Throttle(quota, ["client"], "ts", "id")
    decisions_table = limiter.run(
        batches[0], JobOutput(spark, str(tmp_path)), timedelta(hours=1)
    )
    decisions = sorted(decisions_table.read().collect())
    assert len(decisions) == len(hits)
    for client_hits in group_by_key(decisions, lambda hit: hit.client).values():
        assert [hit.allowed for hit in client_hits] == compute_reference_decisions(
            quota, [micros(h.ts) for h in client_hits]
        )


def test_python_udf_receives_only_ids_and_times_of_potentially_throttled_hits(
    spark, capsys, monkeypatch
):
    seconds = [0, 1, 500, 501, 502, 1000]
    rows = [
        (datetime(2025, 3, 1) + timedelta(seconds=n), n, "a", "payload")
        for n in seconds
    ]
    hits_df = spark.createDataFrame(
        rows, "ts timestamp_ntz, id int, client string, payload string"
    )
    Throttle(quotas.FixedWindow(2, MICROS_PER_SECOND), ["client"], "ts", "id").decide(
        hits_df
    ).explain()
    assert "Arrow" not in capsys.readouterr().out

    def deny_all(_, batches):
        for batch in batches:
            assert "payload" not in batch.schema.names
            yield batch.append_column("allowed", [False] * len(batch))

    monkeypatch.setattr(quotas, "decide_hits", deny_all)
    decisions_df = Throttle(
        quotas.SlidingLog(2, 60 * MICROS_PER_SECOND), ["client"], "ts", "id"
    ).decide(hits_df)
    assert sorted(hit.id for hit in decisions_df.collect() if not hit.allowed) == [
        500,
        501,
        502,
    ]
