"""Reference models for the metric alerting, message deduplication and rate limiting jobs."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, pairwise

from tests.models.common import finite, floor_time, micros
from tests.support import distinct_rows, group_by_key

MINUTE = timedelta(minutes=1)


def _load_series(data_dir, metric):
    """Map each (instance, label set) to its finite (ts, reading) samples, sorted by timestamp."""
    samples = distinct_rows(data_dir, "metric_samples")
    valid_samples = [
        sample
        for sample in samples
        if sample.metric == metric and finite(sample.reading)
    ]
    groups = group_by_key(
        valid_samples, lambda sample: (sample.instance, sample.label_set)
    )
    return {
        key: sorted((s.ts, s.reading) for s in group) for key, group in groups.items()
    }


def _parse_labels(label_set):
    return dict(re.findall(r'(\w+)="([^"]*)"', label_set))


def _is_growing(points, now, lookback):
    recent = [
        ((ts - now).total_seconds(), y)
        for ts, y in points
        if now - lookback < ts <= now
    ]
    return (
        len(recent) > 1
        and statistics.linear_regression(*zip(*recent, strict=True))[0] > 1e-6
    )


def request_latency_quantile(data_dir):
    windows = {}
    for key, points in _load_series(
        data_dir, "http_request_duration_seconds_bucket"
    ).items():
        bound = _parse_labels(key[1]).get("le", "")
        for (_, prev_reading), (ts, reading) in pairwise(points):
            if re.fullmatch(r"[\d.]+|\+Inf", bound):
                bucket_counts = windows.setdefault(
                    (key[0], floor_time(ts, 300)), Counter()
                )
                bucket_counts[float(bound)] += (
                    reading if reading < prev_reading else reading - prev_reading
                )
    for key, bucket_counts in windows.items():
        bounds = sorted(bucket_counts)
        buckets = list(
            zip(bounds, accumulate(map(bucket_counts.get, bounds), max), strict=True)
        )
        total = buckets[-1][1]
        if len(bounds) > 1 and bounds[-1] == math.inf and total > 0:
            target_rank = 99 * total / 100
            bucket_pairs = pairwise([(0.0, 0.0), *buckets])
            (low, low_count), (high, high_count) = next(
                pair for pair in bucket_pairs if pair[1][1] >= target_rank
            )
            fraction = (target_rank - low_count) / (high_count - low_count)
            yield *key, total, (
                low if high == math.inf else low + (high - low) * fraction
            )


def replica_lag_alerts(data_dir):
    for key, points in _load_series(data_dir, "replica_lag_seconds").items():
        breaches_by_alert = {
            "lag_high": [lag > 30 for _, lag in points],
            "lag_growing": [
                lag > 60 and _is_growing(points, t, 10 * MINUTE) for t, lag in points
            ],
        }
        for alert_name, breaches in breaches_by_alert.items():
            periods = [[]]
            for point, is_breach in zip(points, breaches, strict=True):
                if (
                    not is_breach
                    or periods[-1]
                    and point[0] - periods[-1][-1][0] > 5 * MINUTE
                ):
                    periods.append([])
                if is_breach:
                    periods[-1].append(point)
            for period in filter(None, periods):
                timestamps, lags = zip(*period, strict=True)
                if firing_times := [
                    ts for ts in timestamps if ts - timestamps[0] >= 2 * MINUTE
                ]:
                    yield *key, alert_name, timestamps[0], firing_times[0], timestamps[
                        -1
                    ], max(lags)


def consumer_lag(data_dir):
    def get_join_key(key):
        return (
            key[0],
            _parse_labels(key[1]).get("topic"),
            _parse_labels(key[1]).get("partition"),
        )

    end_offsets = {}
    for key, points in _load_series(data_dir, "log_end_offset").items():
        end_offsets.setdefault(get_join_key(key), []).extend(points)
    for key, commits in _load_series(data_dir, "committed_offset").items():
        lags = []
        for ts, committed in commits:
            if prior_offsets := [
                point
                for point in end_offsets.get(get_join_key(key), [])
                if point[0] <= ts
            ]:
                lags.append((ts, max(0.0, max(prior_offsets)[1] - committed)))
        for ts, lag in lags:
            is_growing = _is_growing(lags, ts, 5 * MINUTE)
            yield *key, ts, lag, is_growing, is_growing and lag > 10000


def stream_dedupe_messages(data_dir):
    last_emitted_ts = {}
    for msg in sorted(
        distinct_rows(data_dir, "order_messages"), key=lambda msg: (msg.ts, msg.log_pos)
    ):
        prev_ts = last_emitted_ts.get(msg.message_id)
        if msg.message_id is None or prev_ts is None or msg.ts - prev_ts >= 5 * MINUTE:
            last_emitted_ts[msg.message_id] = msg.ts
            yield msg.log_pos, msg.message_id, msg.ts, msg.routing_key, msg.order_id


def fixed_window(times, limit=5, window=60):
    request_counts = Counter()
    for time in times:
        request_counts[time // window] += 1
        yield request_counts[time // window] <= limit


def sliding_log(times, limit=5, window=60):
    allowed_times = []
    for time in times:
        is_allowed = (
            sum(time - prev_time < window for prev_time in allowed_times) < limit
        )
        allowed_times += [time] * is_allowed
        yield is_allowed


def sliding_counter(times, limit=5, window=60):
    allowed_counts = Counter()
    for time in times:
        window_index, elapsed = divmod(time, window)
        prev_count = allowed_counts[
            max((i for i in allowed_counts if i < window_index), default=None)
        ]
        is_allowed = (
            prev_count * (1 - Fraction(elapsed, window)) + allowed_counts[window_index]
            < limit
        )
        allowed_counts[window_index] += is_allowed
        yield is_allowed


def token_bucket(times, capacity=10, refill=1, cost=1):
    tokens = capacity
    for prev_time, time in pairwise([*times[:1], *times]):
        tokens = min(capacity, tokens + Fraction(time - prev_time, refill))
        yield tokens >= cost
        tokens -= cost * (tokens >= cost)


def leaky_bucket(times, capacity=5, leak=1):
    level, last_leak_time = 0, min(times, default=0)
    for time in times:
        if (time - last_leak_time) // leak > 0:
            level = max(0, level - (time - last_leak_time) // leak)
            last_leak_time = time
        yield level < capacity
        level += level < capacity


def _apply_rate_limiter(data_dir, limiter):
    hits = sorted(
        distinct_rows(data_dir, "web_log"), key=lambda hit: (hit.access_ts, hit.hit_id)
    )
    for ip, ip_hits in group_by_key(
        (hit for hit in hits if hit.ip is not None), lambda h: h.ip
    ).items():
        decisions = limiter([Fraction(micros(hit.access_ts), 10**6) for hit in ip_hits])
        for hit, is_allowed in zip(ip_hits, decisions, strict=True):
            yield hit.hit_id, ip, hit.access_ts, is_allowed


def throttle_sliding_log(data_dir):
    return _apply_rate_limiter(data_dir, sliding_log)


def throttle_sliding_counter(data_dir):
    return _apply_rate_limiter(data_dir, sliding_counter)


def throttle_token_bucket(data_dir):
    return _apply_rate_limiter(data_dir, token_bucket)


def throttle_leaky_bucket(data_dir):
    return _apply_rate_limiter(data_dir, leaky_bucket)


def throttle_impact(data_dir):
    for ip, hits in group_by_key(
        throttle_token_bucket(data_dir), lambda hit: hit[1]
    ).items():
        denied_times = [ts for _, _, ts, is_allowed in hits if not is_allowed]
        yield ip, len(hits), len(denied_times), min(denied_times, default=None)
