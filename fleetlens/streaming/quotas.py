"""Rate limiters, each mapping a key's state and a hit's timestamp to an allow/deny decision.

Except with a fixed window, each decision depends on the previous ones. Window functions cannot
express this, so the limiters run in Python tasks. All timestamps and durations are integer
microseconds. This module imports nothing from the package and is shipped to the executors with
the tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

State = list[int]


class QuotaBounds(NamedTuple):
    """Bounds on which hits can affect a quota's state.

    Within each epoch-aligned interval of length ``grain``, only the first and last ``burst`` hits
    can affect it. ``memory`` is the idle time after which a key behaves like a new one, or None
    if its state never expires. The first ``free`` hits of a new key are always admitted.
    """

    grain: int
    burst: int
    memory: int | None
    free: int


class Quota(Protocol):
    """A per-key rate limiter. The initial state of a key is an empty list."""

    def reach(self) -> QuotaBounds:
        """Return the bounds on which hits can affect the state."""

    def offer(self, state: State, time: int) -> tuple[State, int | None]:
        """Return the new state and None if the hit is admitted, or the earliest retry time."""


@dataclass(frozen=True)
class FixedWindow:
    """Admit the first ``limit`` hits in each epoch-aligned ``window``."""

    limit: int
    window: int


@dataclass(frozen=True)
class SlidingLog:
    """Admit a hit if fewer than ``limit`` hits were admitted in the trailing ``window``."""

    limit: int
    window: int

    def reach(self) -> QuotaBounds:
        return QuotaBounds(1, self.limit, self.window, self.limit)

    def offer(self, state: State, time: int) -> tuple[State, int | None]:
        if len(state) == self.limit and time < state[0] + self.window:
            return state, state[0] + self.window
        return [*state, time][-self.limit :], None


@dataclass(frozen=True)
class SlidingCounter:
    """Admit while this window's count plus the time-weighted previous count is below ``limit``."""

    limit: int
    window: int

    def reach(self) -> QuotaBounds:
        return QuotaBounds(self.window, self.limit, None, self.limit)

    def offer(self, state: State, time: int) -> tuple[State, int | None]:
        window_end = time - time % self.window + self.window
        stored_window_end, prev_count, count = state or (window_end, 0, 0)
        if stored_window_end != window_end:
            prev_count, count = count, 0
        headroom = (self.limit - count) * self.window
        if prev_count * (window_end - time) < headroom:
            return [window_end, prev_count, count + 1], None
        return [window_end, prev_count, count], window_end - (
            (headroom - 1) // prev_count if headroom else 0
        )


@dataclass(frozen=True)
class TokenBucket:
    """Hold up to ``capacity`` tokens, add one per ``refill`` interval and charge ``cost`` per hit.

    The state is the time at which the bucket will be full again.
    """

    capacity: int
    refill: int
    cost: int = 1

    def reach(self) -> QuotaBounds:
        # After a denial, a bucket sized for two or more hits cannot overflow within the time it
        # takes to refill one hit's tokens.
        max_hits = self.capacity // self.cost
        grain = self.cost * self.refill if max_hits >= 2 else 1
        return QuotaBounds(grain, max_hits + 1, self.capacity * self.refill, max_hits)

    def offer(self, state: State, time: int) -> tuple[State, int | None]:
        full_at = max([time, *state]) + self.cost * self.refill
        allowed_at = full_at - self.capacity * self.refill
        return ([full_at], None) if allowed_at <= time else (state, allowed_at)


@dataclass(frozen=True)
class LeakyBucket:
    """Hold up to ``capacity`` hits and drain one per full ``leak`` interval since the last leak."""

    capacity: int
    leak: int

    def reach(self) -> QuotaBounds:
        return QuotaBounds(1, self.capacity, self.capacity * self.leak, self.capacity)

    def offer(self, state: State, time: int) -> tuple[State, int | None]:
        level, last_leak_at = state or (0, time)
        if drained := (time - last_leak_at) // self.leak:
            level = max(0, level - drained)
            last_leak_at = time
        if level < self.capacity:
            return [level + 1, last_leak_at], None
        return [level, last_leak_at], last_leak_at + self.leak


def apply_quota(
    quota: Quota, state: State, timestamps: Sequence[int]
) -> tuple[State, list[int]]:
    """Apply a quota to ascending ``timestamps``; return the final state and admitted indices.

    Runs of denied hits are skipped by binary search, so large bursts are cheap to process.
    """
    admitted_indices = []
    index = 0
    while index < len(timestamps):
        state, denied_until = quota.offer(state, timestamps[index])
        if denied_until is None:
            admitted_indices.append(index)
            index += 1
        else:
            index = bisect_left(timestamps, denied_until, index + 1)
    return state, admitted_indices


def walk_slices(
    quota: Quota, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the state before and after each ``piece`` of ``times``, in order per ``stretch``."""
    prev_key, state = None, []
    for batch in batches:
        timestamps = memoryview(batch["times"].values.to_numpy())
        offset_ranges = pairwise(batch["times"].offsets.to_pylist())
        keys = batch["stretch"].to_pylist()
        states_before, states_after = [], []
        for key, initial_state, (start, end) in zip(
            keys, batch["seed"].to_pylist(), offset_ranges, strict=True
        ):
            if key != prev_key:
                prev_key, state = key, initial_state or []
            states_before.append(state)
            state, _ = apply_quota(quota, state, timestamps[start:end])
            states_after.append(state)
        state_arrays = [
            pa.array(states, pa.list_(pa.int64()))
            for states in (states_before, states_after)
        ]
        column_names = ["_slice", "piece", "_before", "quota_state"]
        yield pa.record_batch(
            [batch["_slice"], batch["piece"], *state_arrays], column_names
        )


def decide_hits(
    quota: Quota, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append an ``allowed`` column to sorted hits.

    The first hit of each slice must carry the slice's initial state in ``_before``.
    """
    state: State = []
    for batch in batches:
        timestamps = memoryview(batch["_at"].to_numpy())
        allowed = np.zeros(len(batch), dtype=bool)
        slice_starts = np.flatnonzero(batch["_before"].is_valid()).tolist()
        initial_states = [state, *batch["_before"].drop_null().to_pylist()]
        for initial_state, (start, end) in zip(
            initial_states, pairwise([0, *slice_starts, len(batch)]), strict=True
        ):
            state, admitted_indices = apply_quota(
                quota, initial_state, timestamps[start:end]
            )
            allowed[start:end][admitted_indices] = True
        yield batch.append_column("allowed", pa.array(allowed))
