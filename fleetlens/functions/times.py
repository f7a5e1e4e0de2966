"""Timestamp parsing and arithmetic.

All timestamps are ``TIMESTAMP_NTZ`` values in UTC. Nothing here depends on the session time zone,
so results are the same on any cluster and across daylight-saving transitions.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    timestamp_add,
    when,
)

from fleetlens.functions.columns import (
    all_of,
    as_column,
    bind,
    cast_if_matches,
    floor_div,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Server log timestamp formats: 2025-03-04T09:11:12.000123Z (also with an offset or without
# fractional seconds), 2025-03-04 09:11:12, 2025/03/04 09:11:12 and 250304  9:11:12.
LOG_TIMESTAMP_PATTERN = (
    r"(?:\d{4}[-/]\d\d[-/]\d\d(?:T| {1,2})|\d{6} {1,2})"
    r"\d{1,2}:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
)

_EPOCH = datetime(1970, 1, 1)
_AGE_UNITS = {"": "seconds", "s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

TimeBound = datetime | str | int


def micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def time_literal(dt: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal; ``lit`` alone would apply the local time zone."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(time_literal(_EPOCH), timestamp)


def from_epoch_micros(microseconds: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", microseconds, time_literal(_EPOCH))


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned, half-open time bucket containing ``timestamp``."""
    return floor_div(epoch_micros(timestamp), micros(interval))


def time_bucket_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the start of the epoch-aligned, half-open time bucket containing ``timestamp``."""
    return from_epoch_micros(time_bucket_index(timestamp, interval) * micros(interval))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def _parse_timestamp_to_utc(stamp: Column) -> Column:
    with_century = regexp_replace(stamp, r"\A(\d\d)(\d\d)(\d\d) ", "20$1-$2-$3 ")
    local_time = regexp_replace(
        with_century, r"\A(\d+).(\d+).(\d+)[T ]+([\d:.]+).*", "$1-$2-$3 $4"
    )
    has_offset = substring(stamp, -6, 1).isin("+", "-")
    hhmm = replace(substring(stamp, -6, 6), lit(":")).cast("int")
    offset_minutes = when(
        has_offset, (hhmm / 100).cast("int") * 60 + hhmm % 100
    ).otherwise(0)
    return when(
        stamp != "",
        timestamp_add("MINUTE", -offset_minutes, local_time.try_cast("timestamp_ntz")),
    )


def parse_log_time(text: Column | str) -> Column:
    """Parse a leading :data:`LOG_TIMESTAMP_PATTERN` match to UTC; null if missing or invalid."""
    return bind(
        regexp_extract(text, rf"\A{LOG_TIMESTAMP_PATTERN}", 0), _parse_timestamp_to_utc
    )


def parse_epoch(text: Column | str) -> Column:
    """Parse Unix epoch seconds, optionally fractional, as a timestamp; null for any other input."""
    seconds = cast_if_matches(text, r"\d{1,11}(?:\.\d+)?", "decimal(18,6)")
    return from_epoch_micros((seconds * MICROS_PER_SECOND).cast("bigint"))


def resolve_time_bound(bound: TimeBound, now: datetime | None = None) -> datetime:
    """Resolve a user-supplied time bound to a naive UTC datetime.

    Accepts a duration before ``now`` (``90s``, ``15m``, ``6h``, ``14d``), epoch seconds, a
    ``YYMMDD [H:MM:SS]`` timestamp or an ISO date with an optional time.
    """
    text = " ".join(str(bound).split())
    if re.fullmatch(r"\d{9,}", text):
        return _EPOCH + timedelta(seconds=int(text))
    if date_match := re.fullmatch(r"(\d{6})( \d+:\d+:\d+)?", text):
        return datetime.strptime(
            f"20{date_match[1]}{date_match[2] or ' 0:0:0'}", "%Y%m%d %H:%M:%S"
        )
    if age_match := re.fullmatch(r"(\d+)([smhd]?)", text):
        dt = (now or datetime.now(UTC)) - timedelta(
            **{_AGE_UNITS[age_match[2]]: int(age_match[1])}
        )
    else:
        dt = datetime.fromisoformat(text)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def in_time_range(
    timestamp: Column | str,
    since: TimeBound | None = None,
    until: TimeBound | None = None,
    now: datetime | None = None,
) -> Column:
    """Check ``since <= timestamp < until``, using literal bounds to allow predicate pushdown."""
    conditions = []
    if since is not None:
        conditions.append(
            as_column(timestamp) >= time_literal(resolve_time_bound(since, now))
        )
    if until is not None:
        conditions.append(
            as_column(timestamp) < time_literal(resolve_time_bound(until, now))
        )
    return all_of(conditions)
