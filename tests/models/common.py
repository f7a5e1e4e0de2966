"""Helpers shared by the reference models."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

from tests.support import distinct_rows

EPOCH = datetime(1970, 1, 1)
WHITESPACE = " \t\n\r\f\v"
TIME = re.compile(
    r"(?:(\d{4})[-/](\d\d)[-/](\d\d)(?:T| +)|(\d\d)(\d\d)(\d\d) +)"
    r"(\d+):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?"
)


def parse_leading_timestamp(text):
    match = TIME.match(text)
    if not match:
        return None
    date_parts = (
        match.group(1, 2, 3) if match[1] else (f"20{match[4]}", match[5], match[6])
    )
    fraction = (match[10] or "").ljust(6, "0")[:6]
    try:
        local_ts = datetime(*map(int, (*date_parts, *match.group(7, 8, 9), fraction)))
    except ValueError:
        return None
    offset = timedelta(hours=int(match[12] or 0), minutes=int(match[13] or 0))
    return local_ts + offset if match[11] == "-" else local_ts - offset


def micros(ts):
    return (ts - EPOCH) // timedelta(microseconds=1)


def floor_time(ts, seconds):
    return ts - (ts - EPOCH) % timedelta(seconds=seconds)


def finite(value):
    return value is not None and math.isfinite(value)


def aggregate_non_null(agg_func, values):
    """Aggregate with SQL semantics: ignore nulls and return None if no values remain."""
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


def safe_divide(numerator, denominator, default=None):
    return numerator / denominator if denominator else default


def is_digits(text):
    return bool(text) and text.isascii() and text.isdigit()


def squeeze(text):
    return re.sub(f"[{WHITESPACE}]+", " ", text).strip(" ")


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def load_files(data_dir, kind, table="collected_files"):
    """Return (file, lines) pairs for files of ``kind`` with a non-null body, sorted by file ID."""
    files = sorted(distinct_rows(data_dir, table), key=lambda file: file.file_id)
    return [
        (file, file.body.removesuffix("\n").split("\n") if file.body else [])
        for file in files
        if file.kind == kind and file.body is not None
    ]
