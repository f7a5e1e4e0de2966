"""Reader for snapshots of the kernel's per-device I/O counters, each preceded by a ``TS`` line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, regexp_extract_all

from fleetlens.functions.times import parse_epoch
from fleetlens.operators.rows import extract_regex_groups
from fleetlens.sources.text_files import TextFiles, explode_record_lines

# Fields of a device line that follow the major number, minor number and device name.
COUNTERS = (
    "reads",
    "reads_merged",
    "sectors_read",
    "ms_reading",
    "writes",
    "writes_merged",
    "sectors_written",
    "ms_writing",
    "in_progress",
    "ms_busy",
    "ms_weighted",
)

_TIMESTAMP_LINE_PATTERN = r"\ATS +(\d+(?:\.\d+)?)"
# Newer kernels append four discard counters, optionally followed by two flush counters.
_DEVICE_LINE_PATTERN = (
    r"\s*\d+\s+\d+\s+(\S+)"
    + r"\s+(\d+)" * len(COUNTERS)
    + r"((?:\s+\d+){4}|(?:\s+\d+){6})?\s*"
)


def read_disk_samples(files: TextFiles) -> DataFrame:
    """Return one row of :data:`COUNTERS` per complete device line, with extra counters in ``more``."""
    snapshots_df = (
        files.records(lambda line, _: line.rlike(_TIMESTAMP_LINE_PATTERN))
        .where(col("record_no") > 0)
        .withColumn(
            "ts", parse_epoch(regexp_extract("record", _TIMESTAMP_LINE_PATTERN, 1))
        )
    )
    fields = ["device", *COUNTERS, "more"]
    return extract_regex_groups(
        explode_record_lines(snapshots_df), "line", _DEVICE_LINE_PATTERN, fields
    ).select(
        "file_id",
        "line_no",
        "server",
        "device",
        "ts",
        *[col(name).try_cast("bigint").alias(name) for name in COUNTERS],
        regexp_extract_all("more", lit(r"\d+"), 0)
        .try_cast("array<bigint>")
        .alias("more"),
    )
