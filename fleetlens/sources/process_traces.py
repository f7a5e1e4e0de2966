"""Readers for stack dumps and system call traces of a server process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    lit,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from fleetlens.functions.columns import regexp_extract_or_null, true_condition_names
from fleetlens.operators.ordered import Ordering, forward_fill, with_running_measures
from fleetlens.operators.rows import extract_regex_groups, with_computed_once
from fleetlens.session import checkpoint
from fleetlens.sources.text_files import TextFiles

# A syscall is assigned to the first family that is a substring of its name.
SYSCALL_FAMILIES = (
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

_STACK_FRAME_PATTERN = r"(?md)^#\d*+[ \t]*+(?:0x\p{XDigit}+ +in +)?(\S.*)"
_OPEN_FILE_PATTERN = r"\S+\s+\d+\s+\S+\s+(\S+)\s+(REG|DIR)(?:\s+\S+){3}\s+(\S.*)"
_SYSCALL_PATTERN = r"(?:\[pid +(\d+)\] +)?(?:(\w+)\(|<\.\.\. (\w+) resumed>)(.*)"
_SYSCALL_RESULT_PATTERN = r"(?d)\A.*\) += (-?\d+)\b.*?(?:<(\d+\.?\d*)>)?\s*\z"


def _extract_function_name(frame: Column) -> Column:
    """Extract the function name, removing template arguments (innermost first) and symbol version."""
    iterations = sequence(lit(0), regexp_count(frame, lit("<")))
    stripped_frame = aggregate(
        iterations, frame, lambda acc, _: regexp_replace(acc, "<[^<>]*>", "")
    )
    return substring_index(regexp_extract(stripped_frame, r"\S+", 0), "@@", 1)


def read_stacks(files: TextFiles) -> DataFrame:
    """Return one row per dumped thread with its function names in ``frames``, innermost first."""
    threads_df = files.records(lambda line, _: line.startswith("Thread")).where(
        col("record_no") > 0
    )
    frames = transform(
        regexp_extract_all("record", lit(_STACK_FRAME_PATTERN), 1),
        _extract_function_name,
    )
    return (
        with_computed_once(threads_df, frames=frames)
        .where(size("frames") > 0)
        .select("file_id", "line_no", "server", "frames")
    )


def _parse_completed_syscalls(lines_df: DataFrame) -> DataFrame:
    """Parse completed syscalls of known families, forward-filling the arguments of resumed calls."""
    arguments = struct(
        regexp_extract_or_null("rest", r"\A(\d+)").try_cast("bigint").alias("fd"),
        regexp_extract_or_null("rest", '"([^"]*)"').alias("path"),
    )
    calls_df = extract_regex_groups(
        lines_df, "line", _SYSCALL_PATTERN, ["pid", "started", "resumed", "rest"]
    ).withColumns(
        {
            "call": concat("started", "resumed"),
            "own": when(col("started") != "", arguments),
            "is_unfinished": col("rest").contains("<unfinished ...>"),
            "result": regexp_extract_or_null(
                "rest", _SYSCALL_RESULT_PATTERN, 1
            ).try_cast("bigint"),
            "seconds": regexp_extract_or_null("rest", _SYSCALL_RESULT_PATTERN, 2).cast(
                "double"
            ),
        }
    )
    calls_df = with_running_measures(
        calls_df,
        Ordering.by_line("pid", "call"),
        pending=forward_fill(when(col("is_unfinished"), col("own"))),
    )
    matching_families = true_condition_names(
        {name: col("call").contains(name) for name in SYSCALL_FAMILIES}
    )
    resolved_args = coalesce("own", "pending")
    is_open = col("family") == "open"
    return (
        calls_df.withColumn("family", get(matching_families, 0))
        .dropna(subset=["family", "result"])
        .select(
            "file_id",
            "line_no",
            "server",
            "pid",
            "family",
            "result",
            "seconds",
            when(is_open, col("result")).otherwise(resolved_args["fd"]).alias("fd"),
            when(is_open & (col("result") >= 0), resolved_args["path"]).alias("path"),
        )
    )


def read_file_syscalls(files: TextFiles) -> DataFrame:
    """Return completed syscalls with the ``file_name`` their descriptor referred to at call time.

    File descriptors are resolved from the open-file list at the top of a trace and later open calls.
    """
    lines_df = files.lines()
    open_files_df = extract_regex_groups(
        lines_df, "line", _OPEN_FILE_PATTERN, ["slot", "type", "path"]
    )
    cwd_df = (
        open_files_df.where(col("slot") == "cwd")
        .groupBy("file_id")
        .agg(min_by("path", "line_no").alias("cwd"))
    )
    initial_fds_df = open_files_df.where(col("type") == "REG").select(
        "file_id",
        "line_no",
        regexp_extract_or_null("slot", r"\A(\d+)").try_cast("bigint").alias("fd"),
        "path",
    )
    absolute_path = when(
        col("path").startswith("./"), concat("cwd", substr("path", lit(2)))
    )
    fd_events_df = checkpoint(
        _parse_completed_syscalls(lines_df)
        .join(cwd_df, "file_id", "left")
        .withColumn("path", coalesce(absolute_path, "path"))
        .drop("cwd")
        .unionByName(initial_fds_df, allowMissingColumns=True)
        .where(col("fd").isNotNull())
    )
    resolved_df = with_running_measures(
        fd_events_df, Ordering.by_line("fd"), file_name=forward_fill("path")
    )
    return resolved_df.dropna(subset=["family", "file_name"]).drop("path")
