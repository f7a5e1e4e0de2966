"""Reader for captures of TCP packet headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from fleetlens.functions.times import (
    LOG_TIMESTAMP_PATTERN,
    micros_between,
    parse_log_time,
)
from fleetlens.operators.ordered import Ordering, with_run_numbers
from fleetlens.operators.rows import extract_regex_groups, with_computed_once
from fleetlens.session import checkpoint
from fleetlens.sources.text_files import TextFiles

_PACKET_PATTERN = rf"({LOG_TIMESTAMP_PATTERN}) IP6? (\S+) > (\S+): tcp \d+\s*"


def read_tcp_requests(files: TextFiles, port: int = 3306) -> DataFrame:
    """Pair each client's consecutive request packets to ``port`` with the replies that follow.

    Unmatched replies and unanswered requests are dropped. ``elapsed_us`` is the server's
    processing time, from the last request packet to the first reply.
    """
    lines_df = extract_regex_groups(
        files.lines(), "line", _PACKET_PATTERN, ["stamp", "source", "destination"]
    )
    is_request = col("destination").endswith(f".{port}")
    packets_df = checkpoint(
        with_computed_once(lines_df, ts=parse_log_time("stamp"))
        .where(col("ts").isNotNull())
        .select(
            "file_id",
            "line_no",
            "server",
            "ts",
            is_request.alias("is_sent"),
            when(is_request, col("source"))
            .otherwise(col("destination"))
            .alias("client"),
        )
    )
    exchanges_df = with_run_numbers(
        packets_df,
        Ordering.by_line("client"),
        ["is_sent"],
        continues=lambda previous, current: previous["is_sent"] | ~current["is_sent"],
    )
    request_line_no = when(col("is_sent"), col("line_no"))
    reply_line_no = when(~col("is_sent"), col("line_no"))
    timestamp_aggs = {
        "first_sent": min_by("ts", request_line_no),
        "last_sent": max_by("ts", request_line_no),
        "first_reply": min_by("ts", reply_line_no),
        "last_reply": max_by("ts", reply_line_no),
    }
    return (
        exchanges_df.groupBy("file_id", "server", "client", "run_no")
        .agg(
            F.min("line_no").alias("line_no"),
            *[agg.alias(name) for name, agg in timestamp_aggs.items()],
        )
        .select("file_id", "line_no", "server", "client", *timestamp_aggs)
        .withColumn("elapsed_us", micros_between("last_sent", "first_reply"))
        .where(col("elapsed_us").isNotNull())
    )
