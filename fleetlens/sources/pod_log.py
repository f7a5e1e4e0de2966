"""Reader for logs of cluster nodes on Kubernetes, where a collector wraps most lines in JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    posexplode,
    regexp_extract,
    substring_index,
    when,
)

from fleetlens.functions.json_values import string_member, with_json_object
from fleetlens.functions.times import parse_log_time
from fleetlens.operators.ordered import Ordering, forward_fill, with_running_measures
from fleetlens.operators.rows import ParseResult
from fleetlens.session import checkpoint
from fleetlens.sources.text_files import TextFiles, split_into_lines

_NODE_ADDRESS_PATTERN = r"wsrep_node_incoming_address=([^.]*)\.([^.]*)\.([^.]*)\."


def _extract_from_message(pattern: str, group: int = 1) -> Column:
    anchored_pattern = rf"(?s)\A{pattern}"
    return when(
        col("message").rlike(anchored_pattern),
        regexp_extract("message", anchored_pattern, group),
    )


def read_pod_log(files: TextFiles) -> ParseResult:
    """Explode each line into its messages, forward-filling the timestamp and pod metadata.

    A line starting with ``{`` is rejected unless it is a complete JSON object with a string ``log``.
    """
    line = col("line")
    is_wrapped = line.startswith("{")
    log_text = string_member("wrapper", "$.log")
    unwrapped_df = checkpoint(
        with_json_object(files.lines(), when(is_wrapped, line), "wrapper").select(
            "file_id",
            "line_no",
            "cluster_name",
            "server",
            substring_index(string_member("wrapper", "$.file"), "/", -1).alias(
                "inner_log"
            ),
            when(is_wrapped, split_into_lines(log_text))
            .otherwise(array(line))
            .alias("messages"),
            when(is_wrapped & log_text.isNull(), line).alias("line"),
        )
    )
    metadata_columns = {
        "ts": parse_log_time("message"),
        "node_name": _extract_from_message(r"\+ NODE_NAME=([^.]*)"),
        "node_ip": _extract_from_message(r"\+ NODE_IP=(.*)"),
        "pod_name": _extract_from_message(_NODE_ADDRESS_PATTERN, 1),
        "deployment": _extract_from_message(_NODE_ADDRESS_PATTERN, 2),
        "pod_namespace": _extract_from_message(_NODE_ADDRESS_PATTERN, 3),
    }
    messages_df = (
        unwrapped_df.select("*", posexplode("messages").alias("part_no", "message"))
        .drop("messages", "line")
        .withColumns({"part_no": col("part_no") + 1, **metadata_columns})
    )
    ordering = Ordering.by_line().then_by("part_no")
    filled_df = with_running_measures(
        messages_df, ordering, **{name: forward_fill(name) for name in metadata_columns}
    )
    source_columns = ("file_id", "line_no", "part_no", "cluster_name", "server")
    return ParseResult(
        accepted=filled_df.select(
            *source_columns, "ts", "inner_log", "message", *list(metadata_columns)[1:]
        ),
        rejected=unwrapped_df.where(line.isNotNull()).select(
            "file_id", "line_no", "server", "line"
        ),
    )
