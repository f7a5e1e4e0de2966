"""Reader for error logs of replicated cluster nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.functions.times import parse_log_time
from fleetlens.sources.text_files import TextFiles


def read_cluster_log(files: TextFiles) -> DataFrame:
    """Return log lines with their timestamp ``ts``, forward-filled for lines that have none."""
    lines_df = files.lines_with_latest("ts", parse_log_time)
    return lines_df.select("file_id", "line_no", "cluster_name", "server", "ts", "line")
