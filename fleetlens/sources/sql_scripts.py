"""Readers for SQL scripts and logs with one query per line."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, posexplode, split

from fleetlens.functions.columns import strip
from fleetlens.operators.ordered import (
    Ordering,
    running_row_number,
    with_running_measures,
)
from fleetlens.sources.text_files import TextFiles


def read_statements(files: TextFiles, delimiter: str = ";") -> DataFrame:
    """Split files on ``delimiter`` and number the non-blank statements in each file from 1."""
    terminator_pattern = rf"{re.escape(delimiter)}\s*+\z"
    records_df = files.records(
        lambda _, prev_line: concat(prev_line, lit("\n")).rlike(terminator_pattern)
    )
    fragments = split(concat("record", lit("\n")), re.escape(delimiter))
    statements_df = (
        records_df.select("*", posexplode(fragments).alias("piece_no", "piece"))
        .withColumn("statement", strip("piece"))
        .where(col("statement") != "")
    )
    ordering = Ordering.by_line().then_by("piece_no")
    numbered_df = with_running_measures(
        statements_df, ordering, statement_no=running_row_number()
    )
    return numbered_df.select("file_id", "statement_no", "server", "statement")
