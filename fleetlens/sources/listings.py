"""Reader for command-line client query output in boxed, tab-separated or vertical format."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring_index,
    transform,
    when,
)

from fleetlens.functions.columns import strip
from fleetlens.operators.rows import with_computed_once
from fleetlens.sources.text_files import FILE_COLUMNS, TextFiles

_VERTICAL_ROW_PATTERN = r"\A\*{3}"
_BOXED_ROW_PATTERN = r"(?d)\A\s*\|(.*)\|\s*\z"


def read_listings(files: TextFiles, columns: Sequence[str]) -> DataFrame:
    """Parse query output with the given ``columns`` into rows of trimmed strings.

    The format is detected per row, so one file may mix formats. Headers, borders and rows with
    the wrong number of cells are skipped.
    """
    records_df = files.records(
        lambda line, _: line.rlike(rf"{_VERTICAL_ROW_PATTERN}|\A\s*\||\t")
    )
    first_line = substring_index("record", "\n", 1)
    vertical_cells = [
        get(regexp_extract_all("record", lit(f"(?md)^ *{re.escape(name)}:(.*)"), 1), 0)
        for name in columns
    ]
    boxed_cells = split(
        regexp_extract(first_line, _BOXED_ROW_PATTERN, 1), r"\|", len(columns)
    )
    cells = (
        when(
            first_line.rlike(_VERTICAL_ROW_PATTERN),
            array_compact(array(*vertical_cells)),
        )
        .when(first_line.rlike(_BOXED_ROW_PATTERN), boxed_cells)
        .otherwise(split(first_line, "\t", len(columns)))
    )
    return (
        with_computed_once(records_df, cells=transform(cells, strip))
        .where((size("cells") == len(columns)) & (col("cells") != lit(list(columns))))
        .select(
            *FILE_COLUMNS,
            "line_no",
            *[get("cells", index).alias(name) for index, name in enumerate(columns)],
        )
    )
