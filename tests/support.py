"""Test helpers for reading, writing and comparing small tables without Spark."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.tables import SCHEMAS, get_table_path


def write_table(path: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file using the schema of table ``name``; missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write input tables to a data directory and return its path."""
    for name, rows in tables.items():
        write_table(get_table_path(str(data_dir), name), name, rows)
    return str(data_dir)


@cache
def distinct_rows(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Read an input table and drop duplicate rows."""
    rows = pq.read_table(get_table_path(data_dir, name)).to_pylist()
    return [SimpleNamespace(**row) for row in {repr(row): row for row in rows}.values()]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def group_by_key(items: Iterable, key: Callable) -> dict:
    """Group items into lists by key, preserving input order."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_latest_version_dir(table_dir: Path) -> Path:
    """Return the directory of the latest published version of an output table."""
    return max(table_dir.glob("v*/_PUBLISHED")).parent


def read_job_summary(out_dir: Path) -> dict:
    """Read the latest summary metrics published by a job."""
    return json.loads(
        (get_latest_version_dir(out_dir / "summary") / "summary.json").read_text()
    )


def read_part_files(directory: Path) -> str:
    """Concatenate all part files under a directory, sorted by path."""
    return "".join(
        part.read_bytes().decode() for part in sorted(directory.rglob("part-*"))
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert (
            is_match
        ), f"of {len(actual_rows)} and {len(expected_rows)} rows, got\n{row}\ninstead of\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[:3]}"
