"""Reference DuckDB queries that the tests use to verify the results of some jobs."""

from __future__ import annotations

from importlib import resources


def sql_equivalents() -> dict[str, str]:
    """Map job names to equivalent SQL queries over views named after the input tables."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
