"""A small handwritten edge-case dataset: nulls, duplicates, ties, boundaries and malformed text.

All data, including the addresses, passwords and corrupted records, is synthetic.
"""

from __future__ import annotations

from pathlib import Path

from fleetlens.sources.tables import SCHEMAS
from tests.awkward import files, tables
from tests.support import write_tables


def write_input_tables(directory: Path) -> str:
    """Write every input table to ``directory`` and return its path."""
    factories = vars(tables) | vars(files)
    return write_tables(directory, **{name: factories[name]() for name in SCHEMAS})
