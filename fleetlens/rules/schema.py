"""Checks for schema definitions that could break a major version upgrade."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

# Words that became reserved in MySQL 8 and can no longer be used as unquoted identifiers.
RESERVED_WORDS = """
    rank groups rows lag lead dense_rank cume_dist first_value last_value nth_value ntile over
    window system array failed_login_attempts master_compression_algorithms lateral of recursive
""".split()


def build_table_upgrade_checks() -> dict[str, Column]:
    """Return upgrade risk predicates for a table's catalog row, keyed by risk name."""
    return {"three_byte_utf8": col("tbl_collation").rlike(r"(?i)\Autf8(mb3)?_")}


def column_upgrade_risks(definition: Column) -> dict[str, Column]:
    """Return upgrade risk predicates for one element of ``column_defs``, keyed by risk name."""
    return {
        "zerofill": definition["col_type"].rlike(r"(?i)\bzerofill\b"),
        "zero_date": definition["col_default"] == "0000-00-00",
        "on_update": definition["extra"].rlike("(?i)on update"),
        "enum": definition["col_type"].rlike(r"(?i)\Aenum"),
        "reserved_word": lower(definition["col"]).isin(RESERVED_WORDS),
    }
