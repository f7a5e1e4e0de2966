"""Reader for the orders table's CDC stream: one message per inserted, updated or deleted row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlens.functions.json_values import (
    number_member,
    string_member,
    with_json_object,
)
from fleetlens.functions.times import parse_log_time
from fleetlens.operators.rows import ParseResult

_TEXT_FIELDS = ("status", "email", "note", "tag_list", "attrs_json")
_TIME_FIELDS = ("created_at", "updated_at")


def read_order_changes(messages_df: DataFrame) -> ParseResult:
    """Parse each message's payload into order columns; supports batch and streaming input.

    A null payload is a tombstone and sets ``is_delete``. Any other payload must be a JSON object
    with a numeric ``total``, or the message is rejected. ``total`` is not rounded.
    """
    parsed_df = with_json_object(messages_df, "payload", "_order").withColumns(
        {
            "is_delete": col("payload").isNull(),
            "total": number_member("_order", "$.total"),
            **{name: string_member("_order", f"$.{name}") for name in _TEXT_FIELDS},
            **{
                name: parse_log_time(string_member("_order", f"$.{name}"))
                for name in _TIME_FIELDS
            },
        }
    )
    is_valid = col("is_delete") | col("total").isNotNull()
    return ParseResult(
        accepted=parsed_df.where(is_valid).drop("_order"),
        rejected=parsed_df.where(~is_valid).select(*messages_df.columns),
    )
