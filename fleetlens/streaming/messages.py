"""Filtering, aggregation, compaction and routing for a message log."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode_outer,
    lit,
    when,
)

from fleetlens.functions.columns import fill_null
from fleetlens.functions.money import money
from fleetlens.operators.rows import keep_last_per_key, keep_first_per_key
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.order_changes import read_order_changes
from fleetlens.streaming.keyed_table import RangePartitioner, KeyedTable
from fleetlens.streaming.runner import run_batches

DEAD_LETTER_QUEUE = "dead_letter"

_WILDCARD_PATTERNS = {"*": r"\.[^.]*+", "#": r"(?:\.[^.]*+)*"}


def filter_new_orders(messages_df: DataFrame) -> DataFrame:
    """Return the ``orders.created`` messages that have a parseable ``total``."""
    created_df = messages_df.where(col("routing_key") == "orders.created")
    return read_order_changes(created_df).accepted.where(~col("is_delete"))


def matches_topic(key: Column | str, pattern: str) -> Column:
    """Check whether a dot-separated routing key matches a topic pattern.

    ``*`` matches exactly one word and ``#`` matches zero or more. A null key has zero words.
    """
    word_patterns = [
        _WILDCARD_PATTERNS.get(word, re.escape(f".{word}"))
        for word in pattern.split(".")
    ]
    return fill_null(concat(lit("."), key), "").rlike(rf"\A{''.join(word_patterns)}\z")


def route_messages(
    messages_df: DataFrame, bindings: Sequence[tuple[str, str]], max_failures: int
) -> DataFrame:
    """Fan out each message to the queues bound to its routing key, one row per ``queue_name``.

    ``bindings`` are (queue, topic pattern) pairs. A message that has reached ``max_failures`` or
    matches no binding is routed only to the dead-letter queue.
    """
    queue_matches = [
        when(matches_topic("routing_key", pattern), queue)
        for queue, pattern in bindings
    ]
    bound_queues = array_distinct(array_compact(array(*queue_matches)))
    target_queues = when(fill_null("failures", 0) < max_failures, bound_queues)
    routed_df = messages_df.withColumn("queue_name", explode_outer(target_queues))
    return routed_df.withColumn(
        "queue_name", fill_null("queue_name", DEAD_LETTER_QUEUE)
    )


def run_compaction(
    log_df: DataFrame, key: str, position_col: str, value_col: str, output: JobOutput
) -> DataFrame:
    """Keep each key's latest row by ``position_col`` and return those with a non-null value.

    Tombstones are retained so that an older, late-arriving change cannot restore a deleted key.
    """
    compacted_table = KeyedTable(
        output.table("compacted"),
        log_df.schema,
        [key],
        RangePartitioner(key),
        position_col,
        f"{value_col} IS NOT NULL",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        compacted_table.merge(
            keep_last_per_key(batch_df, [key], [position_col]), batch_id
        )

    run_batches(log_df.where(col(key).isNotNull()), upsert_batch, output)
    return compacted_table.read()


def _build_order_deltas(orders_df: DataFrame, sign: int = 1) -> DataFrame:
    value_delta = (sign * col("total")).alias("lifetime_value")
    return orders_df.select("customer_id", lit(sign).alias("order_count"), value_delta)


def _sum_by_customer(*dfs: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("order_count", "lifetime_value")]
    return reduce(DataFrame.unionByName, dfs).groupBy("customer_id").agg(*sums)


def run_customer_totals(messages_df: DataFrame, output: JobOutput) -> DataFrame:
    """Incrementally maintain and return each customer's order count and lifetime value.

    Orders are deduplicated by earliest log position. Each batch retracts its orders' previous
    contributions and adds their current ones. This corrects the totals when an original message
    arrives after its retry, without re-aggregating a large customer's other orders.
    """
    keys = ["customer_id", "order_id"]
    total = money("total").alias("total")
    new_orders_df = (
        filter_new_orders(messages_df)
        .dropna(subset=keys)
        .select(*keys, "log_pos", total)
    )
    orders_table = KeyedTable(
        output.table("orders"), new_orders_df.schema, keys, RangePartitioner("order_id")
    )
    totals_schema = _sum_by_customer(_build_order_deltas(new_orders_df)).schema
    totals_table = KeyedTable(
        output.table("totals"), totals_schema, keys[:1], RangePartitioner("customer_id")
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        existing_orders_df = checkpoint(orders_table.look_up(batch_df.select(*keys)))
        earliest_orders_df = keep_first_per_key(
            batch_df.unionByName(existing_orders_df), keys, ["log_pos"]
        )
        existing_totals_df = totals_table.look_up(batch_df.select("customer_id"))
        totals_table.merge(
            _sum_by_customer(
                existing_totals_df,
                _build_order_deltas(existing_orders_df, -1),
                _build_order_deltas(earliest_orders_df),
            ),
            batch_id,
        )
        # Merge orders last so that a replay of this batch still sees their pre-batch state.
        orders_table.merge(earliest_orders_df, batch_id)

    run_batches(new_orders_df, update_totals, output)
    return totals_table.read()
