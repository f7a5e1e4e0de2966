"""Maintenance jobs that write a new version of a table without modifying the input."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    substring_index,
    when,
)

from fleetlens.functions.columns import Predicate, as_predicate, is_true
from fleetlens.functions.money import money
from fleetlens.functions.times import TimeBound, in_time_range
from fleetlens.operators import cleaning, sync
from fleetlens.operators.constraints import find_duplicate_keys
from fleetlens.operators.rows import repartition_small_scan
from fleetlens.operators.skew import join_skewed
from fleetlens.sinks.exports import dump_line
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import require_empty, require_equal
from fleetlens.sources.order_changes import read_order_changes
from fleetlens.sources.tables import load_table

_ORDER_KEY = ["order_id"]


def _load_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = repartition_small_scan(
        load_table(spark, data_dir, "order_messages"), "log_pos"
    )
    return messages.where(col("order_id").isNotNull())


def archive_old_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: TimeBound = "2018-03-01",
) -> DataFrame:
    """Move orders created ``before`` the retention cutoff to an archive table and a text dump.

    The order with the highest ID is always retained so that the database cannot reuse that ID.
    The retained rows are published last, after validating that the archived and retained rows
    together equal the input. A restarted run skips completed steps.
    """
    output = JobOutput(spark, out_dir)
    archive_table = output.table("archive")
    live_table = output.table("shop_orders")
    version = live_table.next_version()
    orders = load_table(spark, data_dir, "shop_orders")
    max_id = orders.select(F.max("order_id")).scalar()
    is_expired = in_time_range("created_at", until=before) & (col("order_id") < max_id)
    line = dump_line(orders.schema)

    to_archive = orders.where(is_expired)
    if version > 1:
        to_archive = to_archive.join(
            archive_table.read(version - 1), _ORDER_KEY, "left_anti"
        )
    archive_table.extend(to_archive, version=version)
    output.table("dump").publish_files(
        to_archive.select(line).write.text, version=version
    )
    archived = archive_table.read()

    def validate_completeness(retained: DataFrame) -> None:
        combined = retained.unionByName(archived.join(orders, _ORDER_KEY, "left_semi"))
        require_equal(orders, combined, "archived and kept rows miss the input")

    retained = live_table.publish(
        orders.where(~is_true(is_expired)), version=version, check=validate_completeness
    )
    return archived.select(
        *_ORDER_KEY,
        lit("archive").alias("destination"),
        "total",
        line.alias("dump_line"),
    ).unionByName(
        retained.select(*_ORDER_KEY, lit("kept").alias("destination"), "total"),
        allowMissingColumns=True,
    )


def _filter_by_parent_key(
    df: DataFrame, key: str, parent_keys: DataFrame, how: str
) -> DataFrame:
    keyed = df.withColumn(
        "_family", col(key).cast(parent_keys.schema["_family"].dataType)
    )
    return join_skewed(keyed, parent_keys, ["_family"], how).select(*df.columns)


def archive_with_dependents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "orders",
    key: str = "o_orderkey",
    dependents: Mapping[str, str] = MappingProxyType({"lineitem": "l_orderkey"}),
    archive_condition: Predicate = "o_orderdate < TIMESTAMP_NTZ '1998-01-01'",
    retain_conditions: Mapping[str, Predicate] = MappingProxyType(
        {"lineitem": "l_linestatus = 'O'"}
    ),
    amount_columns: Mapping[str, str] = MappingProxyType(
        {"orders": "o_totalprice", "lineitem": "l_extendedprice"}
    ),
) -> DataFrame:
    """Archive the parent rows matching ``archive_condition`` together with their child rows.

    ``dependents`` maps each child table to its foreign key column referencing ``key``. A parent and
    its children are retained if any of them matches its table's entry in ``retain_conditions``, or
    if the parent has the highest key, which the database could otherwise reuse.

    All archives are written before any row is deleted, and parent rows are deleted last, so an
    interrupted run never orphans child rows. A restarted run skips completed steps. Returns the row
    count and the sum of the ``amount_columns`` entry per table, parent key and destination.
    """
    output = JobOutput(spark, out_dir)
    key_columns = {**dependents, table: key}
    tables = {name: load_table(spark, data_dir, name) for name in key_columns}
    version = output.table(f"kept/{table}").next_version()

    def get_parent_keys(name: str, df: DataFrame) -> DataFrame:
        return df.select(col(key_columns[name]).alias("_family")).distinct()

    max_key = tables[table].select(F.max(key)).scalar()
    keys_to_archive = get_parent_keys(
        table,
        tables[table].where(as_predicate(archive_condition) & (col(key) < max_key)),
    )
    for name in retain_conditions.keys() & key_columns.keys():
        retained_keys = get_parent_keys(
            name, tables[name].where(retain_conditions[name])
        )
        keys_to_archive = keys_to_archive.join(retained_keys, "_family", "left_anti")
    keys_to_archive = output.table("moving").publish(keys_to_archive, version=version)

    for name, df in tables.items():
        to_archive = _filter_by_parent_key(
            df, key_columns[name], keys_to_archive, "left_semi"
        )
        if version > 1:
            archived_keys = get_parent_keys(
                table, output.table(f"archive/{table}").read(version - 1)
            )
            to_archive = _filter_by_parent_key(
                to_archive, key_columns[name], archived_keys, "left_anti"
            )
        output.table(f"archive/{name}").extend(to_archive, version=version)

    def drop_archived(name: str) -> DataFrame:
        archived = output.table(f"archive/{name}").read()

        def validate_completeness(retained: DataFrame) -> None:
            combined = retained.unionByName(
                _filter_by_parent_key(
                    archived, key_columns[name], keys_to_archive, "left_semi"
                )
            )
            require_equal(
                tables[name],
                combined,
                f"archived and kept rows miss the input of {name}",
            )

        to_retain = _filter_by_parent_key(
            tables[name], key_columns[name], keys_to_archive, "left_anti"
        )
        retained = output.table(f"kept/{name}").publish(
            to_retain, version=version, check=validate_completeness
        )
        columns = (
            lit(name),
            key_columns[name],
            expr(amount_columns.get(name, "NULL")).cast("double"),
        )
        retained_amounts = retained.select(*columns, lit("kept"))
        return retained_amounts.union(archived.select(*columns, lit("archive")))

    return (
        reduce(DataFrame.union, map(drop_archived, tables))
        .toDF("source_table", "order_key", "amount", "destination")
        .groupBy("source_table", "order_key", "destination")
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount"))
    )


def _to_new_schema(orders: DataFrame, *extra_columns: str) -> DataFrame:
    domain = when(col("email").contains("@"), lower(substring_index("email", "@", -1)))
    return orders.select(
        "order_id",
        "customer_id",
        (money("total") * 100).try_cast("bigint").alias("total_cents"),
        col("status").alias("order_status"),
        domain.otherwise("unknown").alias("email_domain"),
        *extra_columns,
    )


def online_schema_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the orders into a new schema, then replay the changes logged during the copy.

    The result is published only if its keys are unique. The copy is the slowest step, so a
    restarted run reuses a completed copy and only replays the change log.
    """
    output = JobOutput(spark, out_dir)
    target_table = output.table("shop_orders")
    version = target_table.next_version()
    converted = _to_new_schema(load_table(spark, data_dir, "shop_orders"))
    snapshot = output.table("copy").publish(converted, version=version)

    changes, rejected = read_order_changes(_load_order_messages(spark, data_dir))
    output.table("rejected").publish(rejected.distinct())
    change_log = _to_new_schema(changes, "log_pos", "is_delete")
    return target_table.publish(
        sync.replay_change_log(snapshot, change_log, _ORDER_KEY, "log_pos"),
        version=version,
        check=lambda df: require_empty(
            find_duplicate_keys(df, _ORDER_KEY), "order_id is not unique"
        ),
    )


def point_in_time_restore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: TimeBound = "2025-03-25",
    excluded_routing_key: str = "orders.bulk.deleted",
) -> DataFrame:
    """Restore the orders as of ``until`` from their snapshot and change log.

    A transaction is skipped entirely if any of its messages has ``excluded_routing_key``. Excluded
    and malformed messages are written to a separate table alongside the restored one.
    """
    output = JobOutput(spark, out_dir)
    messages = load_table(spark, data_dir, "order_messages")
    excluded_txns = (
        messages.where(col("routing_key") == excluded_routing_key)
        .select("txn_id")
        .distinct()
    )
    messages_in_range = _load_order_messages(spark, data_dir).where(
        in_time_range("ts", until=until)
    )
    changes, rejected = read_order_changes(
        join_skewed(messages_in_range, excluded_txns, ["txn_id"], "left_anti")
    )
    skipped = (
        join_skewed(messages_in_range, excluded_txns, ["txn_id"], "left_semi")
        .withColumn("reason", lit("mistaken"))
        .unionByName(rejected.withColumn("reason", lit("unusable")))
    )
    output.table("left_out").publish(skipped.distinct())

    snapshot = load_table(spark, data_dir, "shop_orders")
    change_log = changes.withColumns(
        {
            "total": col("total").try_cast(snapshot.schema["total"].dataType),
            "last_log_pos": col("log_pos"),
        }
    )
    initial_state = snapshot.withColumn("last_log_pos", lit(None).cast("bigint"))
    restored = sync.replay_change_log(
        initial_state, change_log, _ORDER_KEY, "last_log_pos"
    )
    published = output.table("shop_orders").publish(restored)
    return published.select(
        *_ORDER_KEY, "customer_id", "total", "status", "last_log_pos"
    )


def order_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert source orders into the replica under each conflict policy: ignore, replace, update."""
    output = JobOutput(spark, out_dir)
    target = load_table(spark, data_dir, "shop_orders_replica")
    source = load_table(spark, data_dir, "shop_orders")

    def merge(mode: str, update_columns: list[str] | None) -> DataFrame:
        published = output.table(mode).publish(
            sync.upsert(target, source, _ORDER_KEY, update_columns)
        )
        output_columns = ("origin", "total", "status", "updated_at", "email", "note")
        return published.select(
            lit(mode).alias("merge_mode"), *_ORDER_KEY, *output_columns
        )

    results = [
        merge("ignore", []),
        merge("replace", None),
        merge("update", ["total", "status"]),
    ]
    return reduce(DataFrame.unionByName, results)


def backfill_emails(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cancel_before: TimeBound = "2025-01-01",
) -> DataFrame:
    """Backfill null emails from the customer's latest replica order and cancel stale orders."""
    output = JobOutput(spark, out_dir)
    filled = cleaning.fill_nulls_from_latest(
        load_table(spark, data_dir, "shop_orders"),
        load_table(spark, data_dir, "shop_orders_replica"),
        key="customer_id",
        column="email",
        newest=["created_at", "order_id"],
    )
    is_stale = (col("status") == "pending") & in_time_range(
        "created_at", until=cancel_before
    )
    updated = cleaning.update_where(
        filled.withColumn("status_changed", is_stale),
        is_stale,
        {"status": lit("cancelled")},
    )
    published = output.table("shop_orders").publish(updated)
    stats = published.agg(
        count_if(col("email_filled") | col("status_changed")).alias("rows_changed"),
        count_if(col("email").isNull()).alias("emails_still_missing"),
    )
    output.report(**stats.first().asDict())
    return published.select(
        *_ORDER_KEY, "email", "status", "email_filled", "status_changed"
    )


def duplicate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate collected files by content, keeping the earliest, and return the duplicates."""
    files = load_table(spark, data_dir, "collected_files")
    duplicates = cleaning.find_duplicate_rows(
        files, "file_id", "body", ["collected_at", "file_id"]
    )
    table = JobOutput(spark, out_dir).table("collected_files")
    table.publish(files.join(duplicates, "file_id", "left_anti"))
    return duplicates.withColumnsRenamed(
        {"kept": "kept_file_id", "bytes": "wasted_bytes"}
    )
