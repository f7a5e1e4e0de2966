"""Jobs that prepare a data model migration: constraint checks, normalisation and sharding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from fleetlens.functions import json_values
from fleetlens.functions.sharding import assign_node_by_modulo, assign_node_by_hash_ring
from fleetlens.operators import cleaning, constraints
from fleetlens.operators.rows import repartition_small_scan
from fleetlens.operators.sync import find_count_mismatches
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import require_empty
from fleetlens.sources.tables import load_table

_OLD_NODES = ("S0", "S1", "S2", "S3", "S4", "S5")
_NEW_NODES = ("S0", "S1", "S3", "S4", "S5", "S6")


def constraint_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count and store the rows that would violate each planned constraint on the sales tables."""
    customers = load_table(spark, data_dir, "customer")
    orders = load_table(spark, data_dir, "orders")
    line_items = load_table(spark, data_dir, "lineitem")
    orphan_line_keys, empty_order_keys = constraints.find_unmatched_values(
        line_items, "l_orderkey", orders, "o_orderkey"
    )
    missing_customer_keys, inactive_customer_keys = constraints.find_unmatched_values(
        orders, "o_custkey", customers, "c_custkey"
    )
    inactive_customers = constraints.filter_not_in(
        customers, "c_custkey", orders, "o_custkey", inactive_customer_keys
    )
    rules = {
        "line_key_unique": constraints.unique_constraint(
            line_items, "l_orderkey", "l_linenumber"
        ),
        "order_customer_not_null": constraints.not_null(orders, "o_custkey"),
        "balance_not_negative": constraints.check_constraint(
            customers, col("c_acctbal") >= 0
        ),
        "line_order_exists": constraints.foreign_key_constraint(
            line_items, "l_orderkey", orders, "o_orderkey", orphan_line_keys
        ),
        "order_customer_exists": constraints.foreign_key_constraint(
            orders, "o_custkey", customers, "c_custkey", missing_customer_keys
        ),
        "order_has_lines": constraints.foreign_key_constraint(
            orders, "o_orderkey", line_items, "l_orderkey", empty_order_keys
        ),
        "customer_surely_idle": constraints.Constraint(customers, inactive_customers),
    }
    violations = (
        JobOutput(spark, out_dir)
        .table("violations")
        .publish(constraints.violations(rules))
    )
    return constraints.summarize_violations(rules, violations)


def order_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise the orders' comma-separated tags into a junction table."""
    orders = load_table(spark, data_dir, "shop_orders")
    tags = cleaning.explode_list(orders, "order_id", "tag_list", "tag")
    return JobOutput(spark, out_dir).table("order_tags").publish(tags)


def _parse_typed_attributes(orders: DataFrame) -> DataFrame:
    return json_values.with_json_object(orders, "attrs_json", "attrs").select(
        "order_id",
        when(col("attrs_json").isNotNull(), col("attrs").isNotNull()).alias("is_valid"),
        json_values.string_member("attrs", "$.channel").alias("channel"),
        json_values.boolean_member("attrs", "$.gift").alias("is_gift"),
        json_values.integer_member("attrs", "$.weight_g").alias("weight_g"),
        json_values.string_member("attrs", "$.ship.zone").alias("ship_zone"),
    )


def order_attributes_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the orders' free-form JSON into typed columns and an attribute-value table.

    The table is published only if pivoting it reproduces the typed columns.
    """
    orders = repartition_small_scan(
        load_table(spark, data_dir, "shop_orders"), "order_id"
    )
    typed_df = checkpoint(_parse_typed_attributes(orders))
    wide_df = typed_df.drop("is_valid")

    def verify_round_trip(long_df: DataFrame) -> None:
        pivoted_df = cleaning.pivot_attributes(long_df, "order_id", wide_df.schema)
        expected_df = wide_df.dropna(how="all", subset=wide_df.drop("order_id").columns)
        require_empty(
            find_count_mismatches(expected_df, pivoted_df),
            "the attribute table lost values",
        )

    table = JobOutput(spark, out_dir).table("order_attributes")
    table.publish(
        cleaning.unpivot_attributes(wide_df, "order_id"), check=verify_round_trip
    )
    return typed_df


def _summarise_shard_moves(assignments: DataFrame) -> DataFrame:
    total_orders = assignments.select(count("*")).scalar()
    return (
        assignments.groupBy("old_node", "new_node")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customers"),
        )
        .withColumn("order_share", col("order_count") / total_orders)
        .withColumn("moved", col("old_node") != col("new_node"))
    )


def shard_rebalance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_nodes: Sequence[str] = _OLD_NODES,
    new_nodes: Sequence[str] = _NEW_NODES,
) -> DataFrame:
    """Reshard orders by customer on a new hash ring and summarise the moves between nodes."""
    assignments = load_table(spark, data_dir, "shop_orders").withColumns(
        {
            "old_node": assign_node_by_hash_ring("customer_id", old_nodes),
            "new_node": assign_node_by_hash_ring("customer_id", new_nodes),
        }
    )
    table = JobOutput(spark, out_dir).table("shards")
    return _summarise_shard_moves(table.publish(assignments, partition_by=["new_node"]))


def shard_modulo_moves(
    spark: SparkSession,
    data_dir: str,
    old_nodes: Sequence[str] = _OLD_NODES,
    new_nodes: Sequence[str] = (*_OLD_NODES, "S6"),
) -> DataFrame:
    """Summarise the moves from adding a node under modulo sharding, to compare with a hash ring."""
    assignments = load_table(spark, data_dir, "shop_orders").withColumns(
        {
            "old_node": assign_node_by_modulo("customer_id", old_nodes),
            "new_node": assign_node_by_modulo("customer_id", new_nodes),
        }
    )
    return _summarise_shard_moves(assignments)
