"""Schemas and loaders for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from fleetlens import filesystem
from fleetlens.operators.rows import repartition_small_scan
from fleetlens.session import configure_for_jobs

_SHOP_ORDERS_SCHEMA = """
    order_id bigint, customer_id bigint, total decimal(10,2), status string,
    created_at timestamp_ntz, updated_at timestamp_ntz, email string, note string,
    tag_list string, attrs_json string"""
_FILES_SCHEMA = """
    file_id bigint, cluster_name string, server string, kind string, file_path string,
    collected_at timestamp_ntz, body string"""

SCHEMAS = {
    "query_events": """
        event_id bigint, server string, ts timestamp_ntz, cmd string, arg string,
        user_name string, host string, db string, thread_id bigint, query_time double,
        lock_time double, rows_sent bigint, rows_examined bigint,
        attrs array<struct<attr: string, val: string>>,
        plan_rows array<struct<
            tbl: string, chosen_keys: string, possible_keys: string, extra: string>>""",
    "collected_files": _FILES_SCHEMA,
    "settings_files": _FILES_SCHEMA,
    "node_logs": _FILES_SCHEMA,
    "profile_docs": """
        profile_id bigint, server string, ns string, op string, ts timestamp_ntz,
        query_json string, command_json string, millis bigint, nreturned bigint,
        response_length bigint, docs_examined bigint, keys_examined bigint, plan_summary string,
        app_name string, storage_io struct<bytes_read: bigint, time_reading_micros: bigint>""",
    "session_polls": """
        server string, poll_ts timestamp_ntz, conn_id bigint, user_name string, host string,
        db string, command string, time_s bigint, state string, info string,
        lock_rows array<struct<
            lock_id: string, tbl: string, lock_mode: string, waits_for: string>>""",
    "metric_samples": """
        instance string, metric string, label_set string, ts timestamp_ntz, reading double""",
    "trace_spans": """
        trace_id string, span_id string, parent_span_id string, service string, span_name string,
        start_ts timestamp_ntz, end_ts timestamp_ntz, status string, attrs_json string""",
    "table_catalog": """
        server string, db string, tbl string, engine string, tbl_collation string,
        row_estimate bigint, data_bytes bigint, index_bytes bigint, updated_at timestamp_ntz,
        column_defs array<struct<
            col: string, col_type: string, col_default: string, extra: string>>,
        index_defs array<struct<
            idx: string, idx_type: string, is_unique: boolean, cols: array<string>>>,
        fk_defs array<struct<
            fk: string, cols: array<string>, parent_tbl: string, parent_cols: array<string>>>""",
    "web_log": """
        hit_id bigint, log_type string, access_ts timestamp_ntz, session_id string, ip string,
        keyword string, search_type int, status string, url string, series_code string,
        link_url string, tab_name string, referer_url string, product_code string,
        user_agent string""",
    "replay_results": """
        statement_id bigint, run_name string, arg string, query_time double, error_code int,
        warning_codes array<int>, result_rows array<array<string>>""",
    "shop_orders": _SHOP_ORDERS_SCHEMA,
    "shop_orders_replica": _SHOP_ORDERS_SCHEMA,
    "order_messages": """
        log_pos bigint, partition_no int, message_id string, txn_id bigint, ts timestamp_ntz,
        routing_key string, order_id bigint, customer_id bigint, payload string, failures int""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
}

_PARQUET_SUFFIX = ".parquet"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}{_PARQUET_SUFFIX}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = configure_for_jobs(spark).read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(get_table_path(data_dir, name))


def load_query_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the query log, repartitioned across all cores because text matching is expensive."""
    return repartition_small_scan(
        load_table(spark, data_dir, "query_events"), "event_id"
    )


def list_table_names(
    spark: SparkSession, data_dir: str, include: str = "", exclude: str | None = None
) -> list[str]:
    """List the tables in ``data_dir`` that match the regex ``include`` but not ``exclude``."""
    entries = filesystem.list_directory(spark, data_dir)
    names = [
        entry.removesuffix(_PARQUET_SUFFIX)
        for entry in entries
        if entry.endswith(_PARQUET_SUFFIX)
    ]
    return [
        name
        for name in names
        if re.search(include, name) and not (exclude and re.search(exclude, name))
    ]


def load_tables(
    spark: SparkSession, data_dir: str, include: str = "", exclude: str | None = None
) -> dict[str, DataFrame]:
    """Load the tables returned by :func:`list_table_names`, keyed by name."""
    names = list_table_names(spark, data_dir, include, exclude)
    return {name: load_table(spark, data_dir, name) for name in names}
