"""Jobs that detect and repair drift between tables (orders by default) and their replicas."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from fleetlens import filesystem
from fleetlens.functions.columns import Predicate, as_predicate, floor_div
from fleetlens.operators import checksums, sync
from fleetlens.operators.checksums import HashFunction
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import (
    Manifest,
    VersionedTable,
    append_new_rows,
    require_equal,
)
from fleetlens.sources.tables import load_table, list_table_names, get_table_path

CHUNK_WIDTH = 1000

_ORDER_KEY = ["order_id"]
_NON_NULL_COLUMNS = {
    "shop_orders": ("order_id", "customer_id", "total", "status", "created_at")
}


def _load_source_and_replica(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_orders",
    replica: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    source = load_table(spark, data_dir, table)
    return source, load_table(spark, data_dir, replica or f"{table}_replica")


def _chunk(key: str) -> Column:
    return floor_div(key, CHUNK_WIDTH)


def _waves(source: DataFrame, key: str, rows_per_wave: int) -> list[Column]:
    """Return filters for chunk-aligned key ranges of about ``rows_per_wave`` rows each."""
    num_waves = math.ceil(source.count() / rows_per_wave)
    if num_waves <= 1:
        return [lit(True)]
    quantiles = [i / num_waves for i in range(1, num_waves)]
    boundary_chunks = source.select(percentile_approx(_chunk(key), quantiles)).first()[
        0
    ]
    boundaries = sorted({chunk * CHUNK_WIDTH for chunk in boundary_chunks})
    key_col = col(key)
    inner_ranges = [
        (key_col >= low) & (key_col < high) for low, high in pairwise(boundaries)
    ]
    return [key_col < boundaries[0], *inner_ranges, key_col >= boundaries[-1]]


def _publish_if_equal(
    table: VersionedTable, repaired: DataFrame, source: DataFrame
) -> None:
    check = partial(require_equal, source, problem="the repaired copy still differs")
    table.publish(repaired, check=check)


def table_checksum(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_wave: int = 10**10,
    table: str = "shop_orders",
    replica: str | None = None,
    key: str = "order_id",
    hash_function: HashFunction = "crc32",
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Checksum a table and its replica over the same key ranges and flag those that differ.

    ``key`` must be a non-null integer column, and ``replica`` defaults to ``<table>_replica``.
    Results are written after each wave (a batch of about ``rows_per_wave`` rows). A restarted run
    hashes only the chunks that are not stored yet, so use a new ``out_dir`` for a new comparison.
    """
    output = JobOutput(spark, out_dir)
    path = output.path("checksums")
    input_dfs = _load_source_and_replica(spark, data_dir, table, replica)
    hash_config = checksums.RowHashConfig(
        hash_function, _NON_NULL_COLUMNS.get(table, [key]), ignore
    )
    lower_bound = col("chunk") * CHUNK_WIDTH
    for wave_filter in _waves(input_dfs[0], key, rows_per_wave):
        pending_dfs = [df.where(wave_filter) for df in input_dfs]
        if filesystem.exists(spark, path):
            completed_chunks = spark.read.schema("chunk bigint").parquet(path)
            pending_dfs = [
                checksums.filter_by_chunks(
                    df, _chunk(key), completed_chunks, keep=False
                )
                for df in pending_dfs
            ]
        comparison = checksums.compare_chunks(*pending_dfs, _chunk(key), hash_config)
        with_bounds = comparison.withColumns(
            {"lower_bound": lower_bound, "upper_bound": lower_bound + CHUNK_WIDTH}
        )
        stored_checksums = append_new_rows(with_bounds, path, ["chunk"])
    output.report(differing_chunks=checksums.differing_chunks(stored_checksums).count())
    return stored_checksums.drop("lower_bound", "upper_bound")


def table_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checksums_dir: str | None = None,
    table: str = "shop_orders",
    replica: str | None = None,
    keys: Sequence[str] = ("order_id",),
    show: Sequence[str] = ("total", "status"),
) -> DataFrame:
    """Diff a table against its replica and write a repaired, verified replica.

    The change set is stored with one SQL statement per change, and returned with the ``show``
    columns that exist in the table. If ``checksums_dir`` points to the output of
    :func:`table_checksum` for the first key column, only the chunks flagged there are joined.
    """
    output = JobOutput(spark, out_dir)
    source, replica_df = input_dfs = _load_source_and_replica(
        spark, data_dir, table, replica
    )
    if checksums_dir:
        flagged_chunks = checksums.differing_chunks(spark.read.parquet(checksums_dir))
        input_dfs = [
            checksums.filter_by_chunks(df, _chunk(keys[0]), flagged_chunks)
            for df in input_dfs
        ]
    statement = sync.build_repair_statement(table, source.schema, keys)
    changes = output.table("changes").publish(
        sync.compute_row_changes(*input_dfs, keys).withColumn("statement", statement)
    )
    repaired = sync.apply_changes(replica_df, changes, keys, col("action") == "DELETE")
    _publish_if_equal(output.table(replica or f"{table}_replica"), repaired, source)
    action_counts = dict(changes.groupBy("action").count().collect())
    output.report(
        **{
            action: action_counts.get(action.upper(), 0)
            for action in ("insert", "update", "delete")
        }
    )
    display_cols = [name for name in show if name in source.columns]
    return changes.select(*keys, "action", "changed_columns", *display_cols)


def _store_changes(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Write a change set once and read it back; ``source_copies`` is hidden from other readers."""
    table.extend(changes, version=1, view=Manifest(hidden=["source_copies"]))
    return table.scan(table.contents(version=1).parts[""], changes.schema)


def _repair_table(
    output: JobOutput,
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str],
    row_filter: Column,
    hash_function: HashFunction,
) -> DataFrame:
    """Write one table's checksums, changes and repaired replica, skipping any that already exist.

    Later steps reuse this run's outputs instead of rescanning the source. A resumed run reads the
    source again, because it may have changed since the interruption.
    """
    is_resumed = any(output.table(name).versions() for name in ("checksums", "changes"))
    filtered_dfs = [df.where(row_filter) for df in (source, replica)]
    compared_dfs = [df.drop(*ignore) for df in filtered_dfs]
    is_lossy = lit(False) if keys else sync.is_lossy_in_changes(source, replica, ignore)
    row_count, lossy_row_count = source.select(F.count("*"), count_if(is_lossy)).first()
    # Unlike ranges, hash bucketing gives even chunks for any key type and for keyless tables.
    chunk_count = row_count // CHUNK_WIDTH + 1
    chunk = pmod(xxhash64(*(keys or compared_dfs[0].columns)), lit(chunk_count))
    chunk_checksums = output.table("checksums").publish(
        checksums.compare_chunks_by_hash_sum(*compared_dfs, chunk, hash_function),
        version=1,
    )
    candidate_dfs = checksums.filter_to_differing_chunks(
        filtered_dfs, chunk, chunk_checksums, chunk_count
    )
    changes = _store_changes(
        output.table("changes"),
        sync.compute_table_changes(*candidate_dfs, keys, ignore),
    )
    # Only reuse xxhash64 checksums: a collision in a weaker hash would also pass verification.
    source_checksums = (
        chunk_checksums if hash_function == "xxhash64" and not is_resumed else None
    )

    def verify_repair(written_df: DataFrame) -> None:
        actual_df = written_df.where(row_filter).drop(*ignore)
        error_message = f"the repaired copy in {output.folder} still differs"
        require_equal(compared_dfs[0], actual_df, error_message, source_checksums)

    original_rows = source if lossy_row_count or is_resumed else None
    repaired = sync.apply_table_changes(replica, changes, keys, original_rows)
    output.table("replica").publish(repaired, version=1, check=verify_repair)
    return changes.drop("source_copies")


def database_sync(
    spark: SparkSession,
    data_dir: str,
    replica_dir: str,
    out_dir: str | None = None,
    include: str = "",
    exclude: str | None = None,
    keys: Mapping[str, Sequence[str]] | None = None,
    labels: Mapping[str, Sequence[str]] | None = None,
    ignore: Sequence[str] = (),
    where: Mapping[str, Predicate] | None = None,
    hash_function: HashFunction = "xxhash64",
) -> DataFrame:
    """Checksum each table in a directory against its replica and write repaired, verified copies.

    Tables are selected by the name patterns ``include`` and ``exclude``. ``keys`` maps each table
    to its unique key; a keyless table is compared as a multiset of rows, identified in the result
    by their ``labels`` columns. ``where`` restricts a table's sync to matching rows and leaves the
    rest unchanged. All column types except maps are supported. A table missing from the replica is
    copied in full.

    Each table gets a subdirectory with ``checksums``, ``changes`` and ``replica``. A restarted run
    skips existing outputs, so use a new ``out_dir`` for a new comparison. The result counts the
    changes per table, ``row_key`` and action.
    """
    output = JobOutput(spark, out_dir)
    keys = keys or {}
    change_dfs = []
    for name in list_table_names(spark, data_dir, include, exclude):
        source = spark.read.parquet(get_table_path(data_dir, name))
        replica = source.limit(0)
        if filesystem.exists(spark, get_table_path(replica_dir, name)):
            replica = spark.read.parquet(get_table_path(replica_dir, name))
        table_output = JobOutput(spark, output.path(name))
        row_filter = as_predicate((where or {}).get(name))
        changes = _repair_table(
            table_output,
            source,
            replica,
            keys.get(name, ()),
            ignore,
            row_filter,
            hash_function,
        )
        row_key_cols = (
            keys.get(name)
            or (labels or {}).get(name)
            or changes.select("row.*").columns
        )
        row_key = concat_ws(
            "#", *[col("row")[column].cast("string") for column in row_key_cols]
        )
        labelled_changes = changes.withColumns(
            {"table_name": lit(name), "row_key": row_key}
        )
        change_dfs.append(labelled_changes.drop("row"))
    if not change_dfs:
        raise FileNotFoundError(f"no table in {data_dir} matches")
    changes = reduce(DataFrame.unionByName, change_dfs)
    action_counts = changes.groupBy("table_name", "action").sum("copies").collect()
    output.report(
        **{f"{name}.{action.lower()}": count for name, action, count in action_counts}
    )
    return changes.groupBy("table_name", "row_key", "action").agg(
        F.sum("copies").alias("changes")
    )


def two_way_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_gap_minutes: int = 30,
) -> DataFrame:
    """Reconcile two writable copies by last-write-wins; near-simultaneous updates are conflicts."""
    output = JobOutput(spark, out_dir)
    source, replica = _load_source_and_replica(spark, data_dir)
    last_write_wins = sync.prefer_greatest(
        "updated_at", timedelta(minutes=min_gap_minutes)
    )
    resolutions = checkpoint(
        sync.resolve_conflicts(source, replica, _ORDER_KEY, last_write_wins)
    )
    is_resolved = col("winner").isNotNull()
    winning_rows = resolutions.where(is_resolved).select("winner.*")
    output.table("conflicts").publish(
        resolutions.where(~is_resolved).drop("outcome", "winner")
    )
    output.table("shop_orders").publish(
        sync.apply_changes(source, winning_rows, _ORDER_KEY)
    )
    output.table("shop_orders_replica").publish(
        sync.apply_changes(replica, winning_rows, _ORDER_KEY)
    )
    return resolutions.select(
        *_ORDER_KEY, "outcome", "winner.total", "winner.status", "winner.updated_at"
    )


def keyless_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the replica of a keyless extract by comparing the counts of identical rows."""
    columns = ("customer_id", "total", "status", "note")
    source, replica = (
        df.select(*columns) for df in _load_source_and_replica(spark, data_dir)
    )
    mismatches = checkpoint(sync.find_count_mismatches(source, replica))
    table = JobOutput(spark, out_dir).table("repaired")
    _publish_if_equal(table, sync.repair_keyless(replica, mismatches), source)
    return sync.compute_keyless_changes(mismatches)


def copy_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the union, intersection and differences of source and replica per order status."""
    return sync.compare_row_sets(*_load_source_and_replica(spark, data_dir), ["status"])


def balanced_chunk_ranges(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Split skewed order ids into ranges of about ``size`` rows, shared by source and replica."""
    return checksums.compute_balanced_ranges(
        *_load_source_and_replica(spark, data_dir), "order_id", size
    )
