"""Row-level comparison and repair of two copies of a table.

All comparisons, including those on keys, are exact and null-safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    NumericType,
    StructField,
    StructType,
)

from fleetlens.functions.columns import (
    all_of,
    any_of,
    is_true,
    true_condition_names,
    fill_null,
)
from fleetlens.operators.checksums import (
    differing_chunks,
    hash_values,
    matches_source_checksums,
    get_natively_hashable_columns,
    compare_chunks_by_hash_sum,
)
from fleetlens.operators.rows import keep_last_per_key
from fleetlens.session import checkpoint

# Takes both rows as structs; returns true if the source wins, false if the replica does, else null.
ConflictRule = Callable[[Column, Column], Column]

_MAX_COPIES_PER_ROW = 10_000


def join_source_and_replica(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys`` into ``source`` and ``replica`` structs, null where missing."""
    row = struct(*source.columns)
    same_key = all_of(
        col("source")[key].eqNullSafe(col("replica")[key]) for key in keys
    )
    left = source.select(row.alias("source"))
    right = replica.select(row.alias("replica"))
    return left.join(right, same_key, "full").select(
        *[coalesce("source", "replica")[key].alias(key) for key in keys],
        "source",
        "replica",
    )


def _find_mismatches(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_source_and_replica(source, replica, keys).where(
        ~col("source").eqNullSafe(col("replica"))
    )


def compute_row_changes(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that make the replica match the source.

    Each change has the keys, an ``action``, the ``changed_columns`` of an update and the source's
    non-key columns, which are null for a delete.
    """
    value_cols = [name for name in source.columns if name not in keys]
    source_row = col("source")
    replica_row = col("replica")
    action = (
        when(replica_row.isNull(), "INSERT")
        .when(source_row.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    changed_cols = true_condition_names(
        {name: ~source_row[name].eqNullSafe(replica_row[name]) for name in value_cols}
    )
    return _find_mismatches(source, replica, keys).select(
        *keys,
        action.alias("action"),
        when(action == "UPDATE", array_join(changed_cols, ",")).alias(
            "changed_columns"
        ),
        *[source_row[name].alias(name) for name in value_cols],
    )


def _semi_or_anti_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``df`` with ``keys_df`` on all columns of ``keys_df``.

    Sorting by a struct rebuilds it for every comparison, so rows are joined on a hash and then
    compared exactly. Writing that comparison as a range predicate keeps it out of the sort key;
    it only needs to be in the sort key when the hash omits some columns.
    """
    hashable_cols = get_natively_hashable_columns(keys_df, df)
    left_key = struct(*keys_df.columns)
    right_key = col("_listed_key")
    same_hash = hash_values(hashable_cols) == hash_values(
        [right_key[name] for name in hashable_cols]
    )
    same_key = (
        left_key.between(right_key, right_key)
        if hashable_cols == keys_df.columns
        else left_key == right_key
    )
    return df.join(
        keys_df.select(left_key.alias("_listed_key")), same_hash & same_key, how
    )


def apply_changes(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    is_delete: Column | None = None,
) -> DataFrame:
    """Upsert or delete whole rows. Expects at most one change per key."""
    unchanged = _semi_or_anti_join(table, changes.select(*keys), "left_anti")
    upserts = changes if is_delete is None else changes.where(~is_delete)
    return unchanged.unionByName(upserts.select(*table.columns))


def replay_change_log(
    table: DataFrame, log: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Apply a change log of full row images with an ``is_delete`` column to a table.

    Only the change with the highest ``position_col`` per key is applied, so duplicate and
    out-of-order entries do not affect the result.
    """
    projected_log = log.select(
        *dict.fromkeys([*table.columns, position_col, "is_delete"])
    )
    latest_changes = checkpoint(keep_last_per_key(projected_log, keys, [position_col]))
    return apply_changes(table, latest_changes, keys, col("is_delete"))


def _to_sql_literal(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, NumericType | BooleanType):
        literal = value.cast("string")
    elif isinstance(field.dataType, BinaryType):
        literal = concat(lit("X'"), F.hex(value), lit("'"))
    else:
        escaped = regexp_replace(value.cast("string"), r"['\\]", "$0$0")
        literal = concat(lit("'"), escaped, lit("'"))
    return fill_null(literal, "NULL")


def build_repair_statement(
    table_name: str, schema: StructType, keys: Sequence[str]
) -> Column:
    """Render a row of :func:`compute_row_changes` as the MySQL statement that applies it."""
    literals = {field.name: _to_sql_literal(field) for field in schema}

    def build_clause(names: Sequence[str], operator: str, separator: str) -> Column:
        terms = [concat(lit(f"`{name}` {operator} "), literals[name]) for name in names]
        return concat_ws(separator, *terms)

    column_list = ", ".join(f"`{name}`" for name in literals)
    values = concat_ws(", ", *literals.values())
    assignments = build_clause(
        [name for name in literals if name not in keys], "=", ", "
    )
    where = concat(lit(" WHERE "), build_clause(keys, "<=>", " AND "), lit(";"))
    insert = concat(
        lit(f"INSERT INTO `{table_name}` ({column_list}) VALUES ("), values, lit(");")
    )
    update = concat(lit(f"UPDATE `{table_name}` SET "), assignments, where)
    delete = concat(lit(f"DELETE FROM `{table_name}`"), where)
    action = col("action")
    return (
        when(action == "INSERT", insert)
        .when(action == "UPDATE", update)
        .otherwise(delete)
    )


def prefer_greatest(
    column: str, threshold: timedelta | float | None = None
) -> ConflictRule:
    """Prefer the greater or newer non-null value, unless the difference is below ``threshold``."""
    return _prefer_extreme(greatest, column, threshold)


def prefer_least(
    column: str, threshold: timedelta | float | None = None
) -> ConflictRule:
    """Prefer the lesser or older non-null value, unless the difference is below ``threshold``."""
    return _prefer_extreme(least, column, threshold)


def _prefer_extreme(
    extreme_fn: Callable[..., Column], column: str, threshold: timedelta | float | None
) -> ConflictRule:
    def rule(source: Column, replica: Column) -> Column:
        source_value = source[column]
        replica_value = replica[column]
        is_close = source_value.eqNullSafe(replica_value)
        if threshold is not None:
            is_close |= is_true(F.abs(source_value - replica_value) < lit(threshold))
        return when(
            ~is_close, source_value.eqNullSafe(extreme_fn(source_value, replica_value))
        )

    return rule


def prefer_matching(column: str, predicate: Callable[[Column], Column]) -> ConflictRule:
    """Prefer the only side whose value satisfies ``predicate``, e.g. an equality or regex check."""

    def rule(source: Column, replica: Column) -> Column:
        source_matches = is_true(predicate(source[column]))
        replica_matches = is_true(predicate(replica[column]))
        return when(source_matches != replica_matches, source_matches)

    return rule


def resolve_conflicts(
    source: DataFrame, replica: DataFrame, keys: Sequence[str], rule: ConflictRule
) -> DataFrame:
    """Resolve the differences between two writable copies using ``rule``, never deleting a row.

    Each result has the keys, both rows, an ``outcome`` and the ``winner``, null if unresolved.
    """
    source_row = col("source")
    replica_row = col("replica")
    outcome = (
        when(replica_row.isNull(), "insert_into_replica")
        .when(source_row.isNull(), "insert_into_source")
        .when(rule(source_row, replica_row), "update_replica")
        .when(~rule(source_row, replica_row), "update_source")
        .otherwise("unresolved")
    )
    outcome_ends_with = col("outcome").endswith
    winner = when(outcome_ends_with("_replica"), source_row).when(
        outcome_ends_with("_source"), replica_row
    )
    resolutions = _find_mismatches(source, replica, keys).withColumn("outcome", outcome)
    return resolutions.withColumn("winner", winner)


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    overwrite: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys and update the ``overwrite`` columns of existing keys from ``incoming``.

    ``overwrite=None`` replaces the whole row and an empty list leaves it unchanged. ``origin``
    records which side had the key: ``target``, ``incoming`` or ``both``.
    """
    old, new = col("source"), col("replica")

    def merge_column(name: str) -> Column:
        should_overwrite = overwrite is None or name in overwrite
        return (coalesce(new, old) if should_overwrite else coalesce(old, new))[
            name
        ].alias(name)

    origin = (
        when(new.isNull(), "target").when(old.isNull(), "incoming").otherwise("both")
    )
    return join_source_and_replica(target, incoming, keys).select(
        *[merge_column(name) for name in target.columns], origin.alias("origin")
    )


def count_row_occurrences(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Count ``source_copies`` and ``replica_copies`` of each distinct row in a single shuffle."""
    in_source = col("_in_source")
    combined = source.withColumn("_in_source", lit(True)).unionByName(
        replica.withColumn("_in_source", lit(False))
    )
    return combined.groupBy(*source.columns).agg(
        count_if(in_source).alias("source_copies"),
        count_if(~in_source).alias("replica_copies"),
    )


def find_count_mismatches(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the tables; empty if the tables are equal."""
    return count_row_occurrences(source, replica).where(
        col("source_copies") != col("replica_copies")
    )


def are_tables_equal(
    source: DataFrame, replica: DataFrame, source_checksums: DataFrame | None = None
) -> bool:
    """Check whether two tables have the same rows, shuffling them only if their checksums differ.

    ``source_checksums`` is an optional :func:`compare_chunks_by_hash_sum` result for the source
    against any copy, using the default hash. If given, the source is read only when the replica
    does not match those checksums.
    """
    if source_checksums is not None and matches_source_checksums(
        source, replica, source_checksums
    ):
        return True
    mismatched_chunks = differing_chunks(
        compare_chunks_by_hash_sum(source, replica, lit(0))
    )
    return (
        mismatched_chunks.isEmpty() or find_count_mismatches(source, replica).isEmpty()
    )


def compute_table_changes(
    source: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the changes that make the replica match the source, with or without ``keys``.

    Each change has an ``action``, the ``row`` as a struct and the number of ``copies`` affected;
    without keys, it also has the row's ``source_copies``. Rows that differ only in the ``ignore``
    columns are treated as equal.
    """
    if not keys:
        source, replica = source.drop(*ignore), replica.drop(*ignore)
        row = struct(*source.columns).alias("row")
        # An aggregation that spills falls back to sorting, which is faster with a leading hash key.
        row_hash = hash_values(get_natively_hashable_columns(source, replica)).alias(
            "hash"
        )
        count_diff = col("source_copies") - col("replica_copies")
        action = when(count_diff > 0, "INSERT").otherwise("DELETE")
        return find_count_mismatches(
            source.select(row_hash, row), replica.select(row_hash, row)
        ).select(
            action.alias("action"),
            F.abs(count_diff).alias("copies"),
            "row",
            "source_copies",
        )
    source_row = col("source")
    replica_row = col("replica")
    is_same = all_of(
        source_row[name].eqNullSafe(replica_row[name])
        for name in source.drop(*ignore).columns
    )
    action = when(replica_row.isNull(), "INSERT").when(source_row.isNull(), "DELETE")
    changes = join_source_and_replica(source, replica, keys).select(
        action.when(~is_same, "UPDATE").alias("action"),
        lit(1).cast("bigint").alias("copies"),
        coalesce(source_row, replica_row).alias("row"),
    )
    return changes.where(col("action").isNotNull())


def is_lossy_in_changes(
    source: DataFrame, replica: DataFrame, ignore: Sequence[str]
) -> Column:
    """Flag the source rows that keyless :func:`compute_table_changes` may not preserve exactly.

    Changes omit the ignored columns, and grouping keeps only one of several values that compare
    equal, such as strings that are equal under a collation, or 0.0 and -0.0.
    """
    if get_natively_hashable_columns(source.drop(*ignore), replica) != source.columns:
        return lit(True)
    float_cols = [
        col(name) for name, dtype in source.dtypes if dtype in ("float", "double")
    ]
    return is_true(
        any_of(when(value == 0, value.cast("string")) == "-0.0" for value in float_cols)
    )


def apply_table_changes(
    replica: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    source: DataFrame | None,
) -> DataFrame:
    """Apply :func:`compute_table_changes`. Without keys, changed rows are copied from ``source``.

    If :func:`is_lossy_in_changes` flags no rows, pass None to rebuild them from ``changes``.
    """
    join_keys = keys or changes.select("row.*").columns
    if keys:
        upserts = changes.where(col("action") != "DELETE").select("row.*")
    elif source is None:
        upserts = repeat_rows(changes, col("source_copies")).select("row.*")
    else:
        upserts = _filter_by_changed_rows(source, changes, join_keys, "left_semi")
    return _filter_by_changed_rows(
        replica, changes, join_keys, "left_anti"
    ).unionByName(upserts)


def _filter_by_changed_rows(
    df: DataFrame, changes: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    return _semi_or_anti_join(df, changes.select("row.*").select(*join_keys), how)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, spreading large repeat counts across partitions."""
    batch_starts = sequence(lit(0), num_copies - 1, lit(_MAX_COPIES_PER_ROW))
    batch_size = least(num_copies - col("_start"), lit(_MAX_COPIES_PER_ROW))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())
    )
    return (
        df.where(num_copies > 0)
        .withColumn("_start", explode(batch_starts))
        .repartition(num_partitions)
        .withColumn("_copy", explode(sequence(lit(1), batch_size)))
        .drop("_start", "_copy")
    )


def compute_keyless_changes(mismatches: DataFrame) -> DataFrame:
    """Expand :func:`find_count_mismatches` into one INSERT or DELETE per missing or extra copy."""
    count_diff = col("source_copies") - col("replica_copies")
    action = when(count_diff > 0, "INSERT").otherwise("DELETE")
    return repeat_rows(
        mismatches.select(action.alias("action"), "*"), F.abs(count_diff)
    )


def repair_keyless(replica: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Repair the replica so each row from :func:`find_count_mismatches` has its source count."""
    unchanged = _semi_or_anti_join(
        replica, mismatches.select(*replica.columns), "left_anti"
    )
    return unchanged.unionByName(
        repeat_rows(mismatches, col("source_copies")).select(*replica.columns)
    )


def compare_row_sets(
    source: DataFrame, replica: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the rows in the union, intersection and differences of two tables, grouped by ``by``."""
    in_source = col("source_copies") > 0
    in_replica = col("replica_copies") > 0
    return (
        count_row_occurrences(source, replica)
        .groupBy(*by)
        .agg(
            F.sum(col("source_copies") + col("replica_copies")).alias("union_all_rows"),
            count("*").alias("union_rows"),
            count_if(in_source & in_replica).alias("common_rows"),
            count_if(~in_replica).alias("source_only"),
            count_if(~in_source).alias("replica_only"),
            count_if(in_source != in_replica).alias("one_sided_rows"),
        )
    )
