"""Tests for comparison and repair operator options that the jobs do not use by default."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, pmod, sha1, when

from fleetlens.operators import checksums, constraints, sync
from fleetlens.operators.checksums import (
    RowHashConfig,
    compute_balanced_ranges,
    compare_chunks,
)
from tests.support import assert_same_rows

SCHEMA = "a int, b string, price double"


def test_null_keys_match_and_changes_generate_repair_statements(spark):
    common_row = (1, "x", 5.0)
    source_df = spark.createDataFrame(
        [(None, "x", 1.0), (None, "it's\\", None), common_row], SCHEMA
    )
    replica_df = spark.createDataFrame(
        [(None, "x", 2.0), (2, None, 1.0), common_row], SCHEMA
    )
    keys = ["a", "b"]
    changes_df = sync.compute_row_changes(source_df, replica_df, keys)
    statements = changes_df.select(
        sync.build_repair_statement("t", source_df.schema, keys)
    ).collect()
    assert {row[0] for row in statements} == {
        "UPDATE `t` SET `price` = 1.0 WHERE `a` <=> NULL AND `b` <=> 'x';",
        "INSERT INTO `t` (`a`, `b`, `price`) VALUES (NULL, 'it''s\\\\', NULL);",
        "DELETE FROM `t` WHERE `a` <=> 2 AND `b` <=> NULL;",
    }
    repaired_df = sync.apply_changes(
        replica_df, changes_df, keys, col("action") == "DELETE"
    )
    assert_same_rows(repaired_df.collect(), source_df.collect())


@pytest.mark.parametrize(
    ("rule", "outcomes"),
    [
        (
            sync.prefer_greatest("price"),
            ["update_source", "update_replica", "update_source"],
        ),
        (
            sync.prefer_least("price", 2),
            ["unresolved", "update_source", "update_source"],
        ),
        (
            sync.prefer_matching("b", lambda b: b == "y"),
            ["update_replica", *["unresolved"] * 2],
        ),
    ],
)
def test_conflict_resolution_rules(spark, rule, outcomes):
    source_df = spark.createDataFrame(
        [(1, "y", 1.0), (2, "y", 9.0), (3, None, None)], SCHEMA
    )
    replica_df = spark.createDataFrame(
        [(1, "n", 2.0), (2, "y", 1.0), (3, "n", 1.0)], SCHEMA
    )
    decisions_df = sync.resolve_conflicts(source_df, replica_df, ["a"], rule).orderBy(
        "a"
    )
    assert [row.outcome for row in decisions_df.collect()] == outcomes


def test_keyless_repair_handles_heavily_duplicated_row(spark):
    source_df, replica_df = (
        spark.range(n).select(lit("same").alias("v")) for n in (25_003, 2)
    )
    mismatches_df = sync.find_count_mismatches(source_df, replica_df)
    assert sync.compute_keyless_changes(mismatches_df).count() == 25_001
    assert sync.repair_keyless(replica_df, mismatches_df).count() == 25_003


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def repaired(source_df, replica_df, keys=()):
    changes_df = sync.compute_table_changes(
        source_df, replica_df, keys
    ).localCheckpoint()
    return sync.apply_table_changes(replica_df, changes_df, keys, source_df)


@pytest.mark.parametrize("keys", [(), ("a", "b")])
def test_repair_sorts_by_hash_instead_of_full_rows(spark, configure, keys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    common_rows = [(None, None, float("nan")), (3, "z", -0.0)]
    source_df = spark.createDataFrame(
        [(1, None, 1.0), (2, "y", -0.0), *common_rows], SCHEMA
    )
    replica_df = spark.createDataFrame(
        [(1, None, None), (None, "y", 2.0), *common_rows], SCHEMA
    )
    repaired_df = repaired(source_df, replica_df, keys)
    sort_nodes = re.findall(r"Sort \[.*", get_executed_plan(repaired_df))
    assert sort_nodes and all(
        "[xxhash64(" in line and "struct" not in line for line in sort_nodes
    )
    assert sorted(map(repr, repaired_df.collect())) == sorted(
        map(repr, source_df.collect())
    )


def test_repair_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sync, "hash_values", lambda values: pmod(values[0], lit(2)))
    source_df = spark.createDataFrame(
        [(1, "x", 1.0), (1, None, 1.0), (3, "x", None)], SCHEMA
    )
    replica_df = spark.createDataFrame(
        [(1, "x", 1.0), (1, "x", None), (3, "x", None)], SCHEMA
    )
    assert_same_rows(repaired(source_df, replica_df).collect(), source_df.collect())
    changes_df = spark.createDataFrame([(1, None, 9.0)], SCHEMA)
    expected = [(1, "x", 1.0), (1, None, 9.0), (3, "x", None)]
    assert_same_rows(
        sync.apply_changes(source_df, changes_df, ["a", "b"]).collect(), expected
    )


@pytest.mark.parametrize(
    ("types", "stored", "changed"),
    [
        (("int", "bigint"), (1, 2), 1),
        (("double", "double"), (-0.0, 2.0), 0.0),
        (("array<int>", "array<int>"), ([1, None], [None, 1]), [1, None]),
        (("string collate UTF8_LCASE",) * 2, ("a", "b"), "A"),
    ],
)
def test_keys_match_by_value_regardless_of_type(spark, types, stored, changed):
    target_df = spark.createDataFrame(
        [(key, "old") for key in stored], f"id {types[0]}, v string"
    )
    changes_df = spark.createDataFrame([(changed, "new")], f"id {types[1]}, v string")
    actual = sync.apply_changes(target_df, changes_df, ["id"]).orderBy("v").collect()
    assert actual == [(changed, "new"), (stored[1], "old")]


def test_primitive_columns_are_checksummed_without_json_serialization(spark):
    df = spark.createDataFrame([(1, "x", 1.0)], SCHEMA)
    assert (
        "json"
        not in get_executed_plan(
            checksums.compare_chunks_by_hash_sum(df, df, col("a"))
        ).lower()
    )


@pytest.mark.parametrize(
    ("schemas", "ours", "theirs"),
    [
        (["a int, b int"] * 2, (1, None), (None, 1)),
        (["a string, b string"] * 2, ("ab", ""), ("a", "b")),
        (["a array<array<int>>"] * 2, ([[1], [2]],), ([[1, 2]],)),
        (["a array<int>"] * 2, ([],), (None,)),
        (["a decimal(5,2)", "a decimal(5,1)"], (Decimal("1.00"),), (Decimal("10.0"),)),
    ],
)
def test_hash_sums_distinguish_collision_prone_rows(spark, schemas, ours, theirs):
    source_df, replica_df = map(
        spark.createDataFrame, ([ours] * 2, [theirs] * 2), schemas
    )
    assert (
        checksums.compare_chunks_by_hash_sum(source_df, replica_df, lit(0))
        .first()
        .crc_diff
    )


@pytest.mark.parametrize("value", [2**63 - 1, -(2**63), -1])
def test_hash_sums_do_not_overflow(spark, value):
    df = spark.range(3)
    checksums_df = checksums.compare_chunks_by_hash_sum(
        df, df.limit(0), lit(0), lambda _: lit(value).cast("long")
    )
    assert checksums_df.collect() == [(0, 3, 0, [3 * value] * 2, [None] * 2, -3, True)]


@pytest.mark.parametrize(
    ("ids", "matches"), [([2, None, 1, 1], True), ([2, None, 1, 2], False), ([], False)]
)
def test_copy_is_verified_against_source_checksums(spark, ids, matches):
    source_df, copy_df = (
        spark.createDataFrame(values, "int") for values in ([1, 1, None, 2], ids)
    )
    checksums_df = checksums.compare_chunks_by_hash_sum(
        source_df, spark.createDataFrame([9], "int"), col("value")
    )
    assert (
        checksums.matches_source_checksums(source_df, copy_df, checksums_df) is matches
    )
    assert sync.are_tables_equal(source_df, copy_df, checksums_df) is matches


def test_filtering_to_differing_chunks_avoids_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    dfs = [spark.range(6), spark.range(5)]
    chunk_expr = col("id") % 3
    checksums_df = checksums.compare_chunks_by_hash_sum(
        *dfs, chunk_expr
    ).localCheckpoint()
    filtered_dfs = checksums.filter_to_differing_chunks(dfs, chunk_expr, checksums_df)
    assert not any("hashpartitioning" in get_executed_plan(df) for df in filtered_dfs)
    assert [sorted(row.id for row in df.collect()) for df in filtered_dfs] == [
        [2, 5],
        [2],
    ]


@pytest.mark.parametrize(
    ("row_hash", "differs"),
    [
        *[
            (RowHashConfig(function), True)
            for function in ("crc32", "md5", "sha1", "xxhash64")
        ],
        (RowHashConfig(trim=True), True),
        (RowHashConfig(trim=True, float_digits=2), False),
        (RowHashConfig(ignore=["b", "price"]), False),
    ],
)
def test_checksum_options(spark, row_hash, differs):
    source_df = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.0)], SCHEMA)
    replica_df = spark.createDataFrame([(2, None, 2.0001), (1, "x ", 1.0)], SCHEMA)
    assert (
        compare_chunks(source_df, replica_df, lit(0), row_hash).first().crc_diff
        is differs
    )


def test_string_keys_are_split_into_balanced_ranges(spark):
    source_df, replica_df = (
        spark.createDataFrame(list(keys), "string") for keys in ("bcdxyz", "adde")
    )
    assert_same_rows(
        compute_balanced_ranges(source_df, replica_df, "value", 2).collect(),
        [(1, None, "d", 2, 1), (2, "d", "y", 2, 3), (3, "y", None, 2, 0)],
    )


@pytest.mark.parametrize(
    ("right", "kept"), [([], {1, 2, None}), ([1], {2}), ([1, None], set())]
)
def test_not_in_follows_three_valued_logic(spark, right, kept):
    left_df, right_df = (
        spark.createDataFrame(values, "int") for values in ([1, 2, None], right)
    )
    result_df = constraints.filter_not_in(left_df, "value", right_df, "value")
    assert {row.value for row in result_df.collect()} == kept


def test_foreign_key_check_avoids_shuffle_for_few_orphans(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orphans_df = constraints.foreign_key_constraint(
        spark.range(100), "id", spark.range(99), "id"
    ).violating
    assert "hashpartitioning" not in get_executed_plan(orphans_df)
    assert orphans_df.collect() == [(99,)]


def test_foreign_key_check_uses_skew_join_without_broadcast_for_many_orphans(
    spark, split_eagerly
):
    skewed_key = when(col("id") % 3 > 0, col("id")).otherwise(-1)
    child_df = spark.range(150_000).select(
        skewed_key.alias("parent"), sha1(col("id").cast("string"))
    )
    orphans_df = constraints.foreign_key_constraint(
        child_df, "parent", spark.range(3), "id"
    ).violating
    assert len(orphans_df.collect()) == 149_998
    assert "skew=true" in get_executed_plan(
        orphans_df
    ) and "Broadcast" not in get_executed_plan(orphans_df)


@pytest.mark.parametrize(
    ("values", "known", "orphans"),
    [
        ([1, 1, 2, 2, None], [1, 1, 3, None], [2, 2]),
        ([1, None], [], [1]),
        ([None], [1], []),
        ([], [1], []),
    ],
)
def test_foreign_key_check_reports_duplicate_orphans_and_ignores_nulls(
    spark, values, known, orphans
):
    child_df, parent_df = (
        spark.createDataFrame(keys, "int") for keys in (values, known)
    )
    violations_df = constraints.foreign_key_constraint(
        child_df, "value", parent_df, "value"
    ).violating
    assert [row.value for row in violations_df.collect()] == orphans


def test_unmatched_values_cover_both_directions_with_mixed_key_widths(spark):
    int_df = spark.createDataFrame([1, 2], "int")
    bigint_df = spark.createDataFrame([2, 2**40], "bigint")
    left_unmatched, right_unmatched = constraints.find_unmatched_values(
        int_df, "value", bigint_df, "value"
    )
    assert constraints.foreign_key_constraint(
        int_df, "value", bigint_df, "value", left_unmatched
    ).violating.collect() == [(1,)]
    assert constraints.filter_not_in(
        bigint_df, "value", int_df, "value", right_unmatched
    ).collect() == [(2**40,)]
