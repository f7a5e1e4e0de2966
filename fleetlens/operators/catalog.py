"""Search and aggregation operators for a fleet's table catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    inline,
    lit,
    struct,
    transform,
    try_divide,
)

from fleetlens.functions.columns import all_of, any_of, true_condition_names, fill_null
from fleetlens.operators.indexes import TABLE_KEY
from fleetlens.session import checkpoint


def total_bytes() -> Column:
    """Return the sum of data and index size, or null if either is unknown."""
    return col("data_bytes") + col("index_bytes")


def find_matching_tables(
    catalog: DataFrame, conditions: Mapping[str, Column], require_all: bool = False
) -> DataFrame:
    """Filter to tables that meet any (or all) conditions, listing those met in ``matched_tests``."""
    is_match = (all_of if require_all else any_of)(conditions.values())
    return catalog.where(is_match).withColumn(
        "matched_tests", array_join(true_condition_names(conditions), ",")
    )


def evaluate_schema_rules(
    catalog: DataFrame,
    table_rules: Mapping[str, Column],
    column_rules: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per table, column and triggered rule; ``col`` is empty for table-level rules."""

    def build_findings(column_name: Column, rules: Mapping[str, Column]) -> Column:
        return transform(
            true_condition_names(rules),
            lambda rule_name: struct(
                column_name.alias("col"), rule_name.alias("rule_name")
            ),
        )

    named_columns = F.filter("column_defs", lambda col_def: col_def["col"].isNotNull())
    column_findings = flatten(
        transform(named_columns, lambda d: build_findings(d["col"], column_rules(d)))
    )
    all_findings = array_union(
        build_findings(lit(""), table_rules), coalesce(column_findings, array())
    )
    return catalog.select(*TABLE_KEY, inline(all_findings), "row_estimate")


def aggregate_storage_totals(catalog: DataFrame) -> DataFrame:
    """Roll up table counts and sizes by database, server and fleet in a single catalog scan."""

    def sum_or_zero(name: str) -> Column:
        return fill_null(F.sum(name), 0)

    measures = {
        "table_count": count("*"),
        "unsized_tables": count_if(total_bytes().isNull()),
        **{
            name: sum_or_zero(name)
            for name in ("row_estimate", "data_bytes", "index_bytes")
        },
    }
    db_totals = checkpoint(
        catalog.groupBy("server", "db").agg(
            *[measures[name].alias(name) for name in measures]
        )
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in measures]
    rollup_levels = [
        db_totals.withColumn("scope", lit("db")),
        db_totals.groupBy("server").agg(*sum_exprs, lit("server").alias("scope")),
        db_totals.agg(*sum_exprs, lit("fleet").alias("scope")),
    ]
    totals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rollup_levels
    )
    fleet_bytes = db_totals.select(
        sum_or_zero("data_bytes") + sum_or_zero("index_bytes")
    ).scalar()
    return totals.fillna("", ["server", "db"]).select(
        "scope",
        "server",
        "db",
        *measures,
        try_divide(total_bytes(), fleet_bytes).alias("fleet_share"),
    )
