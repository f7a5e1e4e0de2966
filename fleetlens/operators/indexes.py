"""Index and foreign-key audits over a fleet's catalog and its recorded query plans.

All of a table's definitions are stored in one catalog row, so comparing them needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_remove,
    array_size,
    array_union,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    format_string,
    get,
    inline,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fleetlens.functions.columns import (
    all_of,
    bind,
    deduplicate_keep_first,
    is_true,
    fill_null,
)
from fleetlens.operators.digest import deduplicate_events
from fleetlens.operators.rows import with_computed_once

TABLE_KEY = ("server", "db", "tbl")

_PRIMARY, _UNIQUE, _PLAIN = range(3)


def _is_subset(subset: Column, superset: Column) -> Column:
    return size(array_except(subset, superset)) == 0


def _to_ranked_indexes(indexes: Column) -> Column:
    """Convert indexes to structs sorted by retention priority, highest first."""

    def is_unique_key(index: Column) -> Column:
        return (index["idx"] == "PRIMARY") | is_true(index["is_unique"])

    def to_ranked_struct(index: Column) -> Column:
        def is_narrower_unique_key(other: Column) -> Column:
            index_cols = index["cols"]
            other_cols = other["cols"]
            return (
                is_unique_key(other)
                & _is_subset(other_cols, index_cols)
                & ~_is_subset(index_cols, other_cols)
            )

        priority = (
            when(index["idx"] == "PRIMARY", _PRIMARY)
            .when(
                is_unique_key(index) & ~exists(indexes, is_narrower_unique_key), _UNIQUE
            )
            .otherwise(_PLAIN)
        )
        return struct(
            priority.alias("grade"),
            (-size(index["cols"])).alias("shortness"),
            index["idx"].alias("idx"),
            index["cols"].alias("cols"),
            index["idx_type"].eqNullSafe("FULLTEXT").alias("is_fulltext"),
        )

    return sort_array(transform(indexes, to_ranked_struct))


def _covers(other: Column, index: Column) -> Column:
    index_cols = index["cols"]
    other_cols = other["cols"]
    covers_columns = (
        when(
            index["is_fulltext"],
            _is_subset(index_cols, other_cols) & _is_subset(other_cols, index_cols),
        )
        .when(index["grade"] == _UNIQUE, index_cols == other_cols)
        .otherwise(index_cols == F.slice(other_cols, 1, size(index_cols)))
    )
    return (
        (other < index)
        & (other["is_fulltext"] == index["is_fulltext"])
        & covers_columns
    )


def _quote_identifier(name: Column | str) -> Column:
    return concat(lit("`"), replace(name, lit("`"), lit("``")), lit("`"))


def _build_fix_statement(shortens: Column) -> Column:
    index_name = _quote_identifier("index.idx")
    retained_cols = array_join(
        transform(F.slice("index.cols", 1, col("own_length")), _quote_identifier), ", "
    )
    add_index_clause = when(
        shortens, format_string(", ADD INDEX %s (%s)", index_name, retained_cols)
    ).otherwise("")
    return format_string(
        "ALTER TABLE %s.%s DROP INDEX %s%s;",
        _quote_identifier("db"),
        _quote_identifier("tbl"),
        index_name,
        add_index_clause,
    )


def find_redundant_indexes(catalog: DataFrame) -> DataFrame:
    """Find redundant indexes, each with a DDL ``statement`` that drops or shortens it.

    ``finding`` is ``exact`` or ``prefix`` for an index covered by another, and ``clustered`` for
    one that ends with the primary key, which InnoDB implicitly appends to every index.
    """
    valid_indexes = F.filter(
        "index_defs", lambda d: d["idx"].isNotNull() & (size(d["cols"]) > 0)
    )
    index = col("index")
    index_cols = col("index.cols")
    primary_key_cols = get(
        F.filter("indexes", lambda other: other["grade"] == _PRIMARY), 0
    )["cols"]
    candidates = with_computed_once(
        with_computed_once(
            catalog,
            indexes=bind(
                deduplicate_keep_first(valid_indexes, "idx"), _to_ranked_indexes
            ),
        ).withColumn("index", explode("indexes")),
        cover=get(F.filter("indexes", lambda other: _covers(other, index)), 0),
        own_length=size(index_cols) - array_size(primary_key_cols),
    )
    ends_with_primary_key = (
        (col("engine") == "InnoDB")
        & ~index["is_fulltext"]
        & (col("own_length") > 0)
        & (
            F.slice(
                index_cols, -array_size(primary_key_cols), array_size(primary_key_cols)
            )
            == primary_key_cols
        )
    )
    finding = (
        when(col("cover.shortness") == index["shortness"], "exact")
        .when(col("cover").isNotNull(), "prefix")
        .when(ends_with_primary_key, "clustered")
    )
    return candidates.where(finding.isNotNull()).select(
        *TABLE_KEY,
        "index.idx",
        finding.alias("finding"),
        fill_null("cover.idx", "PRIMARY").alias("duplicate_of"),
        _build_fix_statement(shortens=finding == "clustered").alias("statement"),
    )


def find_duplicate_foreign_keys(catalog: DataFrame) -> DataFrame:
    """Find foreign keys with the same columns and parent as one whose name sorts earlier."""

    def is_complete(fk: Column) -> Column:
        return all_of(
            fk[field].isNotNull()
            for field in ("fk", "cols", "parent_tbl", "parent_cols")
        )

    def normalize_foreign_key(fk: Column) -> Column:
        signature = struct(
            fk["parent_tbl"].alias("parent_tbl"),
            sort_array(fk["cols"]).alias("cols"),
            sort_array(fk["parent_cols"]).alias("parent_cols"),
        )
        return struct(fk["fk"].alias("fk"), signature.alias("link"))

    foreign_keys = transform(
        deduplicate_keep_first(F.filter("fk_defs", is_complete), "fk"),
        normalize_foreign_key,
    )
    canonical_name = array_min(
        F.filter("keys", lambda other: other["link"] == col("link"))["fk"]
    )
    return (
        with_computed_once(catalog, keys=foreign_keys)
        .select("*", inline("keys"))
        .select(
            *TABLE_KEY,
            "fk",
            canonical_name.alias("duplicate_of"),
            "link.parent_tbl",
            array_join("link.cols", ",").alias("key_columns"),
        )
        .where(col("fk") != col("duplicate_of"))
    )


def count_plan_accesses(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``accesses`` per table, ``group_cols`` and ``chosen`` and ``possible`` index sets."""

    def parse_index_names(column: str) -> Column:
        return array_remove(array_distinct(split(fill_null(column, ""), ",")), "")

    events_with_plans = events.where(
        col("db").isNotNull() & col("plan_rows").isNotNull()
    )
    return (
        deduplicate_events(events_with_plans, "server", "db", *group_cols, "plan_rows")
        .select("server", "db", *group_cols, inline("plan_rows"))
        .where(col("tbl").isNotNull())
        .groupBy(*TABLE_KEY, *group_cols, "chosen_keys", "possible_keys")
        .agg(count("*").alias("accesses"))
        .withColumns(
            {
                "chosen": parse_index_names("chosen_keys"),
                "possible": parse_index_names("possible_keys"),
            }
        )
        .drop("chosen_keys", "possible_keys")
    )


def index_usage(plan_accesses: DataFrame) -> DataFrame:
    """Compute use count, use share and rejected alternatives per query class and chosen index."""
    rejected_indexes = flatten(
        collect_set(sort_array(array_except("possible", "chosen")))
    )
    usage = (
        plan_accesses.withColumn("idx", explode("chosen"))
        .groupBy(*TABLE_KEY, "query_id", "idx")
        .agg(
            F.sum("accesses").alias("uses"),
            array_distinct(rejected_indexes).alias("others"),
        )
    )
    total_uses = F.sum("uses").over(Window.partitionBy(*TABLE_KEY, "query_id"))
    return usage.withColumns(
        {
            "use_share": col("uses") / total_uses,
            "alternatives": array_join(sort_array("others"), ","),
        }
    ).drop("others")


def index_alternatives(plan_accesses: DataFrame) -> DataFrame:
    """Count how often each index ``idx`` was chosen over each possible ``alternative``."""
    return (
        plan_accesses.withColumn("idx", explode("chosen"))
        .withColumn("alternative", explode(array_except("possible", "chosen")))
        .groupBy(*TABLE_KEY, "idx", "alternative")
        .agg(F.sum("accesses").alias("times_preferred"))
    )


def classify_index_roles(plan_accesses: DataFrame) -> DataFrame:
    """Classify each index referenced in query plans by how much the workload depends on it.

    ``role`` is ``required`` if some plan had no alternative, ``replaceable`` if every plan that
    chose it had one, and ``never_chosen`` if it was only ever a candidate.
    """

    def sum_accesses_if(condition: Column) -> Column:
        return F.sum(when(condition, col("accesses")).otherwise(0))

    is_chosen = array_contains("chosen", col("idx"))
    has_no_alternative = _is_subset(col("possible"), col("chosen"))
    counts = (
        plan_accesses.withColumn("idx", explode(array_union("chosen", "possible")))
        .groupBy(*TABLE_KEY, "idx")
        .agg(
            sum_accesses_if(is_chosen).alias("times_chosen"),
            sum_accesses_if(array_contains("possible", col("idx"))).alias(
                "times_possible"
            ),
            sum_accesses_if(is_chosen & has_no_alternative).alias("times_sole"),
        )
    )
    role = (
        when(col("times_sole") > 0, "required")
        .when(col("times_chosen") > 0, "replaceable")
        .otherwise("never_chosen")
    )
    return counts.withColumn("role", role)


def find_unused_indexes(catalog: DataFrame, plan_accesses: DataFrame) -> DataFrame:
    """Find indexes on queried tables that were never chosen by a plan, excluding ``_id_``."""
    queried_tables = plan_accesses.groupBy(*TABLE_KEY).agg(
        F.sum("accesses").alias("table_accesses")
    )
    return (
        catalog.select(
            *TABLE_KEY, explode(array_distinct("index_defs.idx")).alias("idx")
        )
        .where(col("idx") != "_id_")
        .join(queried_tables, list(TABLE_KEY))
        .join(classify_index_roles(plan_accesses), [*TABLE_KEY, "idx"], "left")
        .fillna(0, ["times_chosen", "times_possible"])
        .where(col("times_chosen") == 0)
        .select(*TABLE_KEY, "idx", "table_accesses", "times_possible")
    )
