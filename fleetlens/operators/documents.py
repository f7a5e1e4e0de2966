"""Fingerprints and digests for document store profiler records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    json_object_keys,
    lit,
    regexp_extract,
    sort_array,
    stddev_pop,
    substring_index,
    try_divide,
    try_parse_json,
    upper,
    when,
)

from fleetlens.functions.columns import null_if_empty, fill_null
from fleetlens.functions.json_values import (
    get_json_field,
    extract_json_keys,
    string_member,
    with_json_object,
)
from fleetlens.functions.times import seconds_between
from fleetlens.operators.ordered import (
    Ordering,
    running_row_number,
    with_running_measures,
)
from fleetlens.operators.quantiles import (
    compute_exact_quantiles,
    interpolated_quantile,
    nearest_rank_quantile,
)
from fleetlens.operators.rows import with_computed_once
from fleetlens.session import checkpoint

_OPS_WITH_KEYS = ("query", "update", "remove", "command")
_COMMANDS_WITHOUT_KEYS = ("explain", "geoNear", "drop", "createIndexes")
_FIRST_STRING_VALUE = r'(?s)\A\s*\{\s*"(?:[^"\\]++|\\.)*+"\s*:\s*("(?:[^"\\]++|\\.)*+")'


def _field_names_at(*paths: str) -> Column:
    return concat(*[extract_json_keys(get_json_field("body", path)) for path in paths])


def _filter_field_names() -> Column:
    """Return the names of the fields that an operation filters or sorts on."""
    is_write_command = (
        col("op").isin("update", "remove") & col("command_json").isNotNull()
    )
    query_filter = coalesce(
        when(is_write_command, get_json_field("body", "$.q")),
        get_json_field("body", "$.query"),
        get_json_field("body", "$.filter"),
        when(col("members") != array(lit("find")), col("body")),
    )
    return concat(
        extract_json_keys(query_filter), _field_names_at("$.sort", "$.orderby")
    )


def _format_query_keys() -> Column:
    command = col("command")
    distinct_field = when(command == "distinct", string_member("body", "$.key"))
    key_names = (
        when(command.isin(*_COMMANDS_WITHOUT_KEYS), None)
        .when(command == "group", _field_names_at("$.group.key", "$.group.cond"))
        .when(command == "aggregate", _field_names_at("$.pipeline"))
        .when(
            col("op").isin(*_OPS_WITH_KEYS),
            array_append(_filter_field_names(), distinct_field),
        )
    )
    field_names = F.filter(key_names, lambda name: ~name.startswith("$"))
    return array_join(sort_array(array_distinct(field_names)), ",")


def fingerprint_documents(records: DataFrame) -> DataFrame:
    """Add ``operation``, ``collection`` and a ``fingerprint`` such as ``FIND users age,name``.

    If the query is not a JSON object, ``is_readable`` is false and the fingerprint is null.
    """
    json_text = coalesce("command_json", "query_json", lit("{}"))
    parsed = with_computed_once(
        with_json_object(records, json_text, "body"),
        members=json_object_keys(json_text),
    )
    command = col("command")
    operation = coalesce(command, when(col("op") == "query", "find"), "op", lit(""))
    first_value = try_parse_json(
        regexp_extract(json_text, _FIRST_STRING_VALUE, 1)
    ).cast("string")
    collection = (
        when(command == "group", string_member("body", "$.group.ns"))
        .when(command.isNotNull(), first_value)
        .otherwise(regexp_extract("ns", r"(?s)\.(.*)", 1))
    )
    fingerprint = concat_ws(
        " ", *[null_if_empty(part) for part in ("operation", "collection", "keys")]
    )
    return (
        parsed.withColumn("command", when(col("op") == "command", get("members", 0)))
        .withColumns(
            {
                "operation": upper(operation),
                "collection": fill_null(collection, ""),
                "keys": _format_query_keys(),
            }
        )
        .withColumn("is_readable", col("body").isNotNull())
        .withColumn("fingerprint", when(col("is_readable"), fingerprint))
        .drop("body", "members", "command", "keys")
    )


def build_document_digest(fingerprinted: DataFrame) -> DataFrame:
    """Aggregate records per database and fingerprint, ranked by descending call count."""
    group_cols = ["db", "fingerprint"]
    db = when(col("operation") != "EXPLAIN", substring_index("ns", ".", 1))
    records = checkpoint(
        fingerprinted.select(
            fill_null(db, "").alias("db"),
            "fingerprint",
            "ts",
            fill_null("millis", 0).alias("millis"),
            fill_null("nreturned", 0).alias("returned"),
            when(col("docs_examined") > 0, col("docs_examined")).alias("examined"),
            (col("plan_summary") == "COLLSCAN").alias("is_scan"),
        )
    )
    examined_ratio = when(F.sum("returned") > 0, F.sum("examined") / F.sum("returned"))
    totals = records.groupBy(*group_cols).agg(
        count("*").alias("calls"),
        F.sum("millis").alias("total_ms"),
        F.max("millis").alias("max_ms"),
        stddev_pop("millis").alias("stddev_ms"),
        fill_null(avg("examined"), 0.0).alias("mean_examined"),
        fill_null(examined_ratio, 0.0).alias("examined_ratio"),
        count_if("is_scan").alias("collection_scans"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    quantiles = {
        "median_ms": interpolated_quantile(50),
        "p95_ms": nearest_rank_quantile(95),
        "p99_ms": nearest_rank_quantile(99),
    }
    digest = totals.join(
        compute_exact_quantiles(records, group_cols, "millis", quantiles), group_cols
    )
    elapsed_seconds = records.select(seconds_between(F.min("ts"), F.max("ts"))).scalar()
    ordering = Ordering([], [col("calls").desc(), *group_cols])
    return with_running_measures(
        digest, ordering, class_rank=running_row_number()
    ).select(
        *group_cols,
        "class_rank",
        "calls",
        try_divide("calls", elapsed_seconds).alias("qps"),
        "total_ms",
        "max_ms",
        "median_ms",
        "stddev_ms",
        "p95_ms",
        "p99_ms",
        "mean_examined",
        "examined_ratio",
        "collection_scans",
        "first_seen",
        "last_seen",
    )
