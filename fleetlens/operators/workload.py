"""Workload analyses beyond the query digest: tables, attributes, runs, routes and risks.

Functions that take raw query events deduplicate redeliveries, so each event is counted once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    regexp_extract,
    size,
    struct,
    upper,
    when,
)

from fleetlens.functions.columns import (
    is_finite,
    deduplicate_keep_last,
    lookup,
    true_condition_names,
    fill_null,
)
from fleetlens.functions.sql_text import (
    strip_strings_and_comments,
    statement_label,
    extract_table_names,
)
from fleetlens.operators.digest import (
    build_cost_digest,
    deduplicate_events,
    filter_timed_events,
    with_query_class,
)
from fleetlens.operators.ordered import (
    Ordering,
    running_row_number,
    with_run_numbers,
    with_running_measures,
)
from fleetlens.operators.rows import with_computed_once
from fleetlens.operators.skew import with_group_totals
from fleetlens.rules.statements import Route


def _finite_query_time() -> Column:
    return when(is_finite("query_time"), col("query_time")).alias("query_time")


def aggregate_by_label(events: DataFrame) -> DataFrame:
    """Aggregate call count and total query time by statement label (verbs and tables)."""
    labelled = deduplicate_events(
        filter_timed_events(events), statement_label("arg").alias("label"), "query_time"
    )
    return labelled.groupBy("label").agg(
        count("*").alias("calls"), F.sum("query_time").alias("total_time")
    )


def aggregate_cost_by_table(events: DataFrame) -> DataFrame:
    """Aggregate cost by table, attributing an event's full cost to every table it references."""
    tables = array_distinct(
        extract_table_names(strip_strings_and_comments("arg"))
    ).alias("tables")
    deduplicated = deduplicate_events(
        filter_timed_events(events), tables, "query_time", "rows_examined"
    )
    table_refs = deduplicated.withColumn("table_name", explode_outer("tables"))
    return build_cost_digest(
        table_refs.where(col("table_name").isNotNull()), ["table_name"]
    )


def extract_data_flows(events: DataFrame) -> DataFrame:
    """Count statements per server, verb, ``target_table`` and list of distinct ``sources``.

    A write's first table is its target and the others are its sources; a read has target ``''``.
    """
    verb = regexp_extract(
        "code", r"(?i)\A\s*(select|insert|replace|update|delete)\b", 1
    )
    parsed = with_computed_once(
        events.withColumn("code", strip_strings_and_comments("arg")),
        verb=upper(verb),
        tables=extract_table_names("code"),
    ).where((col("verb") != "") & (size("tables") > 0))
    is_read = col("verb") == "SELECT"
    sources = F.slice("tables", when(is_read, 1).otherwise(2), size("tables"))
    return (
        deduplicate_events(parsed, "server", "verb", "tables")
        .groupBy(
            "server",
            "verb",
            when(is_read, "").otherwise(get("tables", 0)).alias("target_table"),
            array_distinct(sources).alias("sources"),
        )
        .agg(count("*").alias("statements"))
    )


def build_lineage_edges(flows: DataFrame) -> DataFrame:
    """Build table lineage edges from the output of :func:`extract_data_flows`.

    A write that reads no table has source ``''``.
    """
    return (
        flows.withColumn("source", explode_outer("sources"))
        .groupBy(fill_null("source", "").alias("source_table"), "target_table", "verb")
        .agg(
            F.sum("statements").alias("statements"),
            count_distinct("server").alias("servers"),
        )
    )


def table_accesses(flows: DataFrame) -> DataFrame:
    """Count reads and writes per table from the output of :func:`extract_data_flows`."""
    reads = flows.select(
        explode("sources").alias("table_name"), col("statements").alias("r")
    )
    writes = flows.where(col("target_table") != "").select(
        col("target_table").alias("table_name"), col("statements").alias("w")
    )
    return (
        reads.unionByName(writes, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            fill_null(F.sum("r"), 0).alias("reads"),
            fill_null(F.sum("w"), 0).alias("writes"),
        )
    )


def count_attribute_values(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts per query class for ``columns`` and for the entries of ``attrs``."""
    column_attrs = [
        struct(lit(name).alias("attr"), col(name).alias("val")) for name in columns
    ]
    non_null_attrs = F.filter(
        concat(array(*column_attrs), coalesce("attrs", array())),
        lambda entry: entry["attr"].isNotNull() & entry["val"].isNotNull(),
    )
    counts = (
        deduplicate_events(with_query_class(events), "query_id", *columns, "attrs")
        .select("query_id", inline(deduplicate_keep_last(non_null_attrs, "attr")))
        .groupBy("query_id", "attr", "val")
        .agg(count("*").alias("events"))
    )
    return (
        with_group_totals(counts, ["query_id", "attr"], overall=F.sum("events"))
        .withColumn("value_pct", 100 * col("events") / col("overall"))
        .drop("overall")
    )


def collapse_event_runs(events: DataFrame) -> DataFrame:
    """Collapse each server's consecutive events of the same query class into a numbered run."""
    timestamped = with_query_class(events.where(col("ts").isNotNull()))
    deduplicated = deduplicate_events(
        timestamped, "server", "ts", "query_id", _finite_query_time()
    )
    runs = with_run_numbers(
        deduplicated, Ordering(["server"], ["ts", "event_id"]), ["query_id"]
    )
    return runs.groupBy("server", "run_no", "query_id").agg(
        count("*").alias("calls"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("query_time").alias("total_time"),
        F.min("query_time").alias("min_time"),
        F.max("query_time").alias("max_time"),
    )


def aggregate_load_by_route(events: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Assign each query to its first matching route and aggregate load by server and route."""
    matches = [
        when(col("arg").rlike(rf"(?id)\A(?:{r.pattern})"), r.rule_id) for r in routes
    ]
    queries = events.where((col("cmd") == "Query") & col("arg").isNotNull())
    first_match = coalesce(*matches).alias("rule_id")
    routed = deduplicate_events(queries, "server", first_match, _finite_query_time())
    route_load = routed.groupBy("server", "rule_id").agg(
        count("*").alias("calls"),
        fill_null(F.sum("query_time"), 0.0).alias("total_time"),
    )
    cache_ttls = {route.rule_id: route.cache_ttl_ms for route in routes}
    return route_load.select(
        "server",
        "rule_id",
        lookup({route.rule_id: route.hostgroup for route in routes}, "rule_id").alias(
            "hostgroup"
        ),
        lookup(cache_ttls, "rule_id").cast("int").alias("cache_ttl_ms"),
        "calls",
        "total_time",
    )


def flag_statements(events: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per event and ``risk_kind`` whose pattern matches the event's fingerprint."""
    risk_kinds = true_condition_names(
        {kind: col("fingerprint").rlike(p) for kind, p in patterns.items()}
    )
    flagged = with_query_class(events).withColumn("risk_kind", explode(risk_kinds))
    return deduplicate_events(
        flagged, "risk_kind", "server", "ts", "user_name", "host", "fingerprint"
    )


def compute_statement_counters(
    events: DataFrame, max_examined_per_sent: int = 100
) -> DataFrame:
    """Rank each database's query classes by total time and compute poor query plan indicators."""

    def has_flag(name: str) -> Column:
        return exists(
            "attrs", lambda a: (a["attr"] == name) & (a["val"] == "Yes")
        ).alias(name)

    statements = deduplicate_events(
        with_query_class(filter_timed_events(events).where(col("db").isNotNull())),
        "db",
        "query_id",
        "query_time",
        fill_null("rows_sent", 0).alias("sent"),
        fill_null("rows_examined", 0).alias("examined"),
        has_flag("Full_scan"),
        has_flag("Tmp_table_on_disk"),
    )
    total_sent = F.sum("sent")
    total_examined = F.sum("examined")
    measures = {
        "calls": count("*"),
        "total_s": F.sum("query_time"),
        "mean_ms": avg("query_time") * 1000,
        "examined_per_call": avg("examined"),
        "full_scans": count_if("Full_scan"),
        "disk_temp_tables": count_if("Tmp_table_on_disk"),
        "poor_index": (total_sent > 0)
        & (total_examined > max_examined_per_sent * total_sent),
    }
    counters = statements.groupBy("db", "query_id").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    ordering = Ordering(["db"], [F.round("total_s", 6).desc(), "query_id"])
    ranked = with_running_measures(counters, ordering, time_rank=running_row_number())
    return ranked.select("db", "query_id", "time_rank", *measures)
