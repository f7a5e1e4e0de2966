"""Search funnels and traffic summaries over an e-commerce access log.

Join inputs are deduplicated first and every join is an equi-join, so a crawler session never
produces a cross product of its clicks and its other hits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    trim,
    try_divide,
    when,
    xxhash64,
)

from fleetlens.functions.columns import fill_null
from fleetlens.operators.paging import paginate
from fleetlens.operators.skew import join_skewed
from fleetlens.session import checkpoint

# 2^14 registers keep the standard error under 1%.
_HLL_LG_CONFIG_K = 14


def _extract_searches(log: DataFrame) -> DataFrame:
    hits = log.where(col("log_type") == "search")
    return hits.withColumn("keyword", lower(trim("keyword"))).where(
        col("keyword") != ""
    )


def _distinct_session_hits(
    log: DataFrame, log_type: str, *columns: Column | str
) -> DataFrame:
    """Return the distinct, non-null combinations of session and ``columns`` for a ``log_type``."""
    hits = log.where(col("log_type") == log_type)
    return hits.select("session_id", *columns).dropna().distinct()


def compute_search_funnel(
    log: DataFrame, by: Sequence[str] = ("keyword",)
) -> DataFrame:
    """Count searches, misses, clicks and sessions. Keywords are trimmed and lowercased."""
    status = col("status")
    return (
        _extract_searches(log)
        .groupBy(*by)
        .agg(
            count_if(status.isin("Hit", "NotFound")).alias("searches"),
            count_if(status == "NotFound").alias("not_found"),
            count_if(status == "LinkCtg").alias("category_clicks"),
            count_if(status == "Link").alias("link_clicks"),
            count_distinct("session_id").alias("sessions"),
        )
        .withColumn("click_rate", try_divide("link_clicks", "searches"))
    )


def count_conversions(log: DataFrame) -> DataFrame:
    """Count the pages that led to a product choice and the tabs viewed, per keyword and series."""
    keys = ["keyword", "series_code"]
    log_type = col("log_type")
    # Use one join key per log type, so a single join matches choices by URL and tabs by series.
    join_key_by_type = create_map(
        lit("code_fix"), "url", lit("detail_tab"), "series_code"
    )
    visits = (
        _extract_searches(log)
        .where(col("series_code") != "")
        .select(
            *keys, "session_id", explode(join_key_by_type).alias("log_type", "clue")
        )
    )
    is_choice = log_type == "code_fix"
    referer = col("referer_url")
    product_events = log.where(log_type.isin("code_fix", "detail_tab")).select(
        "session_id",
        "log_type",
        when(is_choice, referer).otherwise(col("series_code")).alias("clue"),
        when(is_choice, referer).otherwise(col("tab_name")).alias("found"),
    )
    counts = (
        visits.distinct()
        .join(
            product_events.dropna().distinct(),
            ["session_id", "log_type", "clue"],
            "left",
        )
        .select(*keys, "log_type", "found")
        .distinct()
        .groupBy(*keys)
        .agg(
            count(when(is_choice, col("found"))).alias("converting_urls"),
            count(when(~is_choice, col("found"))).alias("tabs_viewed"),
        )
    )
    return join_skewed(counts, compute_search_funnel(log), ["keyword"]).select(
        *keys, "searches", "link_clicks", "converting_urls", "tabs_viewed"
    )


def attribute_choices_to_clicks(log: DataFrame) -> DataFrame:
    """Count the search clicks that led to each chosen product in the same session.

    A choice is attributed to a click if it is in the same series or was made on the clicked page.
    """
    clicks = (
        _extract_searches(log)
        .where((col("status") == "Link") & col("session_id").isNotNull())
        .groupBy("session_id", "keyword", "series_code", col("link_url").alias("page"))
        .agg(count("*").alias("clicks"))
    )
    series_choices = _distinct_session_hits(
        log, "code_fix", "series_code", "product_code"
    )
    page_choices = _distinct_session_hits(
        log, "code_fix", col("referer_url").alias("page"), "product_code"
    ).join(
        _distinct_session_hits(log, "detail_tab", col("url").alias("page")),
        ["session_id", "page"],
        "left_semi",
    )
    # Aggregate clicks across pages before joining on series, and count a page match only if there
    # is no series match. This avoids a cross product of a session's pages and products.
    series_clicks = clicks.groupBy("session_id", "keyword", "series_code").agg(
        F.sum("clicks").alias("clicks")
    )
    page_only_matches = clicks.join(page_choices, ["session_id", "page"]).join(
        series_choices, series_choices.columns, "left_anti"
    )
    return (
        series_clicks.join(series_choices, ["session_id", "series_code"])
        .unionByName(page_only_matches.drop("page"))
        .groupBy(
            "keyword", fill_null("series_code", "").alias("series_code"), "product_code"
        )
        .agg(
            F.sum("clicks").alias("click_count"),
            count_distinct("session_id").alias("sessions"),
        )
    )


def rank_top_clients(log: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` IP addresses by hit count."""
    hits = log.where(col("ip").isNotNull())
    clients = hits.groupBy("ip").agg(
        count("*").alias("hits"), count_distinct("session_id").alias("sessions")
    )
    hit_share = col("hits") / hits.select(count("*")).scalar()
    return paginate(clients, [col("hits").desc(), "ip"], top_n, "talker_rank").select(
        "ip", "talker_rank", "hits", hit_share.alias("hit_share"), "sessions"
    )


def estimate_visitors(log: DataFrame) -> DataFrame:
    """Estimate distinct sessions and IPs per day, and overall by merging the daily HLL sketches."""
    metric_cols = {"sessions": "session_id", "addresses": "ip"}

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    daily = log.groupBy(
        col("access_ts").cast("date").cast("string").alias("period")
    ).agg(
        count("*").alias("hits"),
        *[build_sketch(metric_cols[name]).alias(name) for name in metric_cols],
    )
    daily = checkpoint(daily)
    overall = daily.agg(
        lit("all"),
        fill_null(F.sum("hits"), 0),
        *[hll_union_agg(name) for name in metric_cols],
    )
    return daily.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in metric_cols}
    )
