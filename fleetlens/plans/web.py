"""Jobs that analyze the shop's search and product logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import web
from fleetlens.operators.rows import repartition_small_scan
from fleetlens.session import checkpoint, scratch_folder
from fleetlens.sinks.exports import write_csv
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.flat_files import read_csv
from fleetlens.sources.tables import SCHEMAS, load_table


def _load_web_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "web_log")


def keyword_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    separator: str = "\t",
    one_line_records: bool = False,
) -> DataFrame:
    """Load the log from delimited files and export searches and clicks per keyword as CSV.

    If no field spans multiple lines, set ``one_line_records`` to split large files across tasks.
    """
    if raw_dir is None:
        raw_dir = scratch_folder(spark, "web_log")
        write_csv(
            repartition_small_scan(_load_web_log(spark, data_dir), "hit_id"),
            raw_dir,
            sep=separator,
        )
    options = {"sep": separator, "multiLine": not one_line_records}
    log_df = read_csv(spark, raw_dir, SCHEMAS["web_log"], **options)
    funnel_df = checkpoint(web.compute_search_funnel(log_df))
    report_table = JobOutput(spark, out_dir).table("report")
    report_table.publish_files(partial(write_csv, funnel_df, quoteAll=True))
    return funnel_df


def keyword_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel per session to distinguish one user's repeat searches from broad demand."""
    session_hits_df = _load_web_log(spark, data_dir).dropna(subset=["session_id"])
    return web.compute_search_funnel(session_hits_df, ["keyword", "session_id"]).drop(
        "sessions"
    )


def keyword_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search conversions to tab views and product selections per keyword and product series."""
    return web.count_conversions(_load_web_log(spark, data_dir))


def click_attribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute product selections to search clicks in the same session and export them as CSV."""
    attributed_df = checkpoint(
        web.attribute_choices_to_clicks(_load_web_log(spark, data_dir))
    )
    JobOutput(spark, out_dir).table("report").publish_files(
        partial(write_csv, attributed_df)
    )
    return attributed_df


def top_talkers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top client addresses by hit count."""
    return web.rank_top_clients(_load_web_log(spark, data_dir), count)


def daily_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions and addresses per day and overall, in a single pass."""
    return web.estimate_visitors(_load_web_log(spark, data_dir))
