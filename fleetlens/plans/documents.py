"""Jobs that analyze a document store's profiler records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fleetlens.functions.columns import is_true
from fleetlens.operators.documents import build_document_digest, fingerprint_documents
from fleetlens.operators.paging import sort_and_limit
from fleetlens.operators.rows import observe_count, repartition_small_scan
from fleetlens.session import checkpoint, scratch_folder
from fleetlens.sinks.exports import write_json_lines
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.flat_files import read_json_lines
from fleetlens.sources.tables import SCHEMAS, load_table


def _load_profile_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        load_table(spark, data_dir, "profile_docs"), "profile_id"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each operation by its type, collection, and filter or sort fields."""
    fingerprinted = fingerprint_documents(_load_profile_docs(spark, data_dir)).where(
        "is_readable"
    )
    return fingerprinted.select("profile_id", "operation", "collection", "fingerprint")


def document_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    skip_collection: str = "system.profile",
    sort_by: str = "class_rank",
    limit: int | None = None,
) -> DataFrame:
    """Aggregate a JSON Lines profiler export by query fingerprint and write a JSON report.

    ``sort_by`` is a comma-separated list of sort columns; prefix one with ``-`` to sort descending.
    """
    output = JobOutput(spark, out_dir)
    if raw_dir is None:
        raw_dir = scratch_folder(spark, "profiler")
        write_json_lines(_load_profile_docs(spark, data_dir), raw_dir)
    fingerprinted = fingerprint_documents(
        read_json_lines(spark, raw_dir, SCHEMAS["profile_docs"])
    )
    fingerprinted, count_unreadable = observe_count(fingerprinted, ~col("is_readable"))
    filtered = fingerprinted.where(
        col("is_readable") & ~is_true(col("ns").endswith(skip_collection))
    )
    digest = sort_and_limit(
        checkpoint(build_document_digest(filtered)), f"{sort_by},class_rank", limit
    )

    key_columns = ("db", "fingerprint", "class_rank")
    latency_columns = [name for name in digest.columns if name.endswith("_ms")]
    report = digest.select(
        *key_columns,
        struct(*latency_columns).alias("latency"),
        struct(*digest.drop(*key_columns, *latency_columns).columns).alias("activity"),
    )
    output.table("report").publish_files(partial(write_json_lines, report))
    output.report(unreadable_records=count_unreadable())
    return digest
