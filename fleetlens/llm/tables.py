"""Corpus tables, each stored at ``<data_dir>/<name>.parquet``.

* ``documents``: doc_id, text, lang, source, n_chars
* ``labels``: doc_id, quality, toxic; annotations for a subset of the documents
* ``conversations``: conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import filesystem
from fleetlens.sources.tables import get_table_path

_ROW_GROUP_BYTES = 128 * 2**20


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning a single small file to use all cores, not just one task."""
    path = get_table_path(data_dir, name)
    df = spark.read.parquet(path)
    if (
        filesystem.is_directory(spark, path)
        or filesystem.file_size(spark, path) > _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)
