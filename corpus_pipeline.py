"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input schema, so extra columns pass through regardless of their names.
Every stage processes the full text and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import credentials, jobs, mixing, near_duplicates, pieces, toxicity
from fleetlens.llm.tables import load_corpus_table
from fleetlens.session import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts count as non-toxic. Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, jobs.fit_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of documents sharing 80% of their five-word shingles.

    Duplicate rows are deduplicated too. Documents with no words or a null id are not clustered and
    are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped; null text stays null."""
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match round-robin source weights of 1, 2 and 3.

    A null source sorts last, duplicate rows count separately, and documents with no words are
    dropped.
    """
    return mixing.mix_documents(docs, mixing.assign_round_robin_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ids: null for null text and an empty array for empty text."""
    return pieces.encode_documents(docs, pieces.load_model()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output under ``out_dir``.

    ``out_dir`` defaults to a new scratch directory on shared storage. Each stage reads the previous
    output back from Parquet, so losing an executor only reruns its tasks in the current stage.
    """
    out_dir = out_dir or scratch_folder(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
