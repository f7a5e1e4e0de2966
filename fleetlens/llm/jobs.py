"""Corpus-level report jobs. Each takes a Spark session and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fleetlens.functions.columns import is_true
from fleetlens.llm import (
    credentials,
    language,
    licenses,
    mixing,
    pieces,
    quality,
    toxicity,
)
from fleetlens.llm.chat import format_conversations, parse_markdown_parts
from fleetlens.llm.fingerprints import fingerprint_documents, to_hex
from fleetlens.llm.license_rules import LICENSE_RULES, COMMON_PHRASE_RULES
from fleetlens.llm.minhash import MinHashSimilarity
from fleetlens.llm.near_duplicates import find_near_duplicate_groups
from fleetlens.llm.tables import load_corpus_table
from fleetlens.sources.tables import load_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line and flag whether it passes the quality filters."""
    return quality.clean_documents(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_share",
        array_join("broken_rules", ",").alias("broken_rules"),
        "clean_text",
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that they round-trip."""
    encoded_df = pieces.encode_documents(
        load_corpus_table(spark, data_dir), pieces.load_model(model_path)
    )
    return encoded_df.select("doc_id", "n_tokens", "round_trips", "token_ids")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans as ``kind:start:end``, without exposing the values.

    Strong-rule findings are also counted by kind, and their spans are hashed into ``base_sha256``.
    """
    strong_kinds = [rule.kind for rule in credentials.STRONG_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return credentials.find_secrets(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size(array_distinct("findings.credential"))
        .cast("bigint")
        .alias("n_credentials"),
    )


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    fingerprinted_df = fingerprint_documents(load_corpus_table(spark, data_dir))
    return fingerprinted_df.select(
        "doc_id", to_hex(col("fingerprint")).alias("fingerprint")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with its loss mask and attachments."""
    turns = load_table(spark, data_dir, "conversations")
    return format_conversations(turns.withColumn("parts", parse_markdown_parts("text")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document.

    Common-phrase matches are counted, located and labeled even when a more specific rule
    supersedes them.
    """
    common_rule_ids = [LICENSE_RULES.index(rule) for rule in COMMON_PHRASE_RULES]
    common_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(common_rule_ids)
    )
    all_labels = array_sort(array_union("licenses", common_matches["label"]))
    return licenses.scan_licenses(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(common_matches).cast("bigint").alias("n_base"),
        array_min(common_matches["first_word"]).alias("first_word"),
        array_max(common_matches["first_word"]).alias("last_word"),
        array_join(licenses.distinct_labels(common_matches), ",").alias("base_labels"),
        array_join(all_labels, ",").alias("labels"),
        "score",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    is_held_out = is_true(crc32(col("doc_id").cast("string")) % 3 == 1)
    model = language.train_language_model(
        load_table(spark, data_dir, "documents").where(~is_held_out)
    )
    return language.identify_language(load_corpus_table(spark, data_dir), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix with source weights of 1, 2 and 3 assigned round-robin."""
    docs = load_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labeled documents in ``data_dir``."""
    labels = load_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return toxicity.train_toxicity_model(
        load_table(spark, data_dir, "documents"), labels
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag whether it is toxic."""
    model = fit_toxicity(spark, data_dir)
    return toxicity.score_toxicity(load_corpus_table(spark, data_dir), model).select(
        "doc_id", "toxic", "severity", "p_toxic", "grade"
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicate_groups(
        load_corpus_table(spark, data_dir), MinHashSimilarity(shingle_words)
    )


REPORTS = (
    quality_report,
    toxicity_report,
    language_report,
    secret_report,
    license_report,
    paragraph_fingerprints,
    near_duplicate_report,
    source_mix,
    chat_transcripts,
    piece_encoding,
)
