"""Test the corpus pipeline end to end. The insults and the password are synthetic."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, lit

import corpus_pipeline
from fleetlens.llm import pieces
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def run_pipeline_stages(spark, data_dir, docs, labels):
    """Run the pipeline and return the output DataFrame written by each stage."""
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {n: generate_prose(n, 120) for n in range(40)}
    toxic = {
        n: f"{generate_prose(n, 120)} grobbler snarfwit grobbler" for n in range(40, 60)
    }
    duplicates = {60: clean[0], 61: f"{clean[1]} again"}
    edge_cases = {
        62: f"{generate_prose(62, 50)} password=made-up-for-the-test",
        63: generate_prose(63, 60_000),
    }
    edge_cases |= dict(enumerate(EDGE_CASE_TEXTS, 70)) | {None: generate_prose(99, 30)}
    texts = [*(clean | toxic | duplicates | edge_cases).items(), (2, clean[2])]
    rows = [
        (n, text, None, ["a", "b", None][i % 3], None)
        for i, (n, text) in enumerate(texts)
    ]
    conflicting_cols = dict.fromkeys(
        ["toxic", "kept", "findings", "size", "n_tokens"], lit("own")
    )
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(conflicting_cols)
    labels = [(n, None, int(n in toxic)) for n in range(5, 55)]

    *stages, encoded = run_pipeline_stages(spark, tmp_path, docs, labels)
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    non_toxic, deduplicated, redacted, mixed = (
        df.select("doc_id", "text").collect() for df in stages
    )
    assert Counter(map(tuple, non_toxic)) == Counter(
        row for row in texts if row[0] not in toxic
    )
    assert Counter(map(tuple, deduplicated)) == Counter((clean | edge_cases).items())
    assert dict(redacted) == clean | edge_cases | {
        62: f"{generate_prose(62, 50)} [REDACTED]"
    }
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in output)
        for output in (redacted, mixed)
    )
    assert abs(words_before - words_after) <= 2 and max(Counter(mixed).values()) == 3
    decoded = encoded.select(
        "doc_id", pieces.decode(col("token_ids"), pieces.load_model())
    )
    assert Counter(decoded.collect()) == Counter(mixed)


def test_empty_corpus_produces_empty_outputs(spark, documents, tmp_path):
    assert all(
        stage.isEmpty()
        for stage in run_pipeline_stages(spark, tmp_path, documents([]), [])
    )
