"""Test ordinal toxicity scoring on held-out documents. The insults are synthetic."""

from __future__ import annotations

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fleetlens.llm import jobs, toxicity
from tests.llm.corpus import collect_by_doc_id, generate_prose
from tests.support import distinct_rows

LABELS_SCHEMA = "doc_id bigint, grade int"
INSULTS = ["Grobbler", "snarfwit", "zümpel"]
GRADES = [0, 0, 0, 1, 2, 3] * 60


@pytest.fixture(scope="module")
def docs(documents):
    rng = random.Random(9)
    insults = [rng.choices(INSULTS, k=(0, 3, 12, 40)[grade]) for grade in GRADES]
    return documents(
        [
            f"{generate_prose(n, 150)} “{'! '.join(terms)}”"
            for n, terms in enumerate(insults)
        ]
    )


def test_ordinal_labels_produce_ordered_severities(spark, docs):
    labels = spark.createDataFrame(list(enumerate(GRADES))[:240], LABELS_SCHEMA)
    model = toxicity.train_toxicity_model(docs, labels)
    assert len(model.thresholds) == 3 and np.all(np.diff(model.thresholds) > 0)
    held_out = collect_by_doc_id(toxicity.score_toxicity(docs, model))[240:]
    assert [row.grade for row in held_out] == GRADES[240:]
    assert all(abs(row.severity - row.grade) < 0.5 for row in held_out)
    assert all(row.toxic == (row.grade > 0) for row in held_out)


def test_binary_labels_are_refined_by_toxic_term_density(spark, docs, documents):
    rows = [(n, min(grade, 1)) for n, grade in enumerate(GRADES[:240])]
    invalid_rows = [(3, 0), (None, 1), (0, None), (10**9, 1)]
    labels = spark.createDataFrame(rows + invalid_rows, LABELS_SCHEMA)
    model = toxicity.train_toxicity_model(docs.union(docs), labels)
    assert model.grades.tolist() == [0, 1, 2]
    scored = collect_by_doc_id(toxicity.score_toxicity(docs, model))[240:]
    means = [
        mean(row.severity for row in scored if GRADES[row.doc_id] == n)
        for n in range(4)
    ]
    assert means == sorted(means) and means[0] < 0.1 < 1.9 < means[3]
    texts = [
        None,
        "",
        generate_prose(1, 9000),
        generate_prose(1, 9000) + " grobblers" * 150,
    ]
    assert [
        row.doc_id
        for row in collect_by_doc_id(toxicity.drop_toxic(documents(texts), model))
    ] == [0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(0, 0), (1, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, docs, rows):
    model = toxicity.train_toxicity_model(
        docs, spark.createDataFrame(rows, LABELS_SCHEMA)
    )
    scored_df = toxicity.score_toxicity(docs, model).select(
        "severity", "p_toxic", "grade", "toxic"
    )
    assert scored_df.distinct().collect() == [(0, 0, 0, False)]


def test_recall_and_false_positive_rate_on_held_out_sample(spark, locate):
    data_dir = locate("sf0.1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumnRenamed(
        "toxic", "grade"
    )
    is_held_out = col("doc_id") % 5 == 0
    model = toxicity.train_toxicity_model(docs, labels.where(~is_held_out))
    predictions = toxicity.score_toxicity(docs.where(is_held_out), model).select(
        "doc_id", "toxic"
    )
    rates_df = (
        predictions.join(labels, "doc_id")
        .groupBy("grade")
        .agg(avg(col("toxic").cast("int")))
    )
    flag_rate_by_grade = dict(rates_df.collect())
    assert flag_rate_by_grade[1] >= 0.85 and flag_rate_by_grade[0] <= 0.01


def test_report_covers_all_documents_and_matches_labels(spark, sample_dir):
    predictions = dict(
        jobs.toxicity_report(spark, sample_dir).select("doc_id", "toxic").collect()
    )
    matches = [
        predictions[label.doc_id] == label.toxic
        for label in distinct_rows(sample_dir, "labels")
    ]
    assert len(predictions) == len(distinct_rows(sample_dir, "documents"))
    assert sum(matches) >= 0.98 * len(matches)
