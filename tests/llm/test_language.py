"""Tests for training and inference of the byte-level language identification model."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetlens.llm import jobs, language
from fleetlens.llm.sampling import balanced_sample
from tests.llm.corpus import collect_by_doc_id, generate_prose
from tests.support import distinct_rows

SMALL_NETWORK_SHAPE = language.NetworkConfig(steps=120)


def generate_cyrillic_prose(seed, n_words):
    return generate_prose(seed, n_words).translate(
        str.maketrans("bdklmnprstaeioux", "бдклмнпрстаеиоух")
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(generate_prose(n, 60), "latin") for n in range(20)] + [
        (generate_cyrillic_prose(n, 60), "cyr") for n in (1, 2)
    ]
    rows += [(None, "null"), ("123", "digits"), (generate_prose(1, 9), None)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = [rng.normal(size=(width, 256, 3)) for width in (1, 3)]
    model = language.LanguageModel(
        "ab", 12, filter_banks, rng.normal(size=(6, 2)), np.zeros(2)
    )
    windows = rng.integers(0, 256, (5, 12), np.uint8)
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(
        [*filter_banks, model.output, model.bias], model.gradients(windows, labels)
    ):
        base_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=param.shape)
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    examples, documents
):
    model = language.train_language_model(examples, SMALL_NETWORK_SHAPE)
    assert model.languages == ["cyr", "latin"]
    texts = [
        None,
        "",
        "42 ² ...",
        "BAL",
        generate_prose(30, 2000) + generate_cyrillic_prose(31, 5000),
        "1 " * 999 + "дом",
    ]
    rows = collect_by_doc_id(language.identify_language(documents(texts), model))
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "latin",
        "cyr",
        "cyr",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_training_is_independent_of_partitioning(examples):
    model_a, model_b = (
        language.train_language_model(examples.repartition(n), SMALL_NETWORK_SHAPE)
        for n in (1, 5)
    )
    assert np.array_equal(model_a.output, model_b.output)


def test_empty_training_set_predicts_undetermined(examples, documents):
    model = language.train_language_model(examples.limit(0))
    assert (
        language.identify_language(documents(["words"]), model).first().lang_pred
        == "und"
    )


def test_balanced_sample_is_bounded_and_keeps_rare_classes(spark):
    df = spark.range(50_000).withColumn("kind", (col("id") < 30).cast("int"))
    sample = balanced_sample(df, "kind", col("id"), 400).collect()
    assert len(sample) <= 400 and sum(row.kind for row in sample) == 30
    assert sum(row.sample_weight for row in sample) == pytest.approx(50_000, rel=0.25)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_labels = {
        doc.doc_id: doc.lang for doc in distinct_rows(sample_dir, "documents")
    }
    rows = jobs.language_report(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and sum(is_correct) >= 0.97 * len(is_correct)
