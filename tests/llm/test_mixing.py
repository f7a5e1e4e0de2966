"""Tests for source mixing: per-source targets, word budgets and document truncation."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from fleetlens.llm import jobs, mixing
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose, split_words
from tests.support import assert_same_rows, distinct_rows, group_by_key


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, capped_targets = {
        source: 1 + i % 3 for i, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()),
            sum(uncapped_weights.values()),
        )
        over_cap = [
            source
            for source in uncapped_weights
            if words_per_weight * uncapped_weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in over_cap
        }


def assert_exact_plan(plan_rows, source_text_pairs):
    sizes = Counter()
    for source, text in source_text_pairs:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    assert len(plan_rows) == len(source_text_pairs)
    for source, rows in group_by_key(plan_rows, lambda row: row.source).items():
        rows.sort(key=lambda row: (row.offset, row.size))
        assert [row.offset for row in rows] == [
            0,
            *accumulate(row.size for row in rows[:-1]),
        ]
        epochs, remainder = divmod(
            math.floor(targets[source] + Fraction(1, 2)), sizes[source] or 1
        )
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.taken == epochs * row.size + min(
                max(remainder - row.offset, 0), row.size
            )
            assert row.taken <= 3 * row.size


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(8)
    doc_counts = {"hot": 400, "B": 1, "a": 12, "￿": 30, "😀": 60, "": 5, None: 20}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, generate_prose(n, rng.randrange(60)), "en", source, None)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, None, "silent", None),
        (None, " one\ttwo ", None, "hot", 9),
        *rows[:5],
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def test_plan_meets_exact_budget_for_each_source(skewed, split_eagerly):
    plan_rows = mixing.plan_mix(
        skewed, mixing.assign_round_robin_weights(skewed)
    ).collect()
    assert_exact_plan(plan_rows, skewed.select("source", "text").collect())


def test_source_mix_job_plans_all_documents_without_python_udfs(
    spark, sample_dir, capsys
):
    plan_df = jobs.source_mix(spark, sample_dir)
    docs = distinct_rows(sample_dir, "documents")
    assert_exact_plan(plan_df.collect(), [(doc.source, doc.text) for doc in docs])
    plan_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_plan_depends_on_seed_but_not_partitioning(skewed):
    weights_df = mixing.assign_round_robin_weights(skewed)
    baseline = Counter(mixing.plan_mix(skewed, weights_df).collect())
    assert baseline == Counter(
        mixing.plan_mix(skewed.repartition(9), weights_df).collect()
    )
    assert baseline != Counter(
        mixing.plan_mix(skewed, weights_df, mixing.MixPolicy(seed=1)).collect()
    )


def test_mixed_documents_match_planned_word_counts(skewed):
    conflicting_columns = [
        "size",
        "key",
        "range",
        "origin",
        "taken",
        "doc",
        "weight",
        "left",
        "ranges",
    ]
    conflicting_df = skewed.withColumns(dict.fromkeys(conflicting_columns, lit("own")))
    weights_df = mixing.assign_round_robin_weights(conflicting_df)
    mixed_df = mixing.mix_documents(conflicting_df, weights_df)
    assert mixed_df.columns == conflicting_df.columns
    text_by_id = dict(skewed.select("doc_id", "text").collect())
    planned_counts = Counter()
    actual_counts = Counter()
    for row in mixing.plan_mix(conflicting_df, weights_df).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mixed_df.collect():
        assert text_by_id[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        assert {row[column] for column in conflicting_columns} == {"own"}
        actual_counts[row.doc_id] += len(split_words(row.text))
    assert actual_counts == planned_counts


def test_unweighted_source_gets_zero_budget_even_if_mix_is_under_target(
    spark, documents
):
    docs_df = documents(["a b"], "small").union(documents(["c " * 50], "unlisted"))
    weights_df = spark.createDataFrame(
        [("small", 0.5), ("absent", 9.0)], ["source", "weight"]
    )
    plan_df = mixing.plan_mix(docs_df, weights_df, mixing.MixPolicy(max_epochs=2))
    expected = [("small", 4.0, 4), ("unlisted", 0.0, 0)]
    assert_same_rows(plan_df.select("source", "target", "taken").collect(), expected)


def test_empty_corpus_returns_empty_mix(documents):
    docs_df = documents([])
    assert (
        mixing.mix_documents(
            docs_df, mixing.assign_round_robin_weights(docs_df)
        ).collect()
        == []
    )
