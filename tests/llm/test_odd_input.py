"""Test the edge-case behavior shared by all per-document operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, md5, struct, to_json

from fleetlens.llm import (
    credentials,
    fingerprints,
    language,
    licenses,
    pieces,
    quality,
    toxicity,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose

NATIVE_STAGES = ("quality", "fingerprints")
STAGE_NAMES = (
    *NATIVE_STAGES,
    "pieces",
    "credentials",
    "licenses",
    "language",
    "toxicity",
)


@pytest.fixture(scope="module")
def operators(spark, documents):
    docs = documents(
        [
            generate_prose(1, 50),
            generate_prose(2, 50) + " dolt",
            generate_prose(3, 50) + " dolt dolt",
        ]
    )
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 1)], "doc_id bigint, grade int")
    tokenizer_model = pieces.load_model()
    language_model = language.train_language_model(docs)
    toxicity_model = toxicity.train_toxicity_model(docs, labels)
    return {
        "quality": quality.clean_documents,
        "fingerprints": fingerprints.fingerprint_documents,
        "pieces": lambda df: pieces.encode_documents(df, tokenizer_model),
        "credentials": credentials.find_secrets,
        "licenses": licenses.scan_licenses,
        "language": lambda df: language.identify_language(df, language_model),
        "toxicity": lambda df: toxicity.score_toxicity(df, toxicity_model),
    }


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_returns_one_deterministic_result_per_row(spark, operators, name):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, None, None, None),
        (None, generate_prose(4, 30), "en", "web", 1),
    ]
    long_row = (-1, generate_prose(5, 300_000), "en", "web", 0)
    result = operators[name](
        spark.createDataFrame([*rows, long_row, *rows], DOCUMENTS_SCHEMA)
    )
    counts = result.groupBy(md5(to_json(struct(*result.columns)))).count().collect()
    assert sorted(row["count"] for row in counts) == [1] + [2] * len(rows)


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_empty_input_returns_no_rows(operators, documents, name):
    assert operators[name](documents([])).collect() == []


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_overwrites_conflicting_columns_and_preserves_others(
    operators, documents, name
):
    docs = documents([generate_prose(6, 40)])
    expected = operators[name](docs).first().asDict()
    conflicting_cols = {
        column.upper(): lit("stale") for column in expected.keys() - set(docs.columns)
    }
    extra_cols = {"a.b": "dotted", "col": "plain", "line": "inner"}
    input_df = docs.withColumns(
        conflicting_cols | {key: lit(value) for key, value in extra_cols.items()}
    )
    assert operators[name](input_df).first().asDict() == expected | extra_cols


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_plan_has_no_shuffle_or_repeated_udf_evaluation(
    operators, documents, capsys, name
):
    result = operators[name](documents(["text"]))
    result.where(col(result.columns[-1]).isNotNull()).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == (0 if name in NATIVE_STAGES else 1)
