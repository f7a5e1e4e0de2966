"""Tests for the algebraic properties of paragraph fingerprints."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fleetlens.llm import fingerprints
from fleetlens.llm.fingerprints import DIGEST_LANES, LANES, fingerprint
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose


def generate_paragraphs(seeds):
    return "\n".join(generate_prose(seed, 9) for seed in seeds)


def test_digest_lanes_equal_sum_of_paragraph_hashes(evaluate):
    texts = [*EDGE_CASE_TEXTS, generate_paragraphs(range(300))]
    for text, lanes in zip(texts, evaluate(fingerprint, texts), strict=True):
        expected = np.zeros(DIGEST_LANES, np.uint32)
        for paragraph in filter(None, (text or "").split("\n")):
            expected += np.frombuffer(
                hashlib.sha512(paragraph.encode()).digest(), ">u4"
            )
        assert lanes[:DIGEST_LANES] == expected.tolist() and len(lanes) == LANES


def test_fingerprint_ignores_order_but_counts_duplicates(evaluate):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\nb\nb ", "a\nb\nb" + "\nc" * 2**16]
    baseline, *variants = evaluate(fingerprint, texts)
    assert [variant == baseline for variant in variants] == [True, False, False, False]


def test_incremental_update_matches_full_recompute(evaluate):
    original_text = generate_paragraphs(range(9))
    (stored_hex,) = evaluate(
        lambda text: fingerprints.to_hex(fingerprint(text)), [original_text]
    )
    inserted = lit(generate_paragraphs([20, 21]))
    deleted = lit(generate_paragraphs([0, 8]))
    updated = evaluate(
        lambda hex_col: fingerprints.update_fingerprint(
            fingerprints.from_hex(hex_col), inserted, deleted
        ),
        [stored_hex],
    )
    assert updated == evaluate(
        fingerprint, [generate_paragraphs([21, *range(1, 8), 20])]
    )


@pytest.mark.parametrize("size", [12, 1200])
def test_similarity_approximates_paragraph_overlap(spark, size):
    offsets = [0, size // 3, size]
    pairs = [
        (generate_paragraphs(range(size)), generate_paragraphs(range(n, n + size)))
        for n in offsets
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, ""), ("", "a")], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("x"), fingerprint("b").alias("y")
    )
    rows = fingerprints_df.select(
        fingerprints.estimate_similarity(col("x"), col("y"))
    ).collect()
    identical, half_overlap, disjoint, both_empty, one_empty = (row[0] for row in rows)
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert half_overlap == pytest.approx(0.5, abs=0.2) and 0 <= disjoint < 0.2


def test_aggregate_equals_fingerprint_of_concatenated_texts(documents, evaluate):
    texts = [generate_paragraphs(range(n, n + 5)) for n in range(20)]
    combined_fingerprint, empty_fingerprint = evaluate(
        fingerprint, ["\n".join(texts), ""]
    )
    fingerprints_df = fingerprints.fingerprint_documents(
        documents([*texts, None], source=None)
    )
    assert fingerprints.aggregate_fingerprints(
        fingerprints_df, ["source"]
    ).collect() == [(None, combined_fingerprint)]
    assert fingerprints.aggregate_fingerprints(fingerprints_df.limit(0)).collect() == [
        (empty_fingerprint,)
    ]
