"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from fleetlens.llm import jobs, near_duplicates
from fleetlens.llm.minhash import MinHashSimilarity
from fleetlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, distinct_rows


def brute_force_duplicate_groups(texts, width):
    shingles = {}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, text in texts.items():
        tokens = split_words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingles[doc_id] = {
            hash(tuple(tokens[start : start + width])) for start in starts
        }
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [(n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in texts]


def mutate_text(text, rng, num_edits):
    tokens = split_words(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(3)] = rng.choices(["the", "of", "a"], k=1)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def families():
    """Return mutated copies, a chain of overlapping texts and pages that share a template.

    The copies are close to the similarity threshold, and their originals are not included.
    """
    rng = random.Random(10)
    long_tokens = split_words(generate_prose(2, 700))
    texts = [
        mutate_text(generate_prose(n % 2, 120), rng, rng.randrange(1, 7))
        for n in range(160)
    ]
    texts += [" ".join(long_tokens[start : start + 100]) for start in range(0, 600, 10)]
    texts += [
        f"{generate_prose(3, 80)} {generate_prose(100 + n, rng.randrange(8, 40))}"
        for n in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "école",
        "ÉCOLE",
        "a b",
        "b a",
        "a b a b a",
        *texts[:9],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "block_docs"), [(5, 256), (4, 6)])
def test_groups_match_brute_force(documents, families, width, block_docs):
    groups = find_near_duplicate_groups(
        documents(families), MinHashSimilarity(width), block_docs
    )
    assert_same_rows(
        groups.collect(), brute_force_duplicate_groups(dict(enumerate(families)), width)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(documents):
    short_tokens = split_words(generate_prose(4, 104))
    long_text = generate_prose(5, 100_000)
    texts = [
        " ".join(part) for part in (short_tokens, short_tokens[:84], short_tokens[21:])
    ]
    texts += [
        long_text,
        f"{long_text} {generate_prose(6, 100)}",
        f"{long_text} {generate_prose(7, 40_000)}",
    ]
    groups = find_near_duplicate_groups(documents(texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 3, 5]


def test_large_groups_and_templates_do_not_require_tiling(documents, monkeypatch):
    tile_dfs = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    near_copies = [f"{generate_prose(8, 150)} copy {n}" for n in range(3000)]
    templated = [
        generate_prose(9, 90) + "".join(f" own{n}x{i}" for i in range(25))
        for n in range(3000)
    ]
    groups = find_near_duplicate_groups(documents(near_copies + templated))
    assert groups.where("kept").count() == 1 + len(templated)
    assert tile_dfs[0].isEmpty()


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text = generate_prose(11, 90)
    other_text = generate_prose(12, 90)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (7, other_text),
        (9, other_text),
        (None, text),
    ]
    rows += [(None, text), (1, None), (2, None), (3, "")]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    input_df = docs.withColumns(
        dict.fromkeys(["kept", "count", "doc", "signature"], lit("own"))
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), [rows[0], *rows[5:]]
    )


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {doc.doc_id: doc.text for doc in distinct_rows(sample_dir, "documents")}
    report = jobs.near_duplicate_report(spark, sample_dir)
    assert_same_rows(report.collect(), brute_force_duplicate_groups(texts, 4))
