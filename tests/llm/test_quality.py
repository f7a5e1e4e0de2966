"""Test line-level rules, document filtering and the underlying quality metrics."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import upper

from fleetlens.llm import jobs, quality
from fleetlens.llm.columns import words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_prose,
    split_words,
)
from tests.support import distinct_rows


def count_repeated_words(tokens, width):
    ngrams = [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(width)
        }
    )


def compute_expected_metrics(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = count_repeated_words(tokens, 8)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens),
    }


def generate_repetitive_texts():
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "#\t", "\n", "😀\r"]
    return ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]


def test_metrics_match_reference_implementation(documents):
    texts = EDGE_CASE_TEXTS + generate_repetitive_texts() + ["w " * 8, "w " * 9]
    for text, row in zip(
        texts, collect_by_doc_id(quality.clean_documents(documents(texts))), strict=True
    ):
        assert compute_expected_metrics(text).items() <= row.asDict().items()
        assert not (row.base_failed and row.kept)


def test_repeated_word_count_supports_different_ngram_sizes(evaluate):
    texts = generate_repetitive_texts()
    for width in (1, 3, 5):
        counts = evaluate(
            lambda text: quality.repeated_word_count(words(text), width), texts
        )
        assert counts == [
            count_repeated_words(split_words(text), width) for text in texts
        ]


def test_reports_first_violated_rule_per_line(evaluate):
    expected_rules = {
        "A plain sentence stays.": None,
        "Home | News | Sport | Contact": "navigation",
        "Back to top": "navigation",
        "This site uses cookies.": "boilerplate",
        f"The privacy policy is the topic here. {generate_prose(1, 30)}": None,
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
        "win win win win win big big big.": "stutter",
        'She said "stop."': None,
        "One sentence. And one that was cut": None,
        "  ": None,
    }
    text = "\n".join([*expected_rules, "A plain sentence stays.", "  "])
    (line_results,) = evaluate(quality.judge_lines, [text])
    assert [line.broke for line in line_results] == [
        *expected_rules.values(),
        "repeated",
        None,
    ]


def test_rejects_document_only_if_too_much_text_is_removed(documents):
    body = generate_prose(1, 100)
    menu = " | ".join(split_words(generate_prose(2, 80)))
    accepted, rejected = collect_by_doc_id(
        quality.clean_documents(documents([f"Home\n{body}", f"{menu}\n{body}"]))
    )
    assert (accepted.clean_text, accepted.n_removed_lines, accepted.kept) == (
        body,
        1,
        True,
    )
    assert (rejected.clean_text, rejected.broken_rules, rejected.kept) == (
        body,
        ["navigation"],
        False,
    )
    assert rejected.lost_share == len(menu) / (len(menu) + len(body.replace("\n", "")))


def test_supports_custom_rules_and_thresholds(documents):
    policy = quality.QualityPolicy(
        {"loud": lambda line, _: line == upper(line)}, min_words=1
    )
    row = quality.clean_documents(documents(["quiet enough\nLOUD"]), policy).first()
    assert (row.clean_text, row.broken_rules, row.kept) == (
        "quiet enough",
        ["loud"],
        True,
    )


def test_report_matches_expected_metrics_and_labels(spark, sample_dir):
    report = {
        row.doc_id: row for row in jobs.quality_report(spark, sample_dir).collect()
    }
    for doc in distinct_rows(sample_dir, "documents"):
        assert (
            compute_expected_metrics(doc.text).items()
            <= report[doc.doc_id].asDict().items()
        )
    labeled_rows = [
        (label, report[label.doc_id]) for label in distinct_rows(sample_dir, "labels")
    ]
    matches = [
        row.kept == label.quality for label, row in labeled_rows if not row.base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)
