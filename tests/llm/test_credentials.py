"""Tests for credential detection, linking and redaction. All keys, passwords and hosts are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fleetlens.llm import credentials, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0FOR0TESTS"
FAKE_SECRET_KEY = "Zq8/xT3mVn+7LpRw2YhKs9JgU4oWiN6tXy1MrQ5z"
LONG_FILLER = " filler" * 40 + " "

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, meets_min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in filter(meets_min_length, re.finditer(pattern, text or ""))
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (f"key {FAKE_SECRET_KEY}", []),
        (f"{FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}", ["access", "opaque"]),
        (f"{FAKE_SECRET_KEY}\n{FAKE_ACCESS_KEY_ID}", ["opaque", "access"]),
        (f"{FAKE_ACCESS_KEY_ID}{LONG_FILLER}{FAKE_SECRET_KEY}", ["access"]),
        (f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}", ["access"]),
        (f"{FAKE_ACCESS_KEY_ID} {'Aa1' * 14}", ["access"]),
        ("pwd=hunter2", []),
        ("user=alice host=db.example.test", []),
        (
            "host=db.example.test user=alice pwd=hunter2",
            ["host", "account", "password"],
        ),
        ("[one]\nuser=alice\n[two]\npwd=hunter2", []),
        ("see postgres://app:s3cret@db.example.test:5432/x", ["userinfo", "url"]),
        (f"https://cdn.example.test?v={FAKE_SECRET_KEY}", []),
        ("https://api.example.test token=ghijklmnopqrstu", ["url", "assign"]),
    ],
)
def test_weak_matches_require_complementary_match_in_scope(text, kinds):
    assert [
        finding["kind"] for finding in credentials.CredentialScanner().scan(text)
    ] == kinds


def test_reach_is_max_gap_between_linked_matches():
    scanner = credentials.CredentialScanner(reach=5)
    finding_counts = [
        len(scanner.scan(f"user=alice{' ' * gap}pwd=hunter2")) for gap in (5, 6)
    ]
    assert finding_counts == [2, 0]


def test_linked_matches_share_credential_id():
    text = f"user=alice pwd=hunter2\n\n{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}{LONG_FILLER}{FAKE_ACCESS_KEY_ID}"
    findings = credentials.CredentialScanner().scan(text)
    assert [finding["credential"] for finding in findings] == [1, 1, 2, 2, 3]


def test_linking_scales_to_large_credential_dump():
    assert (
        len(credentials.CredentialScanner().scan("user=alice pwd=hunter2\n" * 30_000))
        == 60_000
    )


def test_redaction_masks_overlapping_spans_once(documents):
    texts = [
        None,
        "",
        "clean 😀",
        f"😀 token={'ab12' * 6} end",
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}",
    ]
    redacted_df = credentials.redact_secrets(documents(texts))
    rows = collect_by_doc_id(redacted_df)
    assert [row.text for row in rows] == [
        *texts[:3],
        "😀 [REDACTED] end",
        "[REDACTED] [REDACTED]",
    ]
    assert all(row.n_chars == len(row.text or "") for row in rows)
    assert not any(
        row.findings for row in credentials.find_secrets(redacted_df).collect()
    )


def test_secret_report_includes_all_reference_matches(spark, documents, tmp_path):
    rng = random.Random(5)
    fragments = [
        "Token",
        "ſecret",
        "api_key",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABC1234",
        "deadbeef",
        "😀",
        "\n",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts, collect_by_doc_id(jobs.secret_report(spark, str(tmp_path))), strict=True
    ):
        expected_spans = find_reference_spans(text)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )
