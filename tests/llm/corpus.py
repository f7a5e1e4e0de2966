"""Synthetic test texts and pure-Python reference implementations for checking results."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_VOCABULARY = [
    a + b + c for a in "bdklmnprst" for b in ("a", "ei", "o", "u") for c in "lmnrstx"
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "12345 --- 67",
    "ÉCOLE İstanbul ſ K non breaking \x00 \x1f \x85 😀😀 日本語。",
    "Line one.\r\nLine one.\r\n\r\nLine one.\r\n",
    "x" * 5000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random text with ten words per sentence and five sentences per line."""
    words = random.Random(seed).choices(_VOCABULARY, k=n_words)
    separators = {0: ".\n", 10: ". ", 20: ". ", 30: ". ", 40: ". "}
    return "".join(
        word + separators.get(n % 50, " ") for n, word in enumerate(words, 1)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def collect_by_doc_id(df) -> list:
    """Collect a DataFrame sorted by ``doc_id``."""
    return df.orderBy("doc_id").collect()
