"""Licence scanning using prioritised regex rules with a keyword prefilter.

Each text is checked once against a keyword index, and only rules with a matching keyword are run.
When detections overlap, the higher priority takes precedence. At equal priority, a detection
suppresses any that it contains, so "Lesser General Public License" is not also reported as the
General Public License.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort

from fleetlens.functions.columns import fill_null
from fleetlens.llm.batches import map_texts
from fleetlens.llm.columns import text_or_empty, with_struct_fields
from fleetlens.llm.license_rules import LICENSE_RULES, LicenseRule

_SCAN_SCHEMA = """
    n_words bigint,
    detections array<struct<
        rule: int, label: string, confidence: double, first_word: bigint, end_word: bigint,
        suppressed: boolean>>"""

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    value if value > 0x7F or chr(value).isalnum() else ord(" ") for value in range(256)
).lower()


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._patterns = [f" (?:{rule.pattern})(?= )".encode() for rule in rules]
        self._woken_by = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._woken_by[keyword.encode()].append(rule_index)
        self._keywords = frozenset(self._woken_by)

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the start word index, exclusive end word index and rule index of each match."""
        matched_keywords = self._keywords.intersection(words)
        candidate_rules = {
            rule_index
            for keyword in matched_keywords
            for rule_index in self._woken_by[keyword]
        }
        padded_text = b" ".join([b"", *words, b""]) if candidate_rules else b""
        for rule_index in candidate_rules:
            start = byte_offset = 0
            for match in re.finditer(self._patterns[rule_index], padded_text):
                start = start + padded_text.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield start, start + match[0].count(b" "), rule_index

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        def precedence_key(match: tuple[int, int, int]) -> tuple[int, int, int]:
            start, end, rule_index = match
            return -self._rules[rule_index].priority, start - end, rule_index

        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        accepted_spans_by_word = defaultdict(list)
        detections = []
        for start, end, rule_index in sorted(self._matches(words), key=precedence_key):
            rule = self._rules[rule_index]
            suppressed = any(
                priority > rule.priority or (span_start <= start and end <= span_end)
                for word_index in range(start, end)
                for priority, span_start, span_end in accepted_spans_by_word[word_index]
            )
            if not suppressed:
                for word_index in range(start, end):
                    accepted_spans_by_word[word_index].append(
                        (rule.priority, start, end)
                    )
            detections.append(
                (rule_index, rule.label, rule.confidence, start, end, suppressed)
            )
        return len(words), sorted(
            detections, key=lambda detection: (detection[3], detection[0])
        )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return array_sort(array_distinct(detections["label"]))


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection holds the ``rule`` index in ``rules``, its ``label`` and ``confidence``, the
    zero-based word span from ``first_word`` to ``end_word`` (exclusive), and whether it was
    ``suppressed`` by another detection. Ties go to the earlier rule. ``licenses`` lists the labels
    of unsuppressed detections, and ``score`` is their maximum confidence, or 0 if there are none.

    Null text is treated as empty. Rows are scanned independently, so duplicates are preserved and
    empty input produces empty output. Other columns pass through unchanged, including nulls,
    unless an added column has the same name.
    """
    scanned_df = with_struct_fields(
        docs, map_texts(text_or_empty(), _LicenseScanner(rules).scan, _SCAN_SCHEMA)
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    score = fill_null(array_max(unsuppressed["confidence"]), 0.0)
    return scanned_df.withColumns(
        {"licenses": distinct_labels(unsuppressed), "score": score}
    )
