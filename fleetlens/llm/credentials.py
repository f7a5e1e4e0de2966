"""Secret scanning that links the parts of a credential.

A credential has up to three parts: an identifier, a secret and the endpoint they grant access to.
Strong patterns are distinctive enough to always be reported. Weak patterns, such as a short
password, a random token or a hostname, are common in harmless text, so they are reported only when
an interval join finds a complementary part nearby in the same scope.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from fleetlens.llm.batches import map_texts
from fleetlens.llm.columns import text_or_empty, with_struct_fields, with_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
# A blank line or a config section header starts a new scope.
_SCOPE_BOUNDARY = re.compile(r"\n[ \t\r]*+(?=\n|\[[^\[\]\n]+\]\r?\n)")


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of credential part.

    A regex match is a candidate if it passes the ``accepts`` predicate. Setting ``needs`` makes the
    rule weak: its candidates are reported only near a reported part with one of those roles.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    needs: tuple[str, ...] = ()


class CredentialSpan(NamedTuple):
    """A half-open span ``[start, end)`` of 0-based code point offsets."""

    kind: str
    role: str
    start: int
    end: int


def _has_high_entropy(match: re.Match) -> bool:
    token = match[0]
    char_probs = [count / len(token) for count in Counter(token).values()]
    has_mixed_chars = all(
        any(map(check, token)) for check in (str.islower, str.isupper, str.isdigit)
    )
    return has_mixed_chars and -sum(p * math.log2(p) for p in char_probs) >= 4


STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda match: len(match[2]) >= 12,
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}"),
    CredentialRule("hex", SECRET, r"[0-9a-f]{16,}"),
)

WEAK_RULES = (
    CredentialRule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:name)?|login|uid|(?:client|app|key)_?id|account){_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
        needs=(SECRET,),
    ),
    CredentialRule(
        "password",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}[^\s"';,<$]{{4,}}""",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    CredentialRule("userinfo", SECRET, r"://[^\s/:@]++:[^\s/@]++@", needs=(ENDPOINT,)),
    CredentialRule(
        "opaque",
        SECRET,
        r"[\w+/-]{32,}={0,2}",
        accepts=_has_high_entropy,
        needs=(IDENTIFIER,),
    ),
    CredentialRule(
        "url", ENDPOINT, r"://(?:[^\s/@]++@)?[\w.-]*\w(?::\d+)?", needs=(SECRET,)
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]*\w(?::\d+)?",
        needs=(SECRET,),
    ),
)


class _IntervalIndex:
    """A sorted index of spans that answers overlap queries by binary search."""

    def __init__(self, parts: Iterable[CredentialSpan]):
        intervals = sorted((part.start, part.end) for part in parts)
        self._starts = [start for start, _ in intervals]
        self._furthest = [-1, *accumulate((end for _, end in intervals), max)]

    def overlap(self, start: int, end: int) -> bool:
        return self._furthest[bisect_left(self._starts, end)] > start


@dataclass(frozen=True)
class CredentialScanner:
    """Scans text with ``rules``, linking parts that are at most ``reach`` characters apart."""

    rules: Sequence[CredentialRule] = STRONG_RULES + WEAK_RULES
    reach: int = 200

    def _candidates(self, text: str) -> Iterator[tuple[CredentialRule, CredentialSpan]]:
        for rule in self.rules:
            for match in filter(
                rule.accepts, re.finditer(rule.pattern, text, re.ASCII)
            ):
                yield rule, CredentialSpan(rule.kind, rule.role, *match.span())

    def _window(self, part: CredentialSpan, boundaries: list[int]) -> tuple[int, int]:
        """Return the range a linked part must overlap: within ``reach`` and in the same scope."""
        scope_idx = bisect_right(boundaries, part.start)
        return (
            max(part.start - self.reach - 1, boundaries[scope_idx - 1]),
            min(part.end + self.reach + 1, boundaries[scope_idx]),
        )

    def scan(self, text: str) -> list[dict]:
        """Return findings ordered by start, then rule, each with its ``credential`` number."""
        candidates = sorted(
            self._candidates(text), key=lambda candidate: candidate[1].start
        )
        if not candidates:
            return []
        boundaries = [
            0,
            *(match.end() for match in _SCOPE_BOUNDARY.finditer(text)),
            len(text),
        ]
        index_by_role = {
            role: _IntervalIndex(part for _, part in candidates if part.role == role)
            for role in (IDENTIFIER, SECRET, ENDPOINT)
        }

        def is_reported(rule: CredentialRule, part: CredentialSpan) -> bool:
            window = self._window(part, boundaries)
            return not rule.needs or any(
                index_by_role[role].overlap(*window) for role in rule.needs
            )

        # Resolve secrets first so that an unreported secret cannot confirm other weak candidates.
        index_by_role[SECRET] = _IntervalIndex(
            part
            for rule, part in candidates
            if part.role == SECRET and is_reported(rule, part)
        )
        findings, credential_id, group_end = [], 0, 0
        for rule, part in candidates:
            if is_reported(rule, part):
                credential_id += part.start >= group_end
                group_end = max(group_end, self._window(part, boundaries)[1])
                findings.append({**part._asdict(), "credential": credential_id})
        return findings

    def redact(self, text: str, mask: str) -> str:
        """Replace each reported span with ``mask``, merging spans that overlap."""
        chunks, cursor = [], 0
        for finding in self.scan(text):
            if finding["start"] >= cursor:
                chunks += [text[cursor : finding["start"]], mask]
            cursor = max(cursor, finding["end"])
        return "".join([*chunks, text[cursor:]])


def find_secrets(
    docs: DataFrame, scanner: CredentialScanner = CredentialScanner()
) -> DataFrame:
    """Add ``findings``: the credential parts in the full ``text``, ordered by start, then rule.

    Each finding has a ``kind``, a ``role``, ``start`` and ``end`` offsets in code points, and a
    1-based ``credential`` number shared by linked parts. Spans may overlap.

    Null or empty text has no findings. Scopes never span documents, so no shuffle is needed.
    Duplicate rows are kept and empty input produces empty output. Other columns pass through
    unchanged, including nulls, except that an existing ``findings`` column is replaced.
    """
    return_type = "array<struct<kind: string, role: string, start: int, end: int, credential: int>>"
    findings = map_texts(text_or_empty(), scanner.scan, return_type)
    return with_struct_fields(docs, struct(findings.alias("findings")))


def redact_secrets(
    docs: DataFrame,
    scanner: CredentialScanner = CredentialScanner(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Mask the spans :func:`find_secrets` reports, preserving all rows, columns and null text."""
    redacted = map_texts(
        col("text"), lambda text: text and scanner.redact(text, mask), "string"
    )
    return with_text(docs, redacted)
