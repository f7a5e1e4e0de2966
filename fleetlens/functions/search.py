"""Boolean keyword search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit, lower, regexp_replace, split

from fleetlens.functions.columns import all_of, any_of, bind


def matches_words(
    text: Column | str,
    some: Sequence[str] = (),
    every: Sequence[str] = (),
    none: Sequence[str] = (),
) -> Column:
    """Check that ``text`` has any of ``some`` (if given), all of ``every`` and none of ``none``.

    The text is tokenized into runs of ASCII letters and digits. Matching is case-insensitive and on
    whole words.
    """

    def matches(words: Column) -> Column:
        def match_terms(terms: Sequence[str]) -> list[Column]:
            return [array_contains(words, term.lower()) for term in terms]

        has_any = any_of(match_terms(some)) if some else lit(True)
        return has_any & all_of(match_terms(every)) & ~any_of(match_terms(none))

    words = split(lower(regexp_replace(text, "[^A-Za-z0-9]+", " ")), " ")
    return bind(words, matches)
