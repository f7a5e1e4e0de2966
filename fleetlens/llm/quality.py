"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much.

All logic uses row-level column expressions, so it needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetlens.functions.columns import (
    bind,
    is_true,
    divide_or_zero,
    remove_consecutive_duplicates,
)
from fleetlens.llm.columns import array_sum, text_or_empty, with_struct_fields, words

# A rule takes a line and its word count, and returns true if the line should be removed.
LineRule = Callable[[Column, Column], Column]

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]?(?:\s|\z)|[。！？।؟]|:\s?\z"""
_NOISE = r"[#*$%&]|[!?][!?]"
_TRIPLE_WORD_REPEAT = r"( [^ ]++)\1\1"
_MENU_SEPARATOR = r" [|>»›·•/] "
_MENU_ENTRY = (
    r"(?i)\A\W*+(?:home|menu|search|next|previous|back to top|read more|share|print|sitemap"
    r"|(?:log|sign) ?(?:in|out|up)|register|(?:contact|about) us|skip to (?:main )?content"
    r"|page \d+ of \d+)\W*+\z"
)
_BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|terms of (?:use|service)|cookie policy"
    r"|(?:uses?|accept(?: all)?) cookies|enable javascript|our newsletter|lorem ipsum"
    r"|powered by|follow us on|click here"
)
# Longer lines that contain a boilerplate phrase are treated as prose about that topic.
_MAX_NOTICE_WORDS = 25


def _matches_per_word(line: Column, n_words: Column, pattern: str) -> Column:
    return regexp_count(line, lit(pattern)) / n_words


def is_navigation(line: Column, n_words: Column) -> Column:
    """Detect menus and breadcrumbs: a standalone menu entry, or a separator every few words."""
    return line.rlike(_MENU_ENTRY) | (
        _matches_per_word(line, n_words, _MENU_SEPARATOR) >= 0.2
    )


def is_boilerplate(line: Column, n_words: Column) -> Column:
    """Detect short boilerplate notices, such as cookie banners and copyright footers."""
    return (n_words <= _MAX_NOTICE_WORDS) & line.rlike(_BOILERPLATE)


def is_badly_punctuated(line: Column, n_words: Column) -> Column:
    """Detect lines with no sentence terminator, or with too many symbols or doubled marks."""
    return ~line.rlike(_SENTENCE_END) | (_matches_per_word(line, n_words, _NOISE) > 0.5)


def is_stutter(line: Column, n_words: Column) -> Column:
    """Detect keyword-stuffed lines, in which most words repeat the previous word."""
    n_runs = size(remove_consecutive_duplicates(words(line)))
    return line.rlike(_TRIPLE_WORD_REPEAT) & (2 * n_runs < n_words)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
    "stutter": is_stutter,
}


@dataclass(frozen=True)
class QualityPolicy:
    """Line rules, in evaluation order, and document-level thresholds."""

    rules: Mapping[str, LineRule] = field(default_factory=lambda: LINE_RULES)
    max_lost_share: float = 0.4
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def _sort_with_index(values: Column) -> Column:
    """Sort into structs of ``value`` and original index ``place``, making duplicates adjacent."""
    return sort_array(
        transform(
            values, lambda value, i: struct(value.alias("value"), i.alias("place"))
        )
    )


def _equals_neighbour(sorted_entries: Column, index: Column, offset: int) -> Column:
    return is_true(
        get(sorted_entries, index)["value"]
        == get(sorted_entries, index + offset)["value"]
    )


def _window_hashes(word_array: Column, width: int) -> Column:
    """Compute a 64-bit hash per sliding window of ``width`` words from its two half windows."""
    if width == 1:
        return transform(word_array, lambda word: xxhash64(word))
    shift = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = greatest(size(half_hashes) - shift, lit(0))
        left_hashes = F.slice(half_hashes, 1, n_windows)
        right_hashes = F.slice(half_hashes, 1 + shift, n_windows)
        return zip_with(
            left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
        )

    return bind(_window_hashes(word_array, width - shift), combine_halves)


def repeated_word_count(word_array: Column, width: int) -> Column:
    """Count the words covered by duplicate n-grams of ``width`` words."""

    def count_covered_words(sorted_hashes: Column) -> Column:
        duplicates = F.filter(
            sorted_hashes,
            lambda _, i: _equals_neighbour(sorted_hashes, i, -1)
            | _equals_neighbour(sorted_hashes, i, 1),
        )
        # Windows can overlap, so each counts only the words not covered by the previous one.
        return bind(
            sort_array(duplicates["place"]),
            lambda starts: array_sum(
                transform(
                    starts,
                    lambda start, i: least(start - get(starts, i - 1), lit(width)),
                )
            ),
        )

    def count_repeated_words(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, bind(_sort_with_index(hashes), count_covered_words)
        ).otherwise(0)

    return bind(_window_hashes(word_array, width), count_repeated_words)


def judge_lines(text: Column, rules: Mapping[str, LineRule] = LINE_RULES) -> Column:
    """Split text into structs of ``place`` (index), ``line`` and ``broke`` (first violated rule).

    Duplicates of an earlier line violate the ``repeated`` rule. Lines without words always pass.
    """

    def check_line(line: Column, is_duplicate: Column) -> Column:
        def find_first_violation(n_words: Column) -> Column:
            violation = when(n_words == 0, None).when(is_duplicate, "repeated")
            for name, rule in rules.items():
                violation = violation.when(rule(line, n_words), name)
            return violation

        return bind(size(words(line)), find_first_violation)

    def annotate_lines(sorted_lines: Column) -> Column:
        return transform(
            sorted_lines,
            lambda entry, i: struct(
                entry["place"].alias("place"),
                entry["value"].alias("line"),
                check_line(
                    entry["value"], _equals_neighbour(sorted_lines, i, -1)
                ).alias("broke"),
            ),
        )

    return sort_array(bind(_sort_with_index(split(text, "\n")), annotate_lines))


def _word_metrics(text: Column, word_array: Column, policy: QualityPolicy) -> Column:
    metrics = {
        "n_words": size(word_array),
        "word_chars": length(concat_ws("", word_array)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_repeat_words": repeated_word_count(word_array, policy.window_words),
    }
    return struct(
        *[metric.cast("bigint").alias(name) for name, metric in metrics.items()]
    )


def _line_metrics(lines: Column) -> Column:
    removed = F.filter(lines, lambda line: line["broke"].isNotNull())
    remaining = F.filter(lines, lambda line: line["broke"].isNull())
    duplicates = F.filter(lines, lambda line: line["broke"] == "repeated")
    removed_chars, total_chars = (
        length(concat_ws("", subset["line"])) for subset in (removed, lines)
    )
    return struct(
        size(duplicates).cast("bigint").alias("n_dup_lines"),
        size(removed).cast("bigint").alias("n_removed_lines"),
        array_sort(array_distinct(removed["broke"])).alias("broken_rules"),
        divide_or_zero(removed_chars, total_chars).alias("lost_share"),
        concat_ws("\n", remaining["line"]).alias("clean_text"),
    )


def clean_documents(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Remove lines that fail the rules from each ``text`` and flag which documents to keep.

    Adds ``clean_text``, ``n_removed_lines``, ``broken_rules`` and ``lost_share`` (the fraction of
    characters removed), the metrics ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words`` for the original text, and two flags. ``base_failed`` is true if the
    original text is too short or too repetitive; ``kept`` is true if it is neither and
    ``lost_share`` is within the limit.

    Each row is evaluated independently on its full text, so duplicates are preserved and empty
    input produces empty output. Null text is treated as empty and fails. Other columns pass
    through, including nulls, unless overwritten by an output column of the same name.
    """
    text = text_or_empty()
    with_metrics = with_struct_fields(
        docs,
        bind(words(text), lambda word_array: _word_metrics(text, word_array, policy)),
    )
    cleaned = with_struct_fields(
        with_metrics, bind(judge_lines(text, policy.rules), _line_metrics)
    )
    base_failed = (col("n_words") < policy.min_words) | (
        100 * col("n_repeat_words") > policy.max_repeat_percent * col("n_words")
    )
    is_kept = ~base_failed & (col("lost_share") <= policy.max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": is_kept})
