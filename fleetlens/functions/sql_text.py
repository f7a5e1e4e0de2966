"""Fingerprinting, table extraction, labelling and truncation of logged SQL statements.

These functions use regexes rather than a parser, so they tolerate any dialect and malformed SQL.
Repeated groups use possessive quantifiers so that the JVM loops instead of recursing, and a
statement with a million values cannot overflow the stack. Where possible, patterns that run on
every statement start with a literal or character class, which lets the JVM skip most positions
cheaply. A lookbehind then checks which character matched, or whether it was at a word boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    concat,
    concat_ws,
    format_string,
    get,
    left,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from fleetlens.functions.columns import (
    any_of,
    as_column,
    bind,
    normalize_whitespace,
    strip,
    remove_consecutive_duplicates,
)

ADMIN_PREFIX = "administrator command: "
_DUMP_PREFIX = "SELECT /*!40001 SQL_NO_CACHE */"

_QUOTED_STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_STRING_OR_COMMENT = (
    rf"""(?s)(?=['"/#-])(?:{_QUOTED_STRING}|/\*.*?\*/|(?:--|#)[^\n]*+)"""
)
_LINE_COMMENT = r"""(?:--|#)[^'"\r\n]*+"""
_PROCEDURE_CALL = r"(?i)\A\s*call\s+([^\s(]+)\("
_STRING_OR_BOOLEAN = r"""['"tTfF](?:(?<=')[^']*+'|(?<=")[^"]*+"|(?i:rue(?<=\btrue)|alse(?<=\bfalse))\b)"""
# Signed, decimal, hex or binary literals. The JVM matches enumerated chars much faster than ranges.
_DIGIT_OR_SIGN = "0123456789+-"
_NUMERIC_LITERAL_SUFFIX = "[0123456789abcdef.x+-]*+"
_MASKED_LISTS = r"([iv](?:n(?<=\bin)|alue(?<=\bvalue)s?))(?:[ ,]*+\([ ?,]*+\))++"
_INSERT_PREFIX = (
    r"(?is)\A\s*(?:insert|replace)\b(?>.*?\b(?:values\s*\(|on\s+duplicate\b))(?<=\()"
)
_UNTIL_PARENTHESIS = rf"""(?:{_QUOTED_STRING}|[^'"()]++)*+"""
_NEXT_TUPLE = r"\A\s*,\s*\("
_UNION = r" union(?: all)?(?= select )"
_AFTER_LAST_UNION_BRANCH = (
    r"\A(?:\z| ?[);]| (?:order by|limit|on duplicate|for update|lock in|into)\b)"
)
_FIRST_LIMIT = r"(?s)limit \?(?<=\blimit \?)(?:, ?\?| offset \?)?(.*)"
_ASC_AFTER_ORDER_BY = r"(?s)((?:\border by\b|\G(?!\A)).*?) asc\b"
_VALUE_LIST = r"(?i)\bin\s*\((?!\s*select\b)[^)]*+(?=\))"

_IDENTIFIER = r"(?:\w++|`[^`]++`)"
_TABLE = rf"{_IDENTIFIER}(?:\.{_IDENTIFIER})?"
_MODIFIERS = r"(?:\s+(?:low_priority|ignore|if(?:\s+not)?\s+exists)\b)*+"
_LOCK_MODE = r"(?:\s+(?:read(?:\s+local)?|(?:low_priority\s+)?write))?"
_TABLE_LIST = (
    rf"{_TABLE}(?:(?:\s+(?:as\s+)?{_IDENTIFIER})?{_LOCK_MODE}\s*,\s*{_TABLE})*+"
)
# Capture the table list in a lookahead because its last word may be the next keyword.
_TABLE_CLAUSE = (
    r"(?i)(?=[kfjiutl])\b(?:(?:key|for)\s+update\b|"
    r"(?:from|join|into(?:\s+table\b)?+|update|table|lock\s+tables)\b"
    rf"{_MODIFIERS}(?=\s*({_TABLE_LIST})))"
)

_DDL_VERB = r"\A\s*((?:CREATE|ALTER|DROP|TRUNCATE|RENAME)\b(?:\s+TABLE\b)?)"
_VERB = r"\A(?:BEGIN|COMMIT|ROLLBACK|SET)\b|\b(?:SELECT|INSERT|UPDATE|DELETE|REPLACE|UNION)\b"


def strip_comments(statement: Column | str) -> Column:
    """Remove block comments (except executable ``/*! */``) and line comments without quotes."""
    without_blocks = regexp_replace(statement, r"(?s)/\*(?!!).*?\*/", "")
    # Capture and restore a match that ends at a quote, so its comment markers are not rescanned.
    comment_pattern = rf"""(?=[-#])(?:{_LINE_COMMENT}(?!['"])|({_LINE_COMMENT}))"""
    return regexp_replace(without_blocks, comment_pattern, "$1")


def _mask_literals(text: Column, keep_embedded_numbers: bool, fold_md5: bool) -> Column:
    text = _rewrite_if_contains(
        text, ["\\"], lambda escaped: regexp_replace(escaped, r"""\\['"\\]""", "")
    )
    text = regexp_replace(text, _STRING_OR_BOOLEAN, "?")
    if fold_md5:
        text = regexp_replace(text, r"(?<=[._-])[a-f0-9]{32}", "?")
    start = rf"\b[{_DIGIT_OR_SIGN}]" if keep_embedded_numbers else f"[{_DIGIT_OR_SIGN}]"
    number_pattern = f"[xb.{_DIGIT_OR_SIGN}](?:(?<={start})|(?<=[xb.]){start}){_NUMERIC_LITERAL_SUFFIX}"
    text = regexp_replace(text, number_pattern, "?")
    return regexp_replace(lower(normalize_whitespace(text)), r"null(?<=\bnull)\b", "?")


def _rewrite_if_contains(
    text: Column, substrings: Sequence[str], rewrite: Callable[[Column], Column]
) -> Column:
    """Apply an expensive rewrite only to the few rows that contain one of ``substrings``."""

    def maybe_rewrite(value: Column) -> Column:
        return when(any_of(map(value.contains, substrings)), rewrite(value)).otherwise(
            value
        )

    return bind(text, maybe_rewrite)


def _balanced_length(
    tokens: Column, update_depth: Callable[[Column, Column], Column]
) -> Column:
    """Sum the lengths of ``tokens`` until the nesting depth reaches 0; return 0 if it never does.

    The depth starts at 1. ``update_depth`` maps the current depth and a token to the new depth.
    """

    def make_state(depth: Column, length: Column) -> Column:
        return struct(depth.alias("depth"), length.alias("length"))

    def accumulate(acc: Column, token: Column) -> Column:
        next_state = make_state(
            update_depth(acc["depth"], token), acc["length"] + F.length(token)
        )
        return when(acc["depth"] > 0, next_state).otherwise(acc)

    return aggregate(
        tokens,
        make_state(lit(1), lit(0)),
        accumulate,
        lambda acc: when(acc["depth"] == 0, acc["length"]).otherwise(0),
    )


def _truncate_after_first_tuple(
    statement: Column, replace_suffix: Callable[[Column], Column]
) -> Column:
    """Apply ``replace_suffix`` to everything after the first tuple of a multi-row INSERT."""

    def find_nested_end(start: Column) -> Column:
        tokens = regexp_extract_all(
            substr(statement, start + 1), lit(rf"(?s)\G{_UNTIL_PARENTHESIS}[()]"), 0
        )
        length = _balanced_length(
            tokens,
            lambda depth, token: depth + when(token.endswith("("), 1).otherwise(-1),
        )
        return bind(length, lambda offset: when(offset > 0, start + offset))

    def truncate_at(end: Column) -> Column:
        suffix = substr(statement, end + 1)
        truncated = concat(left(statement, end), replace_suffix(suffix))
        return when(suffix.rlike(_NEXT_TUPLE), truncated).otherwise(statement)

    def match_length(pattern: str) -> Column:
        return F.length(regexp_extract(statement, pattern, 0))

    # Track nesting depth only if the first tuple contains nested parentheses.
    end = bind(
        match_length(rf"{_INSERT_PREFIX}{_UNTIL_PARENTHESIS}\)"),
        lambda flat_end: when(flat_end > 0, flat_end).otherwise(
            bind(match_length(_INSERT_PREFIX), find_nested_end)
        ),
    )
    return when(statement.rlike(_INSERT_PREFIX), bind(end, truncate_at)).otherwise(
        statement
    )


def _last_union_branch(text: Column) -> Column:
    """Return the suffix of ``text`` starting at the last SELECT outside any closed parentheses."""

    def update_depth(depth: Column, token: Column) -> Column:
        exits_scope = token.startswith("(") | (
            token.startswith("select ") & (depth == 1)
        )
        return depth + when(token.startswith(")"), 1).when(exits_scope, -1).otherwise(0)

    reversed_tokens = reverse(split(text, r"(?=[()]|\bselect )"))
    return bind(
        _balanced_length(reversed_tokens, update_depth),
        lambda length: right(text, length),
    )


def _collapse_repeated_unions(shape: Column) -> Column:
    """Replace consecutive repeats of a whole UNION branch with a single marker comment."""

    def suffix_after_repeat(segment: Column, branch: Column) -> Column:
        suffix = substr(segment, F.length(branch) + 2)
        is_repeat = segment.startswith(concat(lit(" "), branch)) & suffix.rlike(
            _AFTER_LAST_UNION_BRANCH
        )
        return when(branch.startswith("select ") & is_repeat, suffix)

    def join_segments(segments: Column, unions: Column, suffixes: Column) -> Column:
        def render_segment(segment: Column, i: Column) -> Column:
            union = get(unions, i - 1)
            suffix = get(suffixes, i)
            return (
                when(suffix.isNull(), concat_ws("", union, segment))
                .when((suffix == "") & get(suffixes, i + 1).isNotNull(), "")
                .otherwise(concat(lit(" /*repeat"), union, lit("*/"), suffix))
            )

        return array_join(transform(segments, render_segment), "")

    def collapse(segments: Column, unions: Column) -> Column:
        suffixes = transform(
            segments,
            lambda segment, i: bind(
                _last_union_branch(get(segments, i - 1)),
                partial(suffix_after_repeat, segment),
            ),
        )
        return bind(suffixes, partial(join_segments, segments, unions))

    unions = regexp_extract_all(shape, lit(_UNION), 0)
    return bind(
        split(shape, _UNION), lambda segments: bind(unions, partial(collapse, segments))
    )


def _normalize_query_variants(shape: Column) -> Column:
    """Normalize variations of a query: list lengths, repeated UNIONs, offsets and redundant ASC."""
    shape = regexp_replace(shape, _MASKED_LISTS, "$1(?+)")
    shape = regexp_replace(
        _rewrite_if_contains(shape, [" union"], _collapse_repeated_unions),
        _FIRST_LIMIT,
        "limit ?$1",
    )
    return _rewrite_if_contains(
        shape, [" asc"], lambda s: regexp_replace(s, _ASC_AFTER_ORDER_BY, "$1")
    )


def fingerprint(
    statement: Column | str, keep_embedded_numbers: bool = False, fold_md5: bool = False
) -> Column:
    """Normalize a statement so that queries differing only in literals share a fingerprint.

    Digits in identifiers are masked too, so ``orders_17`` and ``orders_18`` group together, unless
    ``keep_embedded_numbers`` is set. ``fold_md5`` masks an identifier's MD5 suffix as one literal.
    """
    statement = as_column(statement)
    single_row = _truncate_after_first_tuple(statement, lambda _: lit(""))
    uncommented = _rewrite_if_contains(single_row, ["/*", "--", "#"], strip_comments)
    masked = _mask_literals(uncommented, keep_embedded_numbers, fold_md5)
    procedure = lower(regexp_extract(statement, _PROCEDURE_CALL, 1))
    return (
        when(statement.startswith(ADMIN_PREFIX), statement)
        .when(statement.startswith(_DUMP_PREFIX), "mysqldump")
        .when(statement.rlike(_PROCEDURE_CALL), concat(lit("call "), procedure))
        .when(statement.rlike(r"(?i)\A\s*use\s+\S"), "use ?")
        .otherwise(_normalize_query_variants(masked))
    )


def query_id(shape: Column | str) -> Column:
    """Return a stable id for a fingerprint: its uppercase hex MD5."""
    return F.hex(unhex(md5(shape)))


def is_read_only(statement: Column | str) -> Column:
    """Check whether a statement starts with SELECT or SET, skipping one non-executable comment."""
    return as_column(statement).rlike(r"(?is)\A(?>/\*(?!!).*?\*/)?\s*(?:select|set)")


def strip_strings_and_comments(statement: Column | str) -> Column:
    """Replace each string literal and comment with a space, in a single left-to-right pass."""
    return regexp_replace(statement, _STRING_OR_COMMENT, " ")


def extract_table_names(sql: Column | str) -> Column:
    """Extract table names in order, including duplicates.

    ``sql`` must be the output of :func:`strip_strings_and_comments`.
    """
    table_lists = array_join(regexp_extract_all(sql, lit(_TABLE_CLAUSE), 1), ",")
    names = regexp_extract_all(table_lists, lit(rf"(?:\A|,)\s*({_TABLE})"), 1)
    return transform(names, lambda name: replace(name, lit("`")))


def _show_statement_label(upper_sql: Column) -> Column:
    prefix = regexp_replace(upper_sql, r"(?s)\b(?:FROM|LIKE|WHERE)\b.*", "")
    words = regexp_extract_all(prefix, lit(r"\b(?!(?:FULL|SESSION)\b)\w+"), 0)
    return array_join(F.slice(words, 1, 3), " ")


def _extract_verbs(upper_sql: Column) -> Column:
    def collapse_select_verbs(verbs: Column) -> Column:
        select_verbs = array_intersect(array(lit("SELECT"), lit("UNION")), verbs)
        return when(get(verbs, 0) == "SELECT", select_verbs).otherwise(verbs)

    ddl_verbs = array(normalize_whitespace(regexp_extract(upper_sql, _DDL_VERB, 1)))
    other_verbs = bind(
        regexp_extract_all(upper_sql, lit(_VERB), 0), collapse_select_verbs
    )
    return when(upper_sql.rlike(_DDL_VERB), ddl_verbs).otherwise(
        remove_consecutive_duplicates(other_verbs)
    )


def statement_label(statement: Column | str) -> Column:
    """Summarise a statement as verbs and tables, such as ``INSERT SELECT feed orders_?``."""

    def build_label(sql: Column, upper_sql: Column) -> Column:
        tables = transform(
            extract_table_names(sql), lambda name: regexp_replace(name, r"\d+", "?")
        )
        command = substr(upper_sql, lit(len(ADMIN_PREFIX) + 1))
        return (
            when(sql.startswith(ADMIN_PREFIX), concat(lit("ADMIN "), command))
            .when(
                sql.rlike(_PROCEDURE_CALL),
                concat(lit("CALL "), regexp_extract(sql, _PROCEDURE_CALL, 1)),
            )
            .when(upper_sql.rlike(r"\AUSE\b"), "USE")
            .when(upper_sql.rlike(r"\ASHOW\b"), _show_statement_label(upper_sql))
            .otherwise(
                concat_ws(
                    " ",
                    _extract_verbs(upper_sql),
                    remove_consecutive_duplicates(tables),
                )
            )
        )

    return bind(
        strip(strip_strings_and_comments(statement)),
        lambda sql: bind(upper(sql), lambda upper_sql: build_label(sql, upper_sql)),
    )


def compact_statement(
    statement: Column | str, max_length: int = 256, max_items: int = 20
) -> Column:
    """Shorten a statement for storage, leaving a marker comment where values were omitted.

    Comments and all INSERT rows after the first are always removed. IN lists are truncated to
    ``max_items`` only if the text is still longer than ``max_length``.
    """

    def truncate_list(values: Column) -> Column:
        num_omitted = regexp_count(values, lit(",")) + 1 - max_items
        marker = format_string("/*... omitted %d items ...*/", num_omitted)
        truncated = substring_index(values, ",", max_items)
        return when(num_omitted > 0, concat(truncated, marker)).otherwise(values)

    def truncate_lists(text: Column) -> Column:
        segments = zip_with(
            split(text, _VALUE_LIST),
            regexp_extract_all(text, lit(_VALUE_LIST), 0),
            lambda prefix, values: concat_ws("", prefix, truncate_list(values)),
        )
        return when(F.length(text) > max_length, array_join(segments, "")).otherwise(
            text
        )

    def omit_rows(suffix: Column) -> Column:
        rows_pattern = rf"(?is)\A(?:{_QUOTED_STRING}|(?!\bon\s+duplicate\b).)*+"
        return regexp_replace(suffix, rows_pattern, " /*... omitted ...*/")

    single_row = bind(
        strip_comments(statement), lambda s: _truncate_after_first_tuple(s, omit_rows)
    )
    return bind(single_row, truncate_lists)
