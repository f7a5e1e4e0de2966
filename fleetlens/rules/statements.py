"""Rules that match SQL text: anti-patterns, risky statements and proxy routes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_count, regexp_extract

# Risk codes in ascending order: none, low, medium, high.
RISK_LEVELS = "NLMH"

TextPredicate = Callable[[Column], Column]


@dataclass(frozen=True)
class LintRule:
    """A SQL anti-pattern check. ``fires`` receives the lowercased, whitespace-normalized statement."""

    name: str
    risk: str
    fires: TextPredicate


@dataclass(frozen=True)
class Route:
    """A proxy rule routing statements that start with ``pattern`` (case-insensitive) to ``hostgroup``."""

    rule_id: int
    pattern: str
    hostgroup: int
    cache_ttl_ms: int | None = None


def has(pattern: str) -> TextPredicate:
    """Return a predicate that is true if the pattern matches anywhere in the text."""
    return lambda text: text.rlike(f"(?s){pattern}")


def lacks_phrase(phrase: str) -> TextPredicate:
    """Return a predicate that is true if the text does not contain the phrase."""
    return lambda text: ~text.contains(phrase)


def has_more_than(threshold: int, pattern: str) -> TextPredicate:
    """Return a predicate that is true if the pattern matches more than ``threshold`` times."""
    return lambda text: regexp_count(text, lit(pattern)) > threshold


def _in_create_table(predicate: TextPredicate) -> TextPredicate:
    return lambda text: text.contains("create table") & predicate(text)


def _in_table_ddl(predicate: TextPredicate) -> TextPredicate:
    return lambda text: (
        text.contains("create table") | text.contains("alter table")
    ) & predicate(text)


def _created_table_name(text: Column) -> Column:
    return regexp_extract(text, "create table ?([^ (]*)", 1)


def _is_self_referencing(text: Column) -> Column:
    return text.contains(concat(lit("references "), _created_table_name(text)))


_PLAINTEXT_PASSWORD_RULE = LintRule(
    "readable_password", "L", has("(password|pwd) (varchar|text|=)")
)

DESIGN_RULES = (
    LintRule("multi_valued", "H", has("id (varchar|text|regexp)")),
    LintRule("self_reference", "H", _in_create_table(_is_self_referencing)),
    LintRule("generic_key", "H", _in_table_ddl(has(r"( \(?|,)id "))),
    LintRule("no_primary_key", "M", _in_create_table(lacks_phrase("primary key"))),
    LintRule("no_foreign_key", "M", _in_create_table(lacks_phrase("foreign key"))),
    LintRule(
        "attribute_table",
        "M",
        lambda text: _created_table_name(text).contains("attribute"),
    ),
    LintRule("numbered_name", "M", _in_table_ddl(has("[a-z_@-][0-9]+ "))),
    LintRule("imprecise_type", "M", has(r"float|real|double precision|0\.000")),
    LintRule("values_in_definition", "M", _in_table_ddl(has(r" enum| in \("))),
    LintRule("file_path", "M", has(r"path varchar|unlink ?\(")),
    LintRule("many_indexes", "M", _in_create_table(has_more_than(3, "index"))),
    LintRule("index_order", "L", has("create index")),
    _PLAINTEXT_PASSWORD_RULE,
    LintRule("not_null", "N", _in_create_table(has("not null"))),
)

QUERY_RULES = (
    LintRule("select_star", "H", has(r"select \*")),
    LintRule(
        "join_without_equality", "H", has("join[^=]+?(left|right|join|where|case)")
    ),
    LintRule("order_by_rand", "M", has(r"order by rand\(")),
    LintRule("pattern_matching", "M", has(r"\b(like|regexp|similar to)\b")),
    LintRule("concatenation", "L", has(r"\|\|")),
    LintRule("group_by", "L", has("group by")),
    LintRule("long_query", "L", lambda text: length(text) >= 500),
    LintRule("many_joins", "L", has_more_than(5, r"\bjoin\b")),
    LintRule("many_distincts", "L", has_more_than(5, r"\bdistinct\b")),
    LintRule("nesting", "L", has_more_than(2, r"\bselect\b")),
    LintRule("implicit_columns", "L", has(r"insert into \S+ values")),
    LintRule("having", "L", has(r"\bhaving\b")),
    LintRule("or_usage", "L", has(r"\bor\b")),
    LintRule("union", "L", has("union")),
    LintRule("distinct_join", "L", has("distinct.*join")),
    _PLAINTEXT_PASSWORD_RULE,
    LintRule("null_usage", "N", has("null")),
)

# Matched against fingerprints, so case, comments and the contents of literals are ignored.
RISKY_STATEMENT_PATTERNS = {
    "drop_table": r"\Adrop table ",
    "truncate": r"\Atruncate ",
    "drop_column": r"(?s)\Aalter table( .*)? drop column ",
    "grant": r"(?s)\Agrant( .*)? to ",
    "create_user": r"\Acreate user ",
    "change_password": r"(?s)\Aalter user .*password",
    "terminate": "pg_terminate_backend",
}

# Host group 0 is the primary and 1 is the replicas. The first match wins; the last is a catch-all.
READ_WRITE_SPLIT_ROUTES = (
    Route(1, r"SELECT \$\$", hostgroup=0),
    Route(2, "SELECT .* FOR UPDATE", hostgroup=0),
    Route(3, "SELECT .* FROM products", hostgroup=1, cache_ttl_ms=30_000),
    Route(4, "SELECT COUNT", hostgroup=1, cache_ttl_ms=5_000),
    Route(5, "SELECT", hostgroup=1),
    Route(0, "", hostgroup=0),
)
