"""Small general-purpose column expressions."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    btrim,
    call_function,
    coalesce,
    col,
    create_map,
    expr,
    get,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    transform,
    trim,
    try_divide,
    when,
)

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

# A user-supplied row filter, as a Column or a SQL expression string.
Predicate = Column | str


def as_predicate(condition: Predicate | None) -> Column:
    """Convert a Column or SQL expression to a predicate; ``None`` matches every row."""
    if condition is None:
        return lit(True)
    return expr(condition) if isinstance(condition, str) else condition


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions across ``when`` branches or in the lambdas of
    higher-order functions.
    """
    return transform(array(value), lambda x: func(x))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in mapping order."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def lookup(mapping: Mapping[object, object], key: Column | str) -> Column:
    """Look up ``key`` in a small literal map; null if the key is missing."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return create_map(*literals)[as_column(key)]


def fill_null(value: Column | str, default: object) -> Column:
    """Replace null with a literal default."""
    return coalesce(value, lit(default))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite (Spark sorts NaN above infinity)."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return fill_null(try_divide(numerator, denominator), 0.0)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide integers without the precision loss of ``floor(a / b)``."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing ASCII whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(" \t\n\r\f\v"))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim."""
    # A leading character class lets the JVM skip non-matches cheaply; single spaces are untouched.
    return trim(regexp_replace(text, r"[ \t\n\x0B\f\r](?:\s++|(?<! ))", " "))


def null_if_empty(text: Column | str) -> Column:
    """Convert an empty string to null."""
    return nullif(text, lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if unmatched or empty."""
    return null_if_empty(regexp_extract(text, pattern, group))


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast a string if it fully matches ``pattern``; otherwise return null.

    Validating first is also much faster, because ``try_cast`` catches an exception per bad value.
    """
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_digits(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a digits-only string as a number; null for any other input."""
    return cast_if_matches(text, r"\d+", data_type)


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number as a double; unlike a cast, reject ``NaN``, ``inf`` and ``1d``."""
    return cast_if_matches(text, _NUMBER_PATTERN, "double")


def remove_consecutive_duplicates(values: Column) -> Column:
    """Remove array elements that equal the previous element."""
    return bind(
        values,
        lambda items: F.filter(
            items, lambda item, i: ~item.eqNullSafe(get(items, i - 1))
        ),
    )


def deduplicate_keep_first(entries: Column, field: str) -> Column:
    """Deduplicate an array of structs by ``field``, keeping the first occurrence."""

    def keep_first(items: Column) -> Column:
        return F.filter(
            items, lambda item, i: array_position(items[field], item[field]) == i + 1
        )

    return bind(entries, keep_first)


def deduplicate_keep_last(entries: Column, field: str) -> Column:
    """Deduplicate an array of structs by ``field``, keeping the last occurrence."""
    return reverse(deduplicate_keep_first(reverse(entries), field))
