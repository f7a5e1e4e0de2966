"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    split,
)

from fleetlens.functions.columns import as_column, fill_null


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast ``text`` to string, replacing null with an empty string."""
    return fill_null(as_column(text).cast("string"), "")


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def word_count(text: Column) -> Column:
    """Count the :func:`words` in ``text``."""
    return size(words(text)).cast("bigint")


def array_sum(values: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of ``struct_col`` into columns, replacing any with the same name.

    The struct is expanded through a generator, so it is evaluated only once no matter how many
    downstream filters reference it.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*[f"`{name}`" for name in other_cols], inline(array(struct_col)))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )
