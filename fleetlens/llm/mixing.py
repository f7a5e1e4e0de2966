"""Mix corpus sources to target weights, with an exact token budget per source.

Each document gets a pseudorandom hash key. Each source is range-partitioned by key, and each range
is sorted independently. Adding the totals of preceding ranges converts per-range cumulative sums
into source-wide offsets. Documents are then sampled in that order, repeating for as many epochs as
needed to fill the source's budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.columns import floor_div, fill_null
from fleetlens.llm.columns import text_or_empty, with_text, word_count
from fleetlens.operators.ordered import (
    Ordering,
    running_row_number,
    with_running_measures,
)
from fleetlens.operators.skew import broadcast_if_small
from fleetlens.session import checkpoint


@dataclass(frozen=True)
class MixPolicy:
    """Target ``share`` times the corpus word count, capping each source at ``max_epochs`` epochs."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights round-robin to each ``source``, in code point order with nulls last."""
    source_order = Ordering((), (col("source").asc_nulls_last(),))
    sources_df = with_running_measures(
        checkpoint(docs.select("source").distinct()),
        source_order,
        place=running_row_number(),
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return sources_df.select(
        "source", weights[(col("place") - 1) % len(weight_cycle)].alias("weight")
    )


def _source_join_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return struct("source").alias("origin")


def _assign_key_ranges(
    docs: DataFrame, passthrough_cols: Sequence[str], seed: int
) -> DataFrame:
    """Pack ``passthrough_cols`` into a ``doc`` struct and add ``size``, hash ``key`` and ``range``.

    Keys are uniformly distributed, so balanced ranges need no sampling. A source with n documents
    gets sqrt(n) ranges, which bounds both the rows per range and the ranges per source.
    """
    range_counts_df = docs.groupBy(_source_join_key()).agg(
        ceil(sqrt(count("*"))).alias("ranges")
    )
    keyed_df = docs.select(
        struct(*passthrough_cols).alias("doc"),
        _source_join_key(),
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
    )
    range_id = floor_div(shiftright("key", 32) * col("ranges"), 2**32)
    return keyed_df.join(
        broadcast_if_small(checkpoint(range_counts_df)), "origin"
    ).select(
        "doc", "size", "key", struct("origin", range_id.alias("number")).alias("range")
    )


def _target_word_count(sources_df: DataFrame, policy: MixPolicy) -> Column:
    """Split the word budget by weight, iteratively redistributing the excess from capped sources."""
    weight = col("weight")
    cap = (col("source_size") * policy.max_epochs).cast("double")
    is_capped, prev_n_capped = lit(False), -1
    while True:
        total_size, capped_size, uncapped_weight, n_capped = sources_df.agg(
            fill_null(F.sum("source_size"), 0),
            fill_null(F.sum(when(is_capped, cap)), 0.0),
            fill_null(F.sum(when(~is_capped, weight)), 0.0),
            count_if(is_capped),
        ).first()
        if not uncapped_weight:
            return when(is_capped, cap).otherwise(0.0)
        weighted_target = (
            (total_size * policy.share - capped_size) * weight / uncapped_weight
        )
        if n_capped <= prev_n_capped:
            return least(weighted_target, cap)
        is_capped = weighted_target > cap
        prev_n_capped = n_capped


def _compute_range_budgets(
    ranges_df: DataFrame, weights: DataFrame, policy: MixPolicy
) -> DataFrame:
    """Return each ``range`` with its word offset (``before``) and its source's size and target."""
    source_weights_df = weights.groupBy(_source_join_key()).agg(
        F.max("weight").alias("weight")
    )
    sources_df = checkpoint(
        ranges_df.groupBy("range.origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    targets_df = sources_df.select(
        "origin", "source_size", _target_word_count(sources_df, policy).alias("target")
    )
    return ranges_df.join(targets_df, col("range.origin") == col("origin")).select(
        "range",
        "source_size",
        "target",
        _preceding_size_sum("origin", "range.number").alias("before"),
    )


def _preceding_size_sum(partition_col: str, *order_cols: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return fill_null(F.sum("size").over(window), 0)


def _allocate_words(
    docs: DataFrame, weights: DataFrame, policy: MixPolicy, *passthrough_cols: str
) -> DataFrame:
    keyed_df = _assign_key_ranges(docs, passthrough_cols, policy.seed)
    ranges_df = checkpoint(keyed_df.groupBy("range").agg(F.sum("size").alias("size")))
    offsets_df = keyed_df.join(
        _compute_range_budgets(ranges_df, weights, policy), "range"
    ).withColumn("offset", col("before") + _preceding_size_sum("range", "key", "size"))
    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        greatest(budget % epoch_size - col("offset"), lit(0)), "size"
    )
    full_epochs = call_function("div", budget, epoch_size)
    return offsets_df.withColumn(
        "taken", full_epochs * col("size") + partial_epoch_words
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, policy: MixPolicy = MixPolicy()
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``text`` and ``source``.

    ``weights`` has one ``weight`` per ``source``. The result has ``doc_id``, ``source``, ``size``
    in words, ``source_size``, the source's ``target``, the document's ``offset`` within an epoch
    and ``taken``, the words sampled across all epochs. Per source, ``taken`` sums to the rounded
    target.

    Null is treated as a regular source, and sources without a positive weight contribute no words.
    Null or empty text has size 0. Rows with duplicate or null IDs are counted separately, and
    identical rows are ordered arbitrarily. Other columns are ignored, and empty input produces
    empty output. Results are deterministic for a given seed.
    """
    return _allocate_words(docs, weights, policy, "doc_id", "source").select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "offset", "taken"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, policy: MixPolicy = MixPolicy()
) -> DataFrame:
    """Apply :func:`plan_mix`, emitting each sampled document once per epoch with all its columns.

    The document that exhausts a source's budget is truncated after the last word that fits.
    Documents with no words are dropped.
    """
    sampled_df = _allocate_words(docs, weights, policy, "*").where(col("taken") > 0)
    exploded_df = sampled_df.withColumn(
        "left", explode(sequence("taken", lit(1), -col("size")))
    )
    words_with_whitespace = split("doc.text", r"(?<=\S)(?=\s)")
    truncated_text = concat_ws(
        "", F.slice(words_with_whitespace, 1, col("left").cast("int"))
    )
    text = when(col("left") < col("size"), truncated_text).otherwise(col("doc.text"))
    mixed_df = exploded_df.select(
        col("doc").withField("text", text).alias("doc")
    ).select("doc.*")
    return with_text(mixed_df, col("text"))
