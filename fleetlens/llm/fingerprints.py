"""Homomorphic document fingerprints, computed as the sum of one hash vector per paragraph.

A paragraph is a non-empty line. Vectors are summed lane-wise modulo 2^32 (Bellare and Micciancio,
"A New Paradigm for Collision-free Hashing", 1997), so a fingerprint depends on how often each
paragraph occurs but not on their order, and can be updated incrementally without the full text.

The leading lanes hold a paragraph's SHA-512 digest and determine equality. Each paragraph also sets
one of the remaining lanes to +1 or -1; these sum to a count sketch used to estimate similarity.
Implemented entirely with column expressions. The hash width protects against accidental
collisions, not adversarial ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    col,
    concat,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetlens.functions.columns import bind, fill_null, divide_or_zero
from fleetlens.llm.columns import text_or_empty, with_struct_fields

DIGEST_LANES = 16
SKETCH_LANES = 64
LANES = DIGEST_LANES + SKETCH_LANES

_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS
_MAX_INEXACT_SIMILARITY = 0.999


def _parse_hex_lanes(hex_string: Column, n_lanes: int) -> Column:
    starts = lit(list(range(1, n_lanes * _LANE_DIGITS, _LANE_DIGITS)))
    return bind(
        hex_string,
        lambda text: transform(
            starts,
            lambda pos: conv(substring(text, pos, _LANE_DIGITS), 16, 10).cast("bigint"),
        ),
    )


def _zero_vector(n_lanes: Column | int) -> Column:
    return array_repeat(lit(0).cast("bigint"), n_lanes)


def _paragraph_vector(paragraph: Column) -> Column:
    def build_sketch(hash_value: Column) -> Column:
        lane = pmod(hash_value, lit(SKETCH_LANES)).cast("int")
        sign = when(hash_value < 0, _MODULUS - 1).otherwise(1)
        return concat(
            _zero_vector(lane), array(sign), _zero_vector(SKETCH_LANES - 1 - lane)
        )

    digest = _parse_hex_lanes(sha2(paragraph, 512), DIGEST_LANES)
    return concat(digest, bind(xxhash64(paragraph), build_sketch))


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints, returning the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: (a + b).bitwiseAND(_MODULUS - 1))


def subtract_fingerprint(left: Column, right: Column) -> Column:
    """Subtract fingerprint ``right`` from ``left``, removing the contribution of its paragraphs."""
    return zip_with(left, right, lambda a, b: (a - b).bitwiseAND(_MODULUS - 1))


def fingerprint(text: Column | str) -> Column:
    """Sum all paragraph vectors into an array of lanes. Null or empty text yields all zeros."""
    paragraphs = array_remove(split(text_or_empty(text), "\n"), "")
    return aggregate(
        paragraphs, _zero_vector(LANES), lambda acc, x: add(acc, _paragraph_vector(x))
    )


def update_fingerprint(previous: Column, inserted: Column, deleted: Column) -> Column:
    """Incrementally update a fingerprint given the text of whole inserted and deleted paragraphs."""
    return subtract_fingerprint(
        add(previous, fingerprint(inserted)), fingerprint(deleted)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs shared by two fingerprints, from 0 to 1.

    Returns 1 only for identical fingerprints. Unrelated texts score within about 0.1 of 0.
    """

    def to_signed(lane: Column) -> Column:
        return (
            when(lane < _MODULUS // 2, lane).otherwise(lane - _MODULUS).cast("double")
        )

    def dot(*pair: Column) -> Column:
        sketches = [F.slice(lanes, DIGEST_LANES + 1, SKETCH_LANES) for lanes in pair]
        products = zip_with(*sketches, lambda a, b: to_signed(a) * to_signed(b))
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    similarity = bind(
        greatest(dot(left, right), lit(0.0)),
        lambda overlap: divide_or_zero(
            overlap, dot(left, left) + dot(right, right) - overlap
        ),
    )
    return when(left == right, 1.0).otherwise(
        least(similarity, lit(_MAX_INEXACT_SIMILARITY))
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string."""
    hex_lanes = transform(lanes, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a hex string produced by :func:`to_hex`."""
    return _parse_hex_lanes(hex_string, LANES)


def fingerprint_documents(
    docs: DataFrame, text: str = "text", to: str = "fingerprint"
) -> DataFrame:
    """Compute the :func:`fingerprint` of column ``text`` and add it as column ``to``.

    Rows are hashed independently, so duplicates are kept and empty input produces empty output.
    Other columns pass through unchanged, including nulls, except that an existing column with the
    output name is replaced.
    """
    return with_struct_fields(docs, struct(fingerprint(text).alias(to)))


def aggregate_fingerprints(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``fingerprint`` grouped by ``keys``, to compare whole shards or copies of a corpus.

    Sums are partially aggregated within each task, so large groups do not cause skew. Null keys
    form their own group. With no keys, empty input returns the fingerprint of the empty string.
    """
    sums = [
        F.sum(col("fingerprint")[lane].cast("decimal(20)")) for lane in range(LANES)
    ]
    lanes = [fill_null(total % _MODULUS, 0).cast("bigint") for total in sums]
    return df.groupBy(*keys).agg(array(*lanes).alias("fingerprint"))
