"""Key ranges and checksums for comparing two copies of a table without shuffling full rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    call_function,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    crc32,
    explode,
    greatest,
    isnull,
    lit,
    md5,
    printf,
    sha1,
    shiftright,
    struct,
    substring,
    to_json,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fleetlens.functions.columns import floor_div, fill_null
from fleetlens.functions.times import MICROS_PER_SECOND, epoch_micros
from fleetlens.operators.ordered import Ordering, running_sum, with_running_measures
from fleetlens.session import checkpoint

# Wider hashes are truncated to 15 hex digits so they fit in a signed 64-bit integer for XOR.
_HASH_FUNCTIONS = {
    "crc32": crc32,
    "md5": lambda col: conv(substring(md5(col), 1, 15), 16, 10).cast("bigint"),
    "sha1": lambda col: conv(substring(sha1(col), 1, 15), 16, 10).cast("bigint"),
    "xxhash64": xxhash64,
}
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_NATIVELY_HASHABLE_TYPES = (
    StringType(),
    BinaryType(),
    BooleanType(),
    DateType(),
    TimestampType(),
    TimestampNTZType(),
)
_HASH_COLUMNS = ("first", "second")
_MAX_BROADCAST_CHUNKS = 1_000_000

# The name of a built-in hash, or a custom function mapping a binary column to a bigint column.
HashFunction = str | Callable[[Column], Column]


def _hash(hash_func: HashFunction, col: Column) -> Column:
    return (hash_func if callable(hash_func) else _HASH_FUNCTIONS[hash_func])(
        col.cast("binary")
    )


@dataclass(frozen=True)
class RowHashConfig:
    """Options for hashing a row as its non-null values joined by ``#``, plus a null bitmap.

    ``required`` columns are non-nullable and omitted from the bitmap; ``ignore`` excludes columns
    entirely. ``float_digits`` rounds floats and ``trim`` trims strings before hashing.
    """

    function: HashFunction = "crc32"
    required: Sequence[str] = ()
    ignore: Sequence[str] = ()
    float_digits: int | None = None
    trim: bool = False

    def of(self, schema: StructType) -> Column:
        """Build the row hash expression for ``schema``."""
        fields = [field for field in schema if field.name not in self.ignore]
        parts = [self._value(field).cast("string") for field in fields]
        nullable_cols = [
            F.col(field.name) for field in fields if field.name not in self.required
        ]
        if nullable_cols:
            parts.append(
                concat(*[when(c.isNull(), "1").otherwise("0") for c in nullable_cols])
            )
        return _hash(self.function, concat_ws("#", *parts))

    def _value(self, field: StructField) -> Column:
        value = F.col(field.name)
        match field.dataType:
            case TimestampNTZType():
                return floor_div(epoch_micros(value), MICROS_PER_SECOND)
            case TimestampType():
                return unix_seconds(value)
            case FloatType() | DoubleType() if self.float_digits is not None:
                return F.round(value, self.float_digits)
            case StringType() if self.trim:
                return F.trim(value)
            case BinaryType():
                return F.hex(value)
        return value


def compare_chunks(
    source: DataFrame,
    replica: DataFrame,
    chunk: Column,
    hash_config: RowHashConfig = RowHashConfig(),
) -> DataFrame:
    """Compute row counts and checksums per ``chunk`` for both tables and flag mismatches.

    A checksum is the XOR of row hashes: it is order-independent and combines map-side, so only a
    few rows per chunk are shuffled. Equal checksums are strong evidence of equality, not proof.
    """

    def hash_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            chunk.alias("chunk"), hash_config.of(source.schema).alias(side)
        )

    sides = ("source", "replica")
    hashes = hash_rows(source, "source").unionByName(
        hash_rows(replica, "replica"), allowMissingColumns=True
    )
    chunks = hashes.groupBy("chunk").agg(
        *[count(side).alias(f"{side}_cnt") for side in sides],
        *[printf(lit("%x"), fill_null(bit_xor(s), 0)).alias(f"{s}_crc") for s in sides],
    )
    return _with_diff_columns(chunks)


def _with_diff_columns(chunks: DataFrame) -> DataFrame:
    return chunks.withColumns(
        {
            "cnt_diff": F.col("replica_cnt") - F.col("source_cnt"),
            "crc_diff": F.col("replica_crc") != F.col("source_crc"),
        }
    )


def get_natively_hashable_columns(df: DataFrame, other_df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that Spark's native hash can reliably compare across tables.

    The native hash ignores nesting structure and collations, and varies with the numeric type.
    """
    return [
        left.name
        for left, right in zip(
            df.schema, other_df.select(*df.columns).schema, strict=True
        )
        if left.dataType == right.dataType
        and (
            isinstance(left.dataType, NumericType)
            or left.dataType in _NATIVELY_HASHABLE_TYPES
        )
    ]


def hash_values(cols: Sequence[Column | str], salt: int = 0) -> Column:
    """Hash natively hashable columns along with their null flags, since Spark skips nulls.

    See :func:`get_natively_hashable_columns` for which columns qualify.
    """
    parts = [part for col in cols for part in (isnull(col), col)]
    return xxhash64(lit(salt), *parts)


def _double_hash_json(
    df: DataFrame, chunk: Column, columns: Sequence[str], hash_func: HashFunction
) -> DataFrame:
    row_json = to_json(struct(*columns), _LOSSLESS_TIMESTAMP_OPTIONS)
    json_df = df.select(chunk.alias("chunk"), explode(array(row_json)).alias("text"))
    hashes = [_hash(hash_func, concat(lit(salt), "text")) for salt in ("0", "1")]
    return json_df.select("chunk", *hashes).toDF("chunk", *_HASH_COLUMNS)


def _double_hash_values(
    df: DataFrame, chunk: Column, columns: Sequence[str], native_cols: Sequence[str]
) -> DataFrame:
    values = [F.col(name) for name in native_cols]
    if json_cols := [name for name in columns if name not in native_cols]:
        values.append(
            explode(array(to_json(struct(*json_cols), _LOSSLESS_TIMESTAMP_OPTIONS)))
        )
    aliases = [f"_{i}" for i in range(len(values))]
    hashes = [
        hash_values(aliases, salt).alias(name)
        for salt, name in enumerate(_HASH_COLUMNS)
    ]
    return df.select(chunk, *values).toDF("chunk", *aliases).select("chunk", *hashes)


def _exact_decimal_sum(column: str) -> Column:
    """Sum a bigint column to an exact decimal, in 22-bit parts because decimal addition is slow."""
    mask = 2**22 - 1
    low, middle, high = (shiftright(column, shift) for shift in (0, 22, 44))
    parts = {0: low.bitwiseAND(mask), 22: middle.bitwiseAND(mask), 44: high}
    total = sum(
        F.sum(part).cast("decimal(19)") * 2**shift for shift, part in parts.items()
    )
    return total.cast("decimal(29)")


def compare_chunks_by_hash_sum(
    source: DataFrame,
    replica: DataFrame,
    chunk: Column,
    hash_func: HashFunction = "xxhash64",
) -> DataFrame:
    """Compare chunks like :func:`compare_chunks`, supporting any column type and duplicate rows.

    Each row is serialized losslessly to JSON and hashed twice. With ``xxhash64``, the columns from
    :func:`get_natively_hashable_columns` are hashed directly, which is much faster. Hashes are
    summed rather than XORed so that duplicate rows do not cancel out.
    """

    def sum_hashes(df: DataFrame, side: str) -> DataFrame:
        if hash_func == "xxhash64":
            hashes = _double_hash_values(
                df,
                chunk,
                source.columns,
                get_natively_hashable_columns(source, replica),
            )
        else:
            hashes = _double_hash_json(df, chunk, source.columns, hash_func)
        sums = [
            _exact_decimal_sum(name).alias(f"{side}_{name}") for name in _HASH_COLUMNS
        ]
        return hashes.groupBy("chunk").agg(count("*").alias(f"{side}_cnt"), *sums)

    sides = ("source", "replica")
    sums = sum_hashes(source, "source").unionByName(
        sum_hashes(replica, "replica"), allowMissingColumns=True
    )
    return _with_diff_columns(
        sums.groupBy("chunk").agg(
            *[
                fill_null(F.max(f"{side}_cnt"), 0).alias(f"{side}_cnt")
                for side in sides
            ],
            *[
                array(*[F.max(f"{s}_{name}") for name in _HASH_COLUMNS]).alias(
                    f"{s}_crc"
                )
                for s in sides
            ],
        )
    )


def matches_source_checksums(
    source: DataFrame, replica: DataFrame, checksums: DataFrame
) -> bool:
    """Return whether ``replica`` matches the precomputed ``checksums`` of ``source``.

    ``checksums`` must come from :func:`compare_chunks_by_hash_sum` with the default hash function.
    The per-chunk sums add up to the table totals, so the source is not scanned.
    """

    def apply_sign(sums: DataFrame, side: str, sign: int) -> DataFrame:
        hash_sums = [F.col(f"{side}_crc")[i] * sign for i in range(len(_HASH_COLUMNS))]
        return sums.select(F.col(f"{side}_cnt") * sign, *hash_sums).toDF(
            "cnt", *_HASH_COLUMNS
        )

    actual = compare_chunks_by_hash_sum(source.limit(0), replica, lit(0))
    deltas = apply_sign(checksums, "source", 1).unionByName(
        apply_sign(actual, "replica", -1)
    )
    return not any(deltas.groupBy().sum().first())


def differing_chunks(checksums: DataFrame) -> DataFrame:
    """Return the chunks whose row counts or checksums differ."""
    return checksums.where(F.col("crc_diff") | (F.col("cnt_diff") != 0))


def filter_by_chunks(
    df: DataFrame, chunk: Column, chunks: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows that belong to ``chunks``, or exclude them if ``keep=False``."""
    chunk_ids = chunks.select(F.col("chunk").alias("_chunk"))
    return df.join(
        chunk_ids, chunk == F.col("_chunk"), "left_semi" if keep else "left_anti"
    )


def filter_to_differing_chunks(
    dfs: Sequence[DataFrame],
    chunk: Column,
    checksums: DataFrame,
    chunk_count: float = math.inf,
) -> list[DataFrame]:
    """Filter each DataFrame to the rows in :func:`differing_chunks`.

    Spark estimates the chunk list's size from all stored checksums and would shuffle whole tables
    for the join, so the list is broadcast unless it exceeds the limit. Counting it is skipped when
    ``chunk_count`` is already within the limit.
    """
    diff_chunks = differing_chunks(checksums).select("chunk")
    if (
        chunk_count <= _MAX_BROADCAST_CHUNKS
        or diff_chunks.count() <= _MAX_BROADCAST_CHUNKS
    ):
        diff_chunks = broadcast(diff_chunks)
    return [filter_by_chunks(df, chunk, diff_chunks) for df in dfs]


def compute_balanced_ranges(
    source: DataFrame, replica: DataFrame, key: str, chunk_size: int
) -> DataFrame:
    """Split ``key`` into ranges of about ``chunk_size`` source rows, with both tables' row counts.

    The key must be unique and may be of any sortable type. Lower bounds are inclusive; the
    outermost bounds are null, meaning unbounded. Ranking is distributed, so there is no limit on
    the number of ranges.
    """
    row_count = source.count()
    num_ranges = max(1, -(-row_count // chunk_size))
    keys = source.select(key, lit(0).alias("in_replica")).unionByName(
        replica.select(key, lit(1).alias("in_replica"))
    )
    in_source = F.col("in_replica") == 0
    ranked = with_running_measures(
        keys,
        Ordering([], [key, "in_replica"]),
        place=running_sum(in_source.cast("int")),
    )
    scaled_rank = (
        greatest(F.col("place") - 1, lit(0)).cast("decimal(19,0)") * num_ranges
    )
    chunk_no = call_function("div", scaled_rank, lit(max(row_count, 1))) + 1
    chunks = checkpoint(
        ranked.groupBy(chunk_no.alias("chunk_no")).agg(
            F.min(when(in_source, F.col(key))).alias("first_key"),
            count_if(in_source).alias("source_rows"),
            count_if(~in_source).alias("replica_rows"),
        )
    )
    upper_bounds = chunks.select(
        (F.col("chunk_no") - 1).alias("chunk_no"),
        F.col("first_key").alias("upper_bound"),
    )
    chunk_numbers = source.sparkSession.range(1, num_ranges + 1).toDF("chunk_no")
    return (
        chunk_numbers.join(chunks, "chunk_no", "left")
        .join(upper_bounds, "chunk_no", "left")
        .select(
            "chunk_no",
            when(F.col("chunk_no") > 1, F.col("first_key")).alias("lower_bound"),
            "upper_bound",
            *[
                fill_null(name, 0).alias(name)
                for name in ("source_rows", "replica_rows")
            ],
        )
    )
