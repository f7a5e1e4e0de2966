"""Read text files from many servers as numbered lines or multi-line records.

Files come from the ``collected_files`` table or from a directory. Regular-sized files are split
within a single row, without a shuffle. The lines of large or compressed files are numbered and
then distributed across tasks; large files in a directory are also read in parallel splits. Both
code paths produce the same rows, with the byte-order mark removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    unix_micros,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from fleetlens import filesystem
from fleetlens.functions.columns import bind, regexp_extract_or_null, is_true
from fleetlens.functions.times import epoch_micros, from_epoch_micros
from fleetlens.operators.ordered import (
    Ordering,
    forward_fill,
    running_row_number,
    previous_row,
    running_sum,
    with_running_measures,
)
from fleetlens.operators.rows import repartition_small_scan
from fleetlens.session import checkpoint, configure_for_jobs, scratch_folder
from fleetlens.sinks.named_files import write_named_files
from fleetlens.sources.tables import load_table

FILE_COLUMNS = ("file_id", "cluster_name", "server", "collected_at")
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

# Compressed files are always treated as large because their uncompressed size is unknown.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(?:gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)\z"
# Spark skips zero-byte files, so an empty file is unpacked as a single newline with this suffix.
_EMPTY_FILE_SUFFIX = ".empty.txt"
_ENCODED_FILE_NAME_PATTERN = (
    r"[/=](-?\d+,[^/,]*,[^/,]*,-?\d+)((?:\.empty)?\.txt)(?:/part-[^/]+)?\z"
)

RecordStartPredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class TextFiles:
    """A set of text files, held as whole ``bodies`` or, if too large for a task, ``split_lines``.

    Both DataFrames include :data:`FILE_COLUMNS`, as does everything derived from them.
    """

    bodies: DataFrame
    split_lines: DataFrame | None = None

    @classmethod
    def from_bodies(
        cls, bodies_df: DataFrame, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
    ) -> TextFiles:
        """Create a file set from a DataFrame with :data:`FILE_COLUMNS` and ``body``."""
        bodies_df = bodies_df.withColumn("body", _strip_bom(col("body")))
        is_large = octet_length("body") > max_whole_bytes
        large_files_df = bodies_df.where(is_large)
        if large_files_df.isEmpty():
            return cls(repartition_small_scan(bodies_df, "file_id"))
        lines_df = (
            cls(large_files_df).lines().repartition("file_id", Ordering.by_line().block)
        )
        return cls(
            repartition_small_scan(bodies_df.where(~is_large), "file_id"),
            checkpoint(lines_df),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        name_glob: str = "*",
        max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> TextFiles:
        """Read the files under ``folder``; see :func:`derive_file_columns` for the layout."""
        file_name = col("_metadata.file_name")
        file_size = col("_metadata.file_size")
        is_large = (file_size > max_whole_bytes) | file_name.rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )
        is_empty = (
            regexp_extract(_get_file_path(), _ENCODED_FILE_NAME_PATTERN, 2)
            == _EMPTY_FILE_SUFFIX
        )
        body = when(is_empty, "").otherwise(_strip_bom(col("value")))
        bodies_df = (
            create_recursive_reader(spark, name_glob)
            .text(folder, wholetext=True)
            .where(~is_large)
            .select(*derive_file_columns(spark, folder), body.alias("body"))
        )
        large_file_lines_df = (
            create_recursive_reader(spark, name_glob)
            .text(folder, lineSep="\n")
            .where(is_large)
        )
        return cls(
            bodies_df,
            (
                None
                if large_file_lines_df.isEmpty()
                else _add_line_numbers(large_file_lines_df, folder)
            ),
        )

    def listing(self) -> DataFrame:
        """Return one row per file, with an ``is_empty`` flag."""
        files_df = self.bodies.select(
            *FILE_COLUMNS, (col("body") == "").alias("is_empty")
        )
        if self.split_lines is None:
            return files_df
        first_lines_df = self.split_lines.where(col("line_no") == 1)
        return files_df.unionByName(
            first_lines_df.select(*FILE_COLUMNS, lit(False).alias("is_empty"))
        )

    def without_lines(self, pattern: str) -> TextFiles:
        """Drop lines that fully match ``pattern``. Line numbers may change but stay in order."""
        bodies_df = self.bodies.withColumn(
            "body", regexp_replace("body", rf"(?md)^(?:{pattern})$\n?", "")
        )
        if self.split_lines is None:
            return TextFiles(bodies_df)
        is_excluded = col("line").rlike(rf"(?d)\A(?:{pattern})\z")
        return TextFiles(bodies_df, self.split_lines.where(~is_excluded))

    def lines(self) -> DataFrame:
        """Return one row per ``line``, with a 1-based ``line_no``."""
        lines_df = self.bodies.select(
            *FILE_COLUMNS, posexplode(_split_body_lines()).alias("line_no", "line")
        ).withColumn("line_no", col("line_no").cast("bigint") + 1)
        return (
            lines_df
            if self.split_lines is None
            else lines_df.unionByName(self.split_lines)
        )

    def lines_with_latest(
        self, name: str, value_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Return :meth:`lines` with ``value_fn(line)`` forward-filled into column ``name``."""
        filled_lines = bind(
            _split_body_lines(), lambda lines: _forward_fill(lines, name, value_fn)
        )
        lines_df = self.bodies.select(*FILE_COLUMNS, inline(filled_lines))
        if self.split_lines is None:
            return lines_df
        unfilled_df = self.split_lines.withColumn(name, value_fn(col("line")))
        return lines_df.unionByName(
            with_running_measures(
                unfilled_df, Ordering.by_line(), **{name: forward_fill(name)}
            )
        )

    def records(self, starts: RecordStartPredicate) -> DataFrame:
        """Split files into records, starting one wherever ``starts(line, prev_line)`` is true.

        Each row has the ``record`` text without its trailing newline, the ``line_no`` of its first
        line and a 1-based ``record_no``. Any text before a file's first record is record 0.
        """
        record_array = bind(
            _split_body_lines(), lambda lines: _split_records(lines, starts)
        )
        records_df = self.bodies.select(*FILE_COLUMNS, inline(record_array))
        if self.split_lines is None:
            return records_df
        return records_df.unionByName(_gather_records(self.split_lines, starts))


def explode_record_lines(records_df: DataFrame) -> DataFrame:
    """Explode records into numbered lines, preserving the other columns."""
    return (
        records_df.select(
            "*", posexplode(split("record", "\n")).alias("_offset", "line")
        )
        .withColumn("line_no", col("line_no") + col("_offset"))
        .drop("record", "_offset")
    )


def _strip_bom(body: Column) -> Column:
    return when(body.startswith("\N{BYTE ORDER MARK}"), substr(body, lit(2))).otherwise(
        body
    )


def split_into_lines(body: Column) -> Column:
    """Split text on newlines, ignoring one trailing newline. Return null for empty text."""
    trimmed_body = when(body.endswith("\n"), left(body, F.length(body) - 1)).otherwise(
        body
    )
    return when(body != "", split(trimmed_body, "\n"))


def _split_body_lines() -> Column:
    return split_into_lines(col("body"))


def _forward_fill(
    lines: Column, name: str, value_fn: Callable[[Column], Column]
) -> Column:
    def fill_values(values: Column) -> Column:
        def expand_runs(starts: Column) -> Column:
            def expand_run(start: Column, run_index: Column) -> Column:
                end = coalesce(get(starts, run_index + 1), size(values))
                return array_repeat(get(values, start), end - start)

            return flatten(transform(starts, expand_run))

        start_markers = transform(
            values, lambda value, i: when(value.isNotNull() | (i == 0), i)
        )
        return bind(array_compact(start_markers), expand_runs)

    def build_row(filled_value: Column, i: Column) -> Column:
        line_no = (i + 1).cast("bigint").alias("line_no")
        return struct(line_no, get(lines, i).alias("line"), filled_value.alias(name))

    return transform(
        bind(transform(lines, lambda line: value_fn(line)), fill_values), build_row
    )


def _split_records(lines: Column, starts: RecordStartPredicate) -> Column:
    def build_records(boundaries: Column) -> Column:
        def build_record(start: Column, record_index: Column) -> Column:
            length = coalesce(get(boundaries, record_index + 1), size(lines)) - start
            record = struct(
                record_index.cast("bigint").alias("record_no"),
                (start + 1).cast("bigint").alias("line_no"),
                array_join(_slice_array(lines, start, length), "\n").alias("record"),
            )
            return when(length > 0, record)

        return array_compact(transform(boundaries, build_record))

    start_markers = transform(
        lines, lambda line, i: when(starts(line, get(lines, i - 1)), i)
    )
    return bind(array_prepend(array_compact(start_markers), 0), build_records)


def _slice_array(items: Column, start: Column, length: Column) -> Column:
    """Slice an array without ``slice``, which would copy the whole array for every record."""
    return transform(sequence(start, start + length - 1), lambda i: get(items, i))


def _add_line_numbers(text: DataFrame, folder: str) -> DataFrame:
    lines_df = text.select(
        *derive_file_columns(text.sparkSession, folder),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    ordering = Ordering(["file_id"], ["read_order"], col("split"))
    return checkpoint(
        with_running_measures(lines_df, ordering, line_no=running_row_number()).drop(
            "split", "read_order"
        )
    )


def _gather_records(lines: DataFrame, starts: RecordStartPredicate) -> DataFrame:
    is_start = is_true(starts(col("line"), col("above.line"))).cast("bigint")
    flagged_df = checkpoint(
        with_running_measures(lines, Ordering.by_line(), above=previous_row("line"))
        .withColumn("is_start", is_start)
        .drop("above")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    return checkpoint(
        with_running_measures(
            flagged_df, Ordering.by_line(), record_no=running_sum("is_start")
        )
        .groupBy(*FILE_COLUMNS, "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, "\n").alias("record"),
        )
    )


def create_recursive_reader(
    spark: SparkSession, name_glob: str = "*"
) -> DataFrameReader:
    """Return a reader that recursively loads files whose names match ``name_glob``."""
    reader = configure_for_jobs(spark).read
    return reader.options(recursiveFileLookup=True, pathGlobFilter=name_glob)


def _encode_file_name() -> Column:
    """Encode :data:`FILE_COLUMNS` as a file name that needs no further escaping."""

    def escape(name: str) -> Column:
        return translate(replace(url_encode(name), lit("*"), lit("%2A")), "%", "~")

    return concat_ws(
        ",",
        "file_id",
        escape("cluster_name"),
        escape("server"),
        epoch_micros("collected_at"),
    )


def _get_file_path() -> Column:
    return col("_metadata.file_path")


def _get_relative_path_parts(spark: SparkSession, folder: str) -> Column:
    """Return the path components relative to ``folder``, always including the last three."""
    depth = len(re.split("/+", filesystem.qualify_path(spark, folder).rstrip("/")))
    parts = split(_get_file_path(), "/+")
    return F.filter(parts, lambda _, i: (i >= depth) | (i >= size(parts) - 3))


def derive_file_columns(spark: SparkSession, folder: str) -> list[Column]:
    """Derive :data:`FILE_COLUMNS` from the path of each file read under ``folder``.

    Files written by :func:`unpack_collected_files` encode all four columns in their name. Any
    other file is expected at ``<cluster>/<server>/<name>``, at any depth: its ``file_id`` is a
    hash of its relative path, and ``collected_at`` is its modification time.
    """
    encoded_fields = split(
        regexp_extract_or_null(_get_file_path(), _ENCODED_FILE_NAME_PATTERN), ","
    )
    path_parts = split(substring_index(_get_file_path(), "/", -3), "/")
    path_hash = xxhash64(_get_relative_path_parts(spark, folder))

    def decode_name(index: int) -> Column:
        from_file_name = translate(get(encoded_fields, index + 1), "~", "%")
        from_directory = replace(get(path_parts, index), lit("+"), lit("%2B"))
        return url_decode(coalesce(from_file_name, from_directory))

    modified_micros = unix_micros(col("_metadata.file_modification_time"))
    collected_at = from_epoch_micros(
        coalesce(get(encoded_fields, 3).cast("bigint"), modified_micros)
    )
    return [
        coalesce(get(encoded_fields, 0).cast("bigint"), path_hash).alias("file_id"),
        decode_name(0).alias("cluster_name"),
        decode_name(1).alias("server"),
        collected_at.alias("collected_at"),
    ]


def list_log_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id`` and directory (``home``) of each file without an encoded name."""
    parts = _get_relative_path_parts(spark, folder)
    parent_dir = array_join(F.slice(parts, 1, size(parts) - 1), "/")
    files_df = (
        create_recursive_reader(spark)
        .load(folder, format="binaryFile")
        .where(~_get_file_path().rlike(_ENCODED_FILE_NAME_PATTERN))
    )
    return files_df.select(
        derive_file_columns(spark, folder)[0], parent_dir.alias("home")
    )


def load_collected_bodies(
    spark: SparkSession, data_dir: str, kind: str, table: str = "collected_files"
) -> DataFrame:
    """Read the rows of ``table`` that have the given ``kind`` and a non-null body."""
    files_df = load_table(spark, data_dir, table)
    matching_df = files_df.where((col("kind") == kind) & col("body").isNotNull())
    return matching_df.select(*FILE_COLUMNS, "body")


def load_collected_files(
    spark: SparkSession, data_dir: str, kind: str, table: str = "collected_files"
) -> TextFiles:
    """Load files of the given ``kind`` directly from ``table``."""
    return TextFiles.from_bodies(load_collected_bodies(spark, data_dir, kind, table))


def unpack_collected_files(
    spark: SparkSession, data_dir: str, kind: str, table: str = "collected_files"
) -> str:
    """Write collected files of the given ``kind`` to a scratch directory and return its path."""
    folder = scratch_folder(spark, kind)
    files_df = repartition_small_scan(
        load_collected_bodies(spark, data_dir, kind, table), "file_id"
    )
    # Subdirectories keep each listing short and let Spark list a large archive in parallel.
    subfolder = pmod(xxhash64("file_id"), lit(spark.sparkContext.defaultParallelism))
    is_empty = col("body") == ""
    suffix = when(is_empty, _EMPTY_FILE_SUFFIX).otherwise(".txt")
    file_name = concat(_encode_file_name(), suffix)
    text = when(is_empty, "\n").otherwise(col("body"))
    write_named_files(
        files_df.select(subfolder, file_name, text).toDF("subfolder", "name", "text"),
        folder,
    )
    return folder


def read_raw_files(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    raw_dir: str | None,
    table: str = "collected_files",
) -> TextFiles:
    """Read the text files in ``raw_dir`` if set; otherwise unpack and read the collected files."""
    return TextFiles.from_folder(
        spark, raw_dir or unpack_collected_files(spark, data_dir, kind, table)
    )
