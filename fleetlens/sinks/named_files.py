"""Writers that produce one named text file per row."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    struct,
)

from fleetlens import filesystem
from fleetlens.functions.columns import floor_div

_LINES_PER_PART = 100_000


def write_named_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``text`` to ``subfolder/name`` under ``folder``, which must not exist yet.

    On storage that requires Spark's connectors and credentials, each file is written as a single
    newline-terminated part file under ``subfolder=.../name=...``. On a mounted file system that would
    cost a directory and a rename per file, so the text is written directly, byte for byte.
    """
    spark = files_df.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    qualified_path = filesystem.qualify_path(spark, folder)
    if qualified_path.startswith("file:"):
        _write_atomically(files_df, quote(qualified_path, safe=":/@"))
        filesystem.create_file(spark, f"{folder}/_SUCCESS")
    else:
        stripped_df = files_df.select(
            "subfolder", "name", regexp_replace("text", r"\n\z", "")
        )
        stripped_df.write.partitionBy("subfolder", "name").text(folder)


def _write_atomically(files_df: DataFrame, uri: str) -> None:
    """Write to a hidden temp file and then rename it, so a failed task never exposes a partial file."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(
                batch["name"].to_pylist(), batch["text"], strict=True
            ):
                parent_dir = f"{root}/{name}".rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    paths_df = files_df.select(
        concat_ws("/", "subfolder", "name").alias("name"), "text"
    )
    paths_df.mapInArrow(write_batches, "name string").count()


def write_lines_per_file(lines: DataFrame, text: str, folder: str) -> None:
    """Write the ``text`` column to one subdirectory per ``file_id``, ordered by ``line_no``.

    Large files are split into parts that are written in parallel. Part names sort in line order.
    """
    part_name = format_string("part-%06d.txt", floor_div("line_no", _LINES_PER_PART))
    sorted_lines = sort_array(collect_list(struct("line_no", text)))[text]
    parts_df = lines.groupBy(
        col("file_id").alias("subfolder"), part_name.alias("name")
    ).agg(concat(array_join(sorted_lines, "\n"), lit("\n")).alias("text"))
    write_named_files(parts_df, folder)
