"""Read stored tables as streams and run streaming queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from fleetlens import filesystem
from fleetlens.functions.times import DAY, epoch_micros
from fleetlens.sinks.output import JobOutput
from fleetlens.sources.tables import load_table, get_table_path
from fleetlens.streaming.keyed_table import TimePartitioner, KeyedTable

MAX_BATCH_BYTES = 64 * 2**30


def read_table_stream(
    data_dir: str, name: str, arrival_col: str, output: JobOutput, num_batches: int
) -> DataFrame:
    """Stream a table in roughly ``num_batches`` micro-batches, or more if they would be too large.

    A directory is streamed in place, and later runs pick up newly added files. A single-file table
    is first range-partitioned by ``arrival_col`` and staged once in the job's output directory.
    """
    spark = output.spark
    table_df = load_table(spark, data_dir, name)
    source_path = get_table_path(data_dir, name)
    if not filesystem.is_directory(spark, source_path):
        num_partitions = num_batches * spark.sparkContext.defaultParallelism
        staging_table = output.table("input")
        table_df = staging_table.publish(
            table_df.repartitionByRange(num_partitions, arrival_col), version=1
        )
        source_path = staging_table.folder()
    total_bytes, num_files = filesystem.get_directory_size(spark, source_path)
    # Files do not fill a batch exactly, so add one average file size to avoid a leftover batch.
    bytes_per_trigger = min(
        total_bytes // num_batches + total_bytes // max(num_files, 1) + 1,
        MAX_BATCH_BYTES,
    )
    reader = spark.readStream.schema(table_df.schema).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    return reader.parquet(filesystem.qualify_path(spark, source_path))


def deduplicate_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    watermark_delay: timedelta | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Deduplicate a stream by ``keys``, assuming duplicates have the same ``time_col`` value.

    Without ``watermark_delay``, no late rows are dropped and the on-disk state grows with the
    stream. With it, a watermark on the added ``event_time`` column expires the state; rows behind
    the watermark are dropped and counted in the job summary.
    """
    events_df = stream_df.withColumn(
        "event_time", timestamp_micros(epoch_micros(time_col))
    )
    if watermark_delay is not None:
        events_df = events_df.withWatermark(
            "event_time", f"{math.ceil(watermark_delay.total_seconds())} seconds"
        )
    return events_df.dropDuplicates([*keys, "event_time"])


def _run_available_now(writer: DataStreamWriter, output: JobOutput) -> None:
    writer = writer.option("checkpointLocation", output.path("checkpoint"))
    query = writer.trigger(availableNow=True).start()
    dropped_by_batch, is_done = {}, False
    while not is_done:
        # Spark retains progress only for recent batches, so poll the metrics while the query runs.
        is_done = query.awaitTermination(10)
        for progress in query.recentProgress:
            dropped_by_batch[progress.batchId] = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
    if any(dropped_by_batch.values()):
        output.report(late_rows_dropped=sum(dropped_by_batch.values()))


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: JobOutput,
) -> None:
    """Pass each micro-batch of new or updated rows to ``process_batch``.

    The callback must be idempotent because batches can be replayed.
    """
    _run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), output
    )


def write_stream_to_table(
    stream_df: DataFrame, output: JobOutput, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table partitioned by ``window_start`` and return it."""
    table = KeyedTable(
        output.table(name),
        stream_df.schema,
        keys,
        TimePartitioner("window_start", 7 * DAY),
    )
    run_batches(stream_df, table.merge, output)
    return table.read()


def write_stream_to_files(
    stream_df: DataFrame, output: JobOutput, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to Parquet files exactly once and return all rows written so far."""
    path = output.path(name)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_available_now(writer, output)
    return output.spark.read.schema(stream_df.schema).parquet(path)
