"""Helpers for running Python UDFs on size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetlens import llm

MAX_BATCH_BYTES = 4 * 2**20
MAX_SLICE_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(llm)


def _split_batch(values: pa.Array) -> Iterator[pa.Array]:
    """Recursively halve a batch until each slice fits :data:`MAX_SLICE_BYTES` or has one value."""
    if len(values) > 1 and values.nbytes > MAX_SLICE_BYTES:
        yield from _split_batch(values[: len(values) // 2])
        yield from _split_batch(values[len(values) // 2 :])
    elif len(values):
        yield values


def map_batches(
    values: Column,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array | list]],
    return_type: str,
) -> Column:
    """Apply an Arrow UDF to slices of ``values``, producing one ``return_type`` result per row.

    ``mapper_factory`` runs once per task and returns the function applied to each slice, so it can
    build lookup tables shared by all slices. Both the JVM and Python hold several copies of a
    batch, so this lowers the session's Arrow batch size limit unless the user has already set it.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            for batch_slice in _split_batch(batch):
                yield pa.array(mapper(batch_slice), arrow_type)

    return mapped(values)


def map_texts(
    text: Column, func: Callable[[str | None], object], return_type: str
) -> Column:
    """Apply ``func`` to each row's full text, after replacing invalid UTF-8 bytes with U+FFFD."""

    def map_slice(texts: pa.Array) -> list:
        return [func(value) for value in texts.to_pylist()]

    return map_batches(make_valid_utf8(text), lambda: map_slice, return_type)
