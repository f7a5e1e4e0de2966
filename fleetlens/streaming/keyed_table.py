"""A persistent table for streaming upserts whose cost does not grow with the table's history."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.functions.columns import floor_div
from fleetlens.functions.times import time_bucket_index
from fleetlens.operators.rows import keep_last_per_key
from fleetlens.operators.skew import join_skewed
from fleetlens.sinks.tables import Manifest, VersionedTable

MAX_FOLDERS_PER_PARTITION = 16


@dataclass(frozen=True)
class TimePartitioner:
    """Partition a timestamp column into intervals of length ``span``."""

    column: str
    span: timedelta

    def number(self) -> Column:
        return time_bucket_index(self.column, self.span)


@dataclass(frozen=True)
class RangePartitioner:
    """Partition an integer column into ranges of ``width`` values."""

    column: str
    width: int = 10_000_000

    def number(self) -> Column:
        return floor_div(self.column, self.width)


@dataclass(frozen=True)
class HashPartitioner:
    """Hash a column into a fixed number of partitions, for keys with no natural order."""

    column: str
    buckets: int = 16

    def number(self) -> Column:
        return pmod(xxhash64(self.column), lit(self.buckets))


class KeyedTable:
    """A table upserted by ``keys``, keeping the row with the highest ``precedence`` value.

    By default the latest batch takes precedence. Each batch writes only its own rows and uses its
    batch ID as the version number, so replays are idempotent. Lookups scan only the partitions
    they need, and a partition is compacted only after :data:`MAX_FOLDERS_PER_PARTITION` batches
    have appended to it. All rows for a key must map to the same partition. Readers see only rows
    matching the ``live`` predicate, without the ``hidden`` columns.
    """

    def __init__(
        self,
        versions: VersionedTable,
        schema: StructType,
        keys: Sequence[str],
        partitioning: TimePartitioner | RangePartitioner | HashPartitioner,
        precedence: str = "_batch",
        live: str = "true",
        hidden: Sequence[str] = (),
    ) -> None:
        self.versions = versions
        self.partitioning = partitioning
        self._schema = StructType([*schema, StructField("_batch", LongType())])
        self._view = Manifest(
            partitioning=repr(partitioning),
            keys=keys,
            precedence=precedence,
            live=live,
            hidden=[*hidden, "_batch", "part"],
        )
        if (stored_partitioning := versions.contents().partitioning) not in (
            "",
            repr(partitioning),
        ):
            raise ValueError(
                f"{versions.path} is partitioned {stored_partitioning}, which cannot be changed"
            )

    def parts(self) -> list[int]:
        """Return the IDs of the non-empty partitions."""
        return [
            int(name.removeprefix("part=")) for name in self.versions.contents().parts
        ]

    def revisions(self, partition_ids: Iterable[int]) -> DataFrame:
        """Read the given partitions with their ``_batch`` column, including superseded rows."""
        partition_folders = self.versions.contents().parts
        folders = [
            folder
            for partition_id in partition_ids
            for folder in partition_folders.get(f"part={partition_id}", ())
        ]
        return self.versions.scan(folders, self._schema)

    def current(self, revisions_df: DataFrame) -> DataFrame:
        """Keep the highest-precedence revision of each key."""
        return keep_last_per_key(revisions_df, self._view.keys, [self._view.precedence])

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, ignoring the ``live`` predicate."""
        partition_ids = [
            row[0]
            for row in keys_df.select(self.partitioning.number()).distinct().collect()
        ]
        matched_df = join_skewed(
            self.revisions(partition_ids),
            keys_df.distinct(),
            keys_df.columns,
            "left_semi",
        )
        return self.current(matched_df).select(*self._schema.names).drop("_batch")

    def read(self) -> DataFrame:
        """Return the reader-visible rows, or an empty DataFrame before the first batch."""
        if any(self.versions.newest_first()):
            return self.versions.read()
        return self.revisions(()).drop(*self._view.hidden)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one micro-batch."""
        with_batch_id_df = changes_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        rows_df = with_batch_id_df.select(*self._schema.names)
        if batch_id in self.versions.versions(since=batch_id):
            # A stateful stream commits a batch's state only after all its rows are consumed.
            rows_df.write.format("noop").mode("append").save()
            return
        partition_folders = self.versions.contents().parts
        partitions_to_compact = [
            name
            for name in partition_folders
            if len(partition_folders[name]) >= MAX_FOLDERS_PER_PARTITION
        ]
        if partitions_to_compact:
            folders = [
                folder
                for name in partitions_to_compact
                for folder in partition_folders[name]
            ]
            rows_df = self.current(
                rows_df.unionByName(self.versions.scan(folders, self._schema))
            )
        partitioned_df = rows_df.withColumn("part", self.partitioning.number())
        self.versions.extend(
            partitioned_df,
            batch_id,
            "part",
            replaced=partitions_to_compact,
            view=self._view,
        )
