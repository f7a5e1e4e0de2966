"""Safe write patterns for Parquet tables, which have no built-in transaction support."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import chain, groupby, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens import filesystem
from fleetlens.operators.rows import keep_last_per_key
from fleetlens.operators.sync import are_tables_equal

_PUBLISH_MARKER = "_PUBLISHED"
_MANIFEST_FILE = "_contents.json"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-\w+")


class VerificationError(RuntimeError):
    """Written data failed validation and was not published."""


def require_empty(violations_df: DataFrame, problem: str) -> None:
    """Raise :class:`VerificationError` if ``violations_df`` contains any rows."""
    if not violations_df.isEmpty():
        raise VerificationError(problem)


def require_equal(
    expected: DataFrame,
    written: DataFrame,
    problem: str,
    expected_sums: DataFrame | None = None,
) -> None:
    """Raise :class:`VerificationError` unless both tables have the same rows, counting duplicates."""
    if not are_tables_equal(expected, written, expected_sums):
        raise VerificationError(problem)


def _write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str], mode: str
) -> None:
    if partition_by:
        # Rebalancing avoids small files while still splitting skewed partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(folder)


def append_new_rows(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose keys are not yet in the table and return the full table.

    The append is idempotent: a rerun adds nothing, and a retry completes a partial write.
    """
    spark = df.sparkSession
    new_df = df
    if filesystem.exists(spark, path):
        existing_keys_df = spark.read.schema(df.schema).parquet(path).select(*keys)
        new_df = df.join(existing_keys_df, list(keys), "left_anti")
    _write_parquet(new_df, path, partition_by, "append")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class Manifest:
    """Metadata for a table version, stored in that version's folder.

    ``parts`` maps each partition to its data folders, from this and earlier versions.
    If ``keys`` is set, reads keep the row with the highest ``precedence`` per key, then filter on
    the ``live`` predicate. ``hidden`` columns are internal to the writer.
    """

    schema: dict = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    partitioning: str = ""
    keys: Sequence[str] = ()
    precedence: str = ""
    live: str = "true"
    hidden: Sequence[str] = ()


class VersionedTable:
    """A single-writer table stored as a folder of numbered, immutable versions.

    Each attempt writes to its own folder, which becomes visible only once a publish marker is
    added. An interrupted job or failed validation therefore leaves the previous version current.
    A version may reference folders of earlier ones; :meth:`read` resolves them into the full table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Lazily yield the number and folder of each published version, newest first."""
        names = filesystem.list_directory(self.spark, self.path)
        matches = filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, names))
        for number, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            if filesystem.exists(self.spark, f"{self.path}/{name}/{_PUBLISH_MARKER}"):
                yield number, f"{self.path}/{name}"

    def versions(self, since: int = 0) -> dict[int, str]:
        """Map published version numbers from ``since`` onward to their folders, newest first."""
        return dict(takewhile(lambda version: version[0] >= since, self.newest_first()))

    def next_version(self) -> int:
        """Return the next version number, starting at 1."""
        return next((number for number, _ in self.newest_first()), 0) + 1

    def folder(self, version: int | None = None) -> str:
        """Return the folder of a version, by default the current one."""
        for number, folder in self.newest_first():
            if version in (None, number):
                return folder
        raise FileNotFoundError(f"{self.path} has no such published version")

    def contents(self, version: int | None = None) -> Manifest:
        """Return a version's manifest; defaults to the current one, or an empty one if none exists."""
        if version is None and not any(self.newest_first()):
            return Manifest()
        manifest_json = filesystem.read_file(
            self.spark, f"{self.folder(version)}/{_MANIFEST_FILE}"
        )
        return Manifest(**json.loads(manifest_json))

    def publish_files(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> str:
        """Call ``write_fn`` to populate a new version folder, publish it and return its path.

        If ``version`` is given and already published, nothing is written, which lets a restarted
        job skip completed steps.
        """
        if version is None:
            version = self.next_version()
        elif folder := self.versions(since=version).get(version):
            return folder
        folder = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        write_fn(folder)
        filesystem.create_file(self.spark, f"{folder}/{_PUBLISH_MARKER}")
        return folder

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Publish ``df`` as a full snapshot of the table and return the data read back from storage.

        ``check`` validates the written rows first and may raise to abort the publish.
        """

        def write_snapshot(folder: str) -> None:
            _write_parquet(df, folder, partition_by, "error")
            if check:
                check(self.scan([_basename(folder)], df.schema))
            self._describe(
                folder, Manifest(df.schema.jsonValue(), {"": [_basename(folder)]})
            )

        return self.scan(
            [_basename(self.publish_files(write_snapshot, version))], df.schema
        )

    def extend(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: str | None = None,
        replaced: Collection[str] | None = (),
        view: Manifest = Manifest(),
    ) -> None:
        """Publish an incremental version that adds ``df`` without copying existing data.

        Partitions in ``replaced``, named ``column=value``, are overwritten; None overwrites every
        partition present in ``df``. ``view`` defines how the table is read.
        """

        def write_increment(folder: str) -> None:
            _write_parquet(df, folder, [partition_by] if partition_by else [], "error")
            names = filesystem.list_directory(self.spark, folder)
            written_parts = (
                [name for name in names if "=" in name] if partition_by else [""]
            )
            dropped_parts = set(written_parts if replaced is None else replaced)
            previous_parts = self.contents().parts
            parts = {
                name: previous_parts[name]
                for name in previous_parts
                if name not in dropped_parts
            }
            for name in written_parts:
                parts.setdefault(name, []).append(f"{_basename(folder)}/{name}")
            self._describe(
                folder, replace(view, schema=df.schema.jsonValue(), parts=parts)
            )

        self.publish_files(write_increment, version)

    def read(
        self, version: int | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table as of a version (default: current), optionally limited to ``parts``.

        An unversioned, append-only folder is read as plain Parquet.
        """
        manifest = self.contents(version)
        if not manifest.schema:
            entries = filesystem.list_directory(self.spark, self.path)
            if not entries or any(map(_VERSION_FOLDER_PATTERN.fullmatch, entries)):
                raise FileNotFoundError(f"{self.path} has no published version")
            return self.spark.read.parquet(self.path)
        partition_names = manifest.parts if parts is None else parts
        folders = chain.from_iterable(manifest.parts[name] for name in partition_names)
        required_fields = [
            column
            for column in StructType.fromJson(manifest.schema)
            if column.name not in manifest.hidden or column.name == manifest.precedence
        ]
        df = self.scan(folders, StructType(required_fields))
        if manifest.keys:
            df = keep_last_per_key(df, manifest.keys, [manifest.precedence]).where(
                manifest.live
            )
        return df.drop(*manifest.hidden)

    def changed_parts(self, since: int) -> list[str]:
        """Return the partitions written in version ``since`` or later."""
        return [
            name
            for name, folders in self.contents().parts.items()
            if int(_VERSION_FOLDER_PATTERN.match(folders[-1])[1]) >= since
        ]

    def scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read all rows in the given table folders, including superseded rows."""

        def get_reader_options(folder: str) -> dict[str, str]:
            version, _, partition = folder.partition("/")
            is_in_schema = partition.partition("=")[0] in schema.names
            return {"basePath": f"{self.path}/{version}"} if is_in_schema else {}

        def read_folders(
            options: dict[str, str], folder_names: Iterable[str]
        ) -> DataFrame:
            reader = self.spark.read.schema(schema).options(**options)
            return reader.parquet(
                *[f"{self.path}/{name}" for name in folder_names]
            ).select(*schema.names)

        dfs = [
            read_folders(*group)
            for group in groupby(sorted(folders), get_reader_options)
        ]
        return reduce(DataFrame.unionByName, dfs or [read_folders({}, [])])

    def _describe(self, folder: str, manifest: Manifest) -> None:
        filesystem.create_file(
            self.spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
