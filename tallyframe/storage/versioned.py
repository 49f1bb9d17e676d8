"""Versioned Parquet tables that are safe to rewrite after a rerun, a crash or a batch replay.

Every write goes to a new subfolder and becomes visible only once its commit marker exists:

    <table>/from-10000/from-12300/version-0000012345-attempt-000/part-....parquet
    <table>/from-10000/from-12300/version-0000012345-attempt-000/_COMPLETE

Readers therefore never see a partial write, and nothing is overwritten or deleted. A table supports
one writer at a time. Versions are grouped into nested range folders of 10,000 and 100, so finding
the latest takes three small directory listings regardless of the length of the history.

To reclaim space, delete the subfolders that are no longer read: uncommitted writes, superseded
attempts at a committed version, and versions before the latest full snapshot. That snapshot is the
latest version for a table read with `read`, and the latest version divisible by
`SNAPSHOT_INTERVAL` for a `KeyedTable`. A table read with `read_all` needs all of its versions.
"""

import json
import logging
import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyframe.functions.columns import quoted
from tallyframe.storage.folders import Folder

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"
_SCHEMA_FILE = "_SCHEMA"
_VERSION_FOLDER_PATTERN = re.compile(r"version-(\d+)-attempt-(\d+)")
_RANGE_FOLDER_PATTERN = re.compile(r"from-(\d+)")
_VERSION_RANGE_SIZES = (10_000, 100)
_VERSION_COLUMN = "_version"

# A keyed table writes a full snapshot at every version divisible by this interval.
# Existing tables depend on this value.
SNAPSHOT_INTERVAL = 16


class WriteAttempt(NamedTuple):
    """A single attempt to write a table version."""

    version: int
    attempt: int

    @property
    def folder_name(self) -> str:
        prefix = "".join(
            f"from-{self.version // size * size}/" for size in _VERSION_RANGE_SIZES
        )
        return f"{prefix}version-{self.version:010d}-attempt-{self.attempt:03d}"


class VersionedTable:
    """A table with numbered versions. Rewriting a version supersedes its previous contents."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Commit `df` as `version` (the next version by default) and return the stored data."""
        if version is None:
            version = self.next_version()
        last_write = next(self._writes(self._folder, version), None)
        attempt = (
            last_write.attempt + 1
            if last_write and last_write.version == version
            else 0
        )
        folder_name = WriteAttempt(version, attempt).folder_name
        df.write.partitionBy(*partition_by).parquet(self._folder.child(folder_name))
        self._folder.create_text(f"{folder_name}/{_SCHEMA_FILE}", df.schema.json())
        self._folder.create_text(f"{folder_name}/{_COMMIT_MARKER}", "")
        logger.info("stored %s", self._folder.child(folder_name))
        return self._spark.read.schema(df.schema).parquet(
            self._folder.child(folder_name)
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        latest = next(self.history(), None)
        return 0 if latest is None else latest.version + 1

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.next_version() > 0

    def history(self, through: int | None = None) -> Iterator[WriteAttempt]:
        """Yield the latest committed attempt for each version up to `through`, newest first."""
        max_version = math.inf if through is None else through
        for write in self._writes(self._folder, max_version):
            if write.version <= max_version and self._folder.holds(
                f"{write.folder_name}/{_COMMIT_MARKER}"
            ):
                max_version = write.version - 1
                yield write

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest version, for tables where each write is a full snapshot."""
        latest = next(self.history(through), None)
        return self.read_writes([latest] if latest else [])

    def read_all(self, through: int | None = None) -> DataFrame:
        """Read the union of all versions, for tables where each write is an append."""
        return self.read_writes(list(self.history(through)))

    def read_writes(self, writes: Sequence[WriteAttempt]) -> DataFrame:
        """Read the given writes using the schema of the first."""
        if not writes:
            raise FileNotFoundError(
                f"nothing has been stored in {self._folder.path} yet"
            )
        return self._read(writes[0], [write.folder_name for write in writes])

    def read_parts(
        self, partition_column: str, partitions: Mapping[int, Collection]
    ) -> DataFrame:
        """Read selected partitions of selected versions, dropping the partition column.

        `partitions` maps each version to the partition values (dates or numbers) to read. No other
        partition is listed or opened.
        """
        writes = [next(self.history(version), None) for version in partitions]
        if not writes or [write and write.version for write in writes] != list(
            partitions
        ):
            raise FileNotFoundError(
                f"{self._folder.path} lacks some of the versions {list(partitions)}"
            )
        subpaths = [
            f"{write.folder_name}/{partition_column}={value}"
            for write in writes
            for value in partitions[write.version]
        ]
        return self._read(max(writes), subpaths, recursiveFileLookup="true").drop(
            partition_column
        )

    def _read(
        self, schema_source: WriteAttempt, subpaths: Sequence[str], **options: str
    ) -> DataFrame:
        schema = json.loads(
            self._folder.read_text(f"{schema_source.folder_name}/{_SCHEMA_FILE}")
        )
        reader = self._spark.read.schema(StructType.fromJson(schema)).options(**options)
        return reader.parquet(*map(self._folder.child, subpaths))

    def _writes(self, folder: Folder, through: float) -> Iterator[WriteAttempt]:
        """Yield all attempts up to `through`, newest first, listing range folders lazily."""
        names = folder.names()
        range_starts = [
            int(match[1])
            for match in map(_RANGE_FOLDER_PATTERN.fullmatch, names)
            if match
        ]
        for range_start in sorted(range_starts, reverse=True):
            if range_start <= through:
                yield from self._writes(
                    folder.subfolder(f"from-{range_start}"), through
                )
        matches = filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, names))
        writes = [WriteAttempt(int(match[1]), int(match[2])) for match in matches]
        yield from sorted(
            (write for write in writes if write.version <= through), reverse=True
        )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts. Null is a valid key.

    Most versions store only the changed rows, so the cost of an upsert scales with its changes.
    Periodic full snapshots limit the number of versions that a reader must merge.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.versions = VersionedTable(spark, path)
        self._keys = list(keys)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or replace rows from `changes_df`, which must have at most one row per key.

        The latest version can be rewritten, for example after a crash; older versions cannot.
        """
        latest_version = self.versions.next_version() - 1
        if version < latest_version:
            raise ValueError(
                f"version {version} is older than the stored version {latest_version}"
            )
        df = changes_df.withColumn(_VERSION_COLUMN, lit(version).cast("bigint"))
        if version % SNAPSHOT_INTERVAL == 0 and self.exists(through=version - 1):
            df = self._newest_per_key(df.unionByName(self._changes(version - 1)[0]))
        self.versions.write(df, version)

    def exists(self, through: int | None = None) -> bool:
        """Return whether any version up to `through` has been committed."""
        return next(self.versions.history(through), None) is not None

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of version `through` (the latest version by default)."""
        df, version_count = self._changes(through)
        if version_count > 1:
            df = self._newest_per_key(df)
        return df.drop(_VERSION_COLUMN)

    def _changes(self, through: int | None) -> tuple[DataFrame, int]:
        """Return the rows from the last snapshot onward and the number of versions read."""
        writes = []
        for write in self.versions.history(through):
            writes.append(write)
            if write.version % SNAPSHOT_INTERVAL == 0:
                break
        return self.versions.read_writes(writes), len(writes)

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        latest_version = F.max(_VERSION_COLUMN).over(
            Window.partitionBy(*map(quoted, self._keys))
        )
        flagged_df = df.withColumn("_is_newest", col(_VERSION_COLUMN) == latest_version)
        return flagged_df.filter("_is_newest").drop("_is_newest")
