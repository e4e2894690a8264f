"""Parquet tables with atomic commits, without a table format such as Delta or Iceberg.

Each commit creates a new versioned folder, and readers see only committed folders. Rewriting a
committed version is a no-op, so replays are idempotent. A table supports one writer at a time.
Superseded folders are no longer read; expiring them is left to the storage layer.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from touchtrail.sources.folders import list_committed_folders

DELETED = "deleted"

_ADDED = "added"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDER_NAME = re.compile(rf"({_ADDED}|{_SNAPSHOT}|{_CHANGES})-(?:([0-9]+)-)?([0-9]+)")
_COMPACTION_FACTOR = 4
# Small pages without dictionary encoding allow fine-grained data skipping on filtered reads.
_DATA_SKIPPING_OPTIONS = {
    "parquet.page.row.count.limit": 2_000,
    "parquet.enable.dictionary": False,
}


class _VersionFolder(NamedTuple):
    """A folder containing versions ``first`` through ``last``, inclusive."""

    last: int
    first: int
    kind: str


class _VersionFolderIndex:
    """Index of a table's committed folders. The listing is cached after the first write."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._written: list[_VersionFolder] = []

    def latest_version(self) -> int | None:
        return max((entry.last for entry in self._folders()), default=None)

    def _folders(self) -> list[_VersionFolder]:
        if self._written:
            return self._written
        matches = map(
            _FOLDER_NAME.fullmatch, list_committed_folders(self._spark, self._folder)
        )
        return [
            _VersionFolder(int(match[3]), int(match[2] or match[3]), match[1])
            for match in matches
            if match
        ]

    def _has(self, version: int) -> bool:
        return any(entry.first <= version <= entry.last for entry in self._folders())

    def _path(self, entry: _VersionFolder) -> str:
        versions = "-".join(
            f"{version:010d}" for version in sorted({entry.first, entry.last})
        )
        return f"{self._folder}/{entry.kind}-{versions}"

    def _write(self, rows: DataFrame, entry: _VersionFolder, **options: object) -> None:
        committed = self._folders()
        rows.write.mode("overwrite").options(**options).parquet(self._path(entry))
        self._written = [*committed, entry]


class AppendLog(_VersionFolderIndex):
    """A versioned, append-only log whose files are sorted by ``order``.

    Before each append, four folders spanning the same number of versions are compacted into one.
    This keeps read and write amplification logarithmic in the number of versions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, order: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._order = list(order) or self._schema.fieldNames()[:1]

    def append(self, rows: DataFrame, version: int) -> None:
        if self._has(version):
            return
        while len(tier := self._newest_alike()) == _COMPACTION_FACTOR:
            self._write_sorted(
                self._scan(tier), _VersionFolder(tier[0].last, tier[-1].first, _ADDED)
            )
        self._write_sorted(rows, _VersionFolder(version, version, _ADDED))

    def read(self, after: int | None = None, up_to: int | None = None) -> DataFrame:
        """Read the rows in the version range ``(after, up_to]``. Both bounds are optional."""
        return self._scan(self._cover(after, up_to))

    def _cover(
        self, after: int | None = None, up_to: int | None = None
    ) -> list[_VersionFolder]:
        """Return the minimal set of folders covering the version range, newest first."""
        selected = []
        for entry in sorted(
            self._folders(), key=lambda entry: (-entry.last, entry.first)
        ):
            in_range = (after is None or entry.first > after) and (
                up_to is None or entry.last <= up_to
            )
            if in_range and (not selected or entry.last < selected[-1].first):
                selected.append(entry)
        return selected

    def _newest_alike(self) -> list[_VersionFolder]:
        candidates = self._cover()[:_COMPACTION_FACTOR]
        return (
            candidates
            if len({entry.last - entry.first for entry in candidates}) == 1
            else []
        )

    def _scan(self, folders: list[_VersionFolder]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._path, folders))

    def _write_sorted(self, rows: DataFrame, entry: _VersionFolder) -> None:
        rebalanced = rows.select(*self._schema.fieldNames()).hint(
            "rebalance", self._order[0]
        )
        self._write(
            rebalanced.sortWithinPartitions(*self._order),
            entry,
            **_DATA_SKIPPING_OPTIONS,
        )


class VersionedTable(_VersionFolderIndex):
    """A merge-on-read table in which each version is a full snapshot or a set of changed rows.

    If a write is interrupted, the previous version remains readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        changes_per_snapshot: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._keys = list(keys)
        self._values = [name for name in self._columns if name not in keys]
        self._changes_per_snapshot = changes_per_snapshot

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version, or the latest version at or before ``as_of``."""
        active = self._live(as_of)
        stored = self._stored_rows(active)
        return (self._per_key(stored) if len(active) > 1 else stored).select(
            *self._columns
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table's contents by writing ``rows`` as a full snapshot."""
        if not self._has(version):
            snapshot = self._stamped(rows.withColumn(DELETED, lit(False)), version)
            self._write(snapshot, _VersionFolder(version, version, _SNAPSHOT))

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert one row per changed key. Rows with the optional ``deleted`` flag are deletes."""
        if self._has(version):
            return
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        active = self._live()
        versioned = self._stamped(changes, version)
        if not active:
            self.replace(changes.filter(~col(DELETED)), version)
        elif len(active) > self._changes_per_snapshot:
            self.replace(
                self._per_key(self._stored_rows(active).unionByName(versioned)), version
            )
        else:
            self._write(versioned, _VersionFolder(version, version, _CHANGES))

    def _live(self, as_of: int | None = None) -> list[_VersionFolder]:
        """Return the folders for the latest snapshot and all subsequent changes."""
        folders = [
            entry for entry in self._folders() if as_of is None or entry.last <= as_of
        ]
        base_version = max(
            (entry.last for entry in folders if entry.kind == _SNAPSHOT), default=0
        )
        return [entry for entry in folders if entry.last >= base_version]

    def _stored_rows(self, folders: list[_VersionFolder]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, {DELETED} boolean, version bigint"
        )
        return reader.parquet(*map(self._path, folders))

    def _per_key(self, stored: DataFrame) -> DataFrame:
        latest = max_by(struct(*self._values, DELETED), "version").alias("newest")
        rows = stored.groupBy(*self._keys).agg(latest).select(*self._keys, "newest.*")
        return rows.filter(~col(DELETED))

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.select(
            *self._columns, DELETED, lit(version).cast("bigint").alias("version")
        )


class CountTable(VersionedTable):
    """A table whose upserts increment counts without reading them. All-zero rows are dropped."""

    def _per_key(self, stored: DataFrame) -> DataFrame:
        sums = stored.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in self._values)
        )
        return sums.filter(" OR ".join(f"{name} != 0" for name in self._values))
