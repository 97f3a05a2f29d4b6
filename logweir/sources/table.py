"""Output tables with atomic, idempotent writes.

Spark's own overwrite deletes the old files before the new ones are in place, and its append cannot
tell a retry from new data. Each write is therefore staged in a hidden folder and committed by a
single rename, as ``version=N/<partition>=<value>/``, with a manifest of the table's active folders.

Replaced folders and outdated manifests are deleted if this run wrote them, through any ``Table``
instance. Those from other runs are dropped from the table but remain on disk; see
``list_obsolete_folders``.
"""

import json
import time
from collections.abc import Callable, Iterable, Sequence
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweir.sources.folders import Folder, DiskUsage

_MANIFEST = "_manifest.json"

# Retention period for replaced files, so that in-flight queries can finish reading them.
READER_GRACE_SECONDS = 3600

# Always retain the latest versions, so that a stale writer hits a version number conflict.
RETAINED_VERSIONS = 3

# Obsolete paths written by this run: table root -> {relative path: time it became obsolete}.
_unneeded: dict[str, dict[str, float]] = {}
_vacuum_lock = Lock()


class LoadId(NamedTuple):
    """Idempotency key for a write. Numbers increase monotonically within a source."""

    source: str
    number: int = 0


class ConcurrentWriteError(RuntimeError):
    """Another writer replaced the same rows first. Nothing was changed; run the job again."""


class _Version(NamedTuple):
    number: int
    folders: list[str]
    loads: dict[str, int]

    def holds(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None and self.loads.get(load_id.source, -1) >= load_id.number
        )


_EMPTY_VERSION = _Version(0, [], {})


def _read_latest_version(
    root: Folder, cached_version: _Version = _EMPTY_VERSION
) -> _Version:
    number = max(root.numbers("version="), default=0)
    if number == cached_version.number:
        return cached_version
    return _Version(
        number, **json.loads((root / f"version={number}").read_text(_MANIFEST))
    )


def list_obsolete_folders(root: Folder) -> list[str]:
    """List the obsolete paths of all tables at or below ``root``, for storage cleanup."""
    latest = _read_latest_version(root)
    if not latest.number:
        return [
            path
            for name in root.subfolders()
            for path in list_obsolete_folders(root / name)
        ]
    obsolete = []
    for number in (n for n in root.numbers("version=") if n < latest.number):
        version = f"version={number}"
        on_disk = {f"{version}/{name}" for name in (root / version).subfolders()}
        is_expired = (
            on_disk.isdisjoint(latest.folders)
            and number <= latest.number - RETAINED_VERSIONS
        )
        obsolete += (
            [version] if is_expired else sorted(on_disk.difference(latest.folders))
        )
    return [f"{root.path}/{folder}" for folder in obsolete]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2])


class Table:
    """A versioned Parquet table with a declared schema and at most one partition column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._version = _EMPTY_VERSION

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def holds(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been committed."""
        return self._latest().holds(load_id)

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return not self.folders()

    def partitions(self) -> list[str]:
        """Return the partition values that have data files, as strings."""
        return sorted({_parse_partition_value(folder) for folder in self.folders()})

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the active folders relative to the root, optionally filtered by partition."""
        folders = self._latest().folders
        if partitions is None:
            return folders
        partition_values = {str(value) for value in partitions}
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def usage(self, folders: Iterable[str]) -> DiskUsage:
        """Return the file count and total size of the given folders."""
        usages = [(self.root / folder).usage() for folder in folders]
        return DiskUsage(
            sum(usage.files for usage in usages), sum(usage.bytes for usage in usages)
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current rows. Passing ``partitions`` prunes the others before file listing."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in the given folders."""
        if not folders:
            nulls = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
            return self.spark.range(0).selectExpr(*nulls).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.path)
        paths = [f"{self.root.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).selectExpr(*self.columns)

    def read_disk(self) -> DataFrame:
        """Read all files under the root, including replaced ones, like a plain Parquet reader."""
        self.root.create()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.root.path)
            .selectExpr(*self.columns)
        )

    def missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        return (
            rows if self.is_empty() else rows.join(self.read(), list(key), "left_anti")
        )

    def append(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Append rows, unless the load has already been committed."""
        self.replace([], rows, load_id)

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table."""
        self.append(self.missing(rows, key))

    def overwrite(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the table. Vacuum immediately unless a streaming ``load_id`` is given."""
        self.replace(self.folders(), rows, load_id)
        if load_id is None:
            self.sweep()

    def rewrite(
        self,
        partitions: Iterable | None,
        transform: Callable[[DataFrame], DataFrame],
        load_id: LoadId | None = None,
    ) -> None:
        """Rewrite the given partitions (all if ``None``) by applying ``transform`` to them."""
        folders = self.folders(partitions)
        self.replace(
            folders, self.balanced(transform(self.read_folders(folders))), load_id
        )

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions get one file and large ones are split across tasks."""
        partition_cols = [self.partition_by] if self.partition_by else []
        return rows.selectExpr(*self.columns).hint("rebalance", *partition_cols)

    def replace(
        self,
        folders: Sequence[str],
        rows: DataFrame | None,
        load_id: LoadId | None = None,
    ) -> None:
        """Atomically remove ``folders`` from the table and add ``rows``."""
        if self.holds(load_id):
            return
        staging = self.root.new_child("_pending")
        try:
            written = [] if rows is None else self._write(rows, staging)
            version_number = self._commit(staging, written, set(folders), load_id)
        finally:
            if staging.is_own():
                staging.remove()
        obsolete = [
            *folders,
            f"version={version_number - RETAINED_VERSIONS}/{_MANIFEST}",
        ]
        owned = [path for path in obsolete if (self.root / path).is_own()]
        with _vacuum_lock:
            _unneeded.setdefault(self.root.path, {}).update(
                dict.fromkeys(owned, time.monotonic())
            )
        self.sweep(READER_GRACE_SECONDS)

    def sweep(self, grace_seconds: float = 0) -> None:
        """Vacuum files that this run wrote and then replaced at least ``grace_seconds`` ago."""
        with _vacuum_lock:
            obsolete = _unneeded.get(self.root.path, {})
            expired = [
                path
                for path in obsolete
                if time.monotonic() - obsolete[path] >= grace_seconds
            ]
            for path in expired:
                (self.root / path).remove()
                del obsolete[path]
            for name in {path.partition("/")[0] for path in expired}:
                version = self.root / name
                if version.exists() and not version.usage().files:
                    version.remove()

    def _write(self, rows: DataFrame, staging: Folder) -> list[str]:
        writer = rows.selectExpr(*self.columns).write.format("parquet")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if self.partition_by:
            writer.partitionBy(self.partition_by).save(staging.path)
        else:
            writer.save(f"{staging.path}/rows")
        return staging.subfolders()

    def _commit(
        self,
        staging: Folder,
        written: list[str],
        removed: set[str],
        load_id: LoadId | None,
    ) -> int:
        """Rename the staging folder to the next version and return its number."""
        while True:
            base = self._latest()
            if base.holds(load_id) or not removed.issubset(base.folders):
                staging.remove()
                raise ConcurrentWriteError(self.root.path)
            name = f"version={base.number + 1}"
            added = [f"{name}/{folder}" for folder in written]
            manifest = {
                "folders": [folder for folder in base.folders if folder not in removed]
                + added,
                "loads": base.loads | (dict([load_id]) if load_id else {}),
            }
            staging.write_text(_MANIFEST, json.dumps(manifest))
            # If another writer committed this version first, the rename nests our folder in theirs.
            staging = staging.rename(self.root / name)
            if staging.path.endswith(name):
                break
        # A writer that stalled for several versions may have reused a vacuumed version number.
        latest = self._latest()
        if latest.number > base.number + RETAINED_VERSIONS and not set(added) <= set(
            latest.folders
        ):
            raise OSError(
                f"a write to {self.root.path} was overtaken and may not have arrived"
            )
        return base.number + 1

    def _latest(self) -> _Version:
        self._version = version = _read_latest_version(self.root, self._version)
        return version
