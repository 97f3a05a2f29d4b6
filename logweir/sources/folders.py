"""Folder operations on the cluster's shared file system.

The library only deletes paths it created in the current run (this process). This module enforces
that rule: only paths allocated by ``new_child``, and their contents, can be deleted.
"""

import re
import uuid
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


class DiskUsage(NamedTuple):
    files: int
    bytes: int


class Folder:
    """A folder on any Hadoop-compatible file system. Handles metadata only, not row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def new_child(self, prefix: str) -> "Folder":
        """Allocate a unique child path and register it as owned by this run."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        _made_in_this_run.add(child.path)
        return child

    def is_own(self) -> bool:
        """Return whether this run created the folder or one of its ancestors."""
        parts = self.path.split("/")
        ancestors = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
        owned_root = next(
            (path for path in ancestors if path in _made_in_this_run), None
        )
        return owned_root is not None and ".." not in self.path.removeprefix(
            owned_root
        ).split("/")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI expected by non-Hadoop libraries."""
        return self._fs.makeQualified(self._location).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return unquote(urlsplit(self.uri()).path)

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names, excluding those Spark treats as hidden."""
        names = (
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid several JVM calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(self._entries())
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            map(int, re.findall(rf"/{re.escape(prefix)}([0-9]+)(?:,|}}\Z)", listing))
        )

    def usage(self) -> DiskUsage:
        """Return the count and total size of all files under this folder."""
        summary = self._fs.getContentSummary(self._location)
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._location.suffix(f"/{name}"))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "Folder") -> "Folder":
        """Move this folder to ``target``, or into it if it exists, and return the new location."""
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
        nested = target / self._location.getName()
        destination = nested if nested.exists() else target
        if self.path in _made_in_this_run:
            _made_in_this_run.discard(self.path)
            _made_in_this_run.add(destination.path)
        return destination

    def replace_file(self, name: str, source: "Folder") -> None:
        """Atomically replace the file ``name`` with the single file in ``source``."""
        self._require_own()
        (entry,) = source._entries()
        target = self._location.suffix(f"/{name}")
        if self.uri().startswith("file:"):
            # Local files have sidecar checksum files, but remain readable without them.
            raw_fs = self._fs.getRawFileSystem()
            raw_fs.delete(self._fs.getChecksumFile(target), False)
            if not raw_fs.rename(entry.getPath(), target):
                raise OSError(f"could not replace {self.path}/{name}")
        else:
            option = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(option, 1)
            options[0] = option.OVERWRITE
            self._fs.rename(entry.getPath(), target, options)

    def remove(self) -> None:
        """Recursively delete this folder, which must be owned by this run."""
        self._require_own()
        self._fs.delete(self._location, True)
        _made_in_this_run.discard(self.path)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until Spark exits."""
        self._require_own()
        self._fs.deleteOnExit(self._location)

    def _require_own(self) -> None:
        if not self.is_own():
            raise PermissionError(f"{self.path} was not made in this run")

    def _entries(self):
        return self._fs.listStatus(self._location)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
