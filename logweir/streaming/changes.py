"""Merge-on-read result tables, where each micro-batch appends only its changes."""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame

from logweir.sources.table import LoadId, Table

# Compact the most recent commits once a table's data spans more than this many.
MAX_WRITES = 24


class MergeOnReadTable:
    """A table of appended deltas that are merged at read time.

    ``fold`` merges the rows of each key into one and must be safe to apply to any subset of rows.
    To limit read amplification, small commits are compacted periodically. A large commit is
    compacted only once at least as much data has been written after it.
    """

    def __init__(self, table: Table, fold: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.fold = fold

    def read(self) -> DataFrame:
        """Return the current rows, merged by key."""
        return self.fold(self.table.read()).select(*self.table.columns)

    def upsert(self, changes: DataFrame, load_id: LoadId) -> None:
        """Append a batch's changes once per ``load_id``, then compact if needed."""
        self.table.append(self.table.balanced(changes), load_id)
        by_version = groupby(
            self.table.folders(), lambda folder: folder.partition("/")[0]
        )
        commits = [list(folders) for _, folders in by_version]
        if len(commits) > MAX_WRITES:
            to_compact = [
                folder for _ in range(MAX_WRITES // 2) for folder in commits.pop()
            ]
            size = self.table.usage(to_compact).bytes
            while (
                commits and (prev_size := self.table.usage(commits[-1]).bytes) <= size
            ):
                to_compact = to_compact + commits.pop()
                size = size + prev_size
            self._merge(to_compact)

    def _merge(self, folders: list[str]) -> None:
        compacted = self.fold(self.table.read_folders(folders))
        self.table.replace(folders, self.table.balanced(compacted))
