"""Fault injection helpers that simulate crashes before and after table commits."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from logweir.sources import folders, table
from logweir.sources.table import Table

_MAX_RESTARTS = 30


class StagedCrash(Exception):
    pass


def start_new_run(monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate a process restart so existing files are treated as output of a previous run."""
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    monkeypatch.setattr(table, "_unneeded", {})


def crash_after_every_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    original_commit = Table._commit

    def commit_then_crash(*args):
        original_commit(*args)
        raise StagedCrash

    monkeypatch.setattr(Table, "_commit", commit_then_crash)


def interrupt(job: Callable[[], object], after_commits: int) -> None:
    """Allow ``after_commits`` commits, then crash the job with its next write uncommitted."""
    original_commit = Table._commit
    allowed_commits = iter(range(after_commits))

    def commit_or_crash(*args):
        if next(allowed_commits, None) is None:
            raise StagedCrash
        return original_commit(*args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(StagedCrash):
        monkeypatch.setattr(Table, "_commit", commit_or_crash)
        job()


def restart_until_done(job: Callable[[], object]) -> int:
    """Restart a job after each simulated crash until it succeeds, and return the crash count."""
    for crash_count in range(_MAX_RESTARTS):
        try:
            job()
            return crash_count
        except StagedCrash:
            pass
        except StreamingQueryException as error:
            if StagedCrash.__name__ not in str(error):
                raise
    raise AssertionError("the job makes no progress")
