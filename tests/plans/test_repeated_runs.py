"""Check idempotency: rerunning a job on its own output tables must store and return the same rows."""

from pathlib import Path

import pytest

from logweir import jobs
from logweir.sources.folders import Folder
from logweir.sources.table import list_obsolete_folders
from tests.compare import assert_same_rows
from tests.side_by_side import outcome, run_cases_concurrently

WRITING_JOBS = [
    "approx_distinct_clients",
    "drop_replayed_points",
    "encode_until_unparsed",
    "expire_points",
    "expire_topic_messages",
    "export_daily_log_files",
    "ingest_end_to_end_stream",
    "load_raw_lines_direct",
    "mask_old_addresses",
    "merge_hourly_rollup",
    "publish_json_lines",
    "quarantine_encoded_rejects",
    "recover_unparsed_lines",
    "replay_quarantine_after_fix",
    "sample_client_traces",
]


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    def run_twice(job: str):
        work_dir = str(tmp_path_factory.mktemp(job))
        runs = [
            getattr(jobs, job)(spark, awkward_dir, work_dir).toArrow() for _ in range(2)
        ]
        obsolete_folders = list_obsolete_folders(Folder(spark, work_dir))
        return *runs, [
            file for path in obsolete_folders for file in Path(path).rglob("part-*")
        ]

    yield from run_cases_concurrently(request, run_twice)


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_job_is_idempotent(results, job):
    first_run, second_run, obsolete_files = outcome(results, job=job)
    assert len(first_run) > 0 and obsolete_files == []
    assert_same_rows(second_run, first_run)
