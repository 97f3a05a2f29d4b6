"""Test every job on sample, edge-case and empty datasets, against its plain SQL where available."""

import pytest

from logweir import jobs
from logweir.plain_sql import get_plain_sql
from tests.compare import assert_same_rows, run_sql
from tests.side_by_side import outcome, run_cases_concurrently

# These jobs set point_time to the ingestion time, which their SQL omits.
TIMESTAMPED_JOBS = {"store_points_stream", "ingest_end_to_end_stream"}

JOBS_WITH_SQL = [name for name in jobs.__all__ if get_plain_sql(getattr(jobs, name))]
JOBS_WITHOUT_SQL = sorted(set(jobs.__all__) - set(JOBS_WITH_SQL))


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_case(job: str, data: str):
        return getattr(jobs, job)(spark, folders[data]).toArrow()

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_output_matches_sql(results, folders, job, data):
    result = outcome(results, job=job, data=data)
    if job in TIMESTAMPED_JOBS:
        assert result["point_time"].null_count == 0
        result = result.drop_columns("point_time")
    assert_same_rows(result, run_sql(get_plain_sql(getattr(jobs, job)), folders[data]))


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_approximate_and_model_jobs_handle_edge_cases(results, job, data):
    result = outcome(results, job=job, data=data)
    assert len(result) > 0
    assert {name for name in result.column_names if result[name].null_count} <= {
        "verdict"
    }


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", jobs.__all__)
def test_empty_input_returns_no_rows(results, job, data):
    assert len(outcome(results, job=job, data=data)) == 0
