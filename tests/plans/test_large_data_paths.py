"""Run jobs with minimal size thresholds to exercise the code paths for very large datasets."""

import pytest

from logweir import jobs
from logweir.operators import graphs, ordered, percentiles, skew
from logweir.plain_sql import get_plain_sql
from logweir.session import temporary_settings
from logweir.sources import scratch
from tests.compare import assert_same_rows, run_sql
from tests.side_by_side import outcome, run_cases_concurrently

SIZE_AWARE_JOBS = [
    "page_depth",
    "denied_then_granted",
    "failed_request_retries_stream",
    "ingest_delay_percentiles",
    "partition_balance",
    "producer_retry_duplicates",
    "reconcile_topics_with_store",
    "route_transitions",
    "store_offset_gaps",
    "traffic_by_network",
]


@pytest.fixture(scope="module", autouse=True)
def tiny_limits(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "PIECE_BITS", 2)
        patch.setattr(ordered, "ROWS_PER_FENCE", 4)
        patch.setattr(skew, "ROWS_PER_LANE", 2)
        patch.setattr(percentiles, "BUCKET_BITS", 1)
        patch.setattr(graphs, "BROADCAST_NODES", 0)
        patch.setattr(graphs, "EDGES_PER_LANE", 3)
        patch.setattr(scratch, "BROADCAST_BYTES", -1)
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    yield from run_cases_concurrently(
        request, lambda job: getattr(jobs, job)(spark, awkward_dir).toArrow()
    )


@pytest.mark.parametrize("job", SIZE_AWARE_JOBS)
def test_large_data_path_matches_plain_sql(results, awkward_dir, job):
    expected = run_sql(get_plain_sql(getattr(jobs, job)), awkward_dir)
    assert_same_rows(outcome(results, job=job), expected)
