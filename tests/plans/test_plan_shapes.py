"""Check the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from logweir import jobs
from logweir.operators.dedupe import get_earliest_points
from logweir.operators.messages import (
    accepted,
    validate_lines,
    validate_records,
    encode_lines,
)
from logweir.sources.datasets import read_dataset
from tests.plan_text import physical_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_LIMIT = 8000

INGEST_STEPS = {
    "encode": ("raw_messages", lambda df: encode_lines(df).where("parsed")),
    "check lines": ("raw_messages", lambda df: accepted(validate_lines(df))),
    "check records": ("encoded_messages", lambda df: accepted(validate_records(df))),
}


@pytest.mark.parametrize("name", INGEST_STEPS)
def test_ingest_steps_parse_once_within_jit_limit_without_shuffle(
    spark, sample_dir, name
):
    dataset, transform = INGEST_STEPS[name]
    df = transform(read_dataset(spark, sample_dir, dataset))
    plan = physical_plan(df)
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("regexp_replace(") + plan.count(") ArrowEvalPython") == 1
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", physical_plan(df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT


def test_duplicate_points_are_dropped_before_shuffle(spark, sample_dir):
    plan = physical_plan(
        get_earliest_points(read_dataset(spark, sample_dir, "access_points"), "ip")
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "url" not in plan


def test_top_n_is_applied_before_shuffle_and_filters_are_pushed_down(spark, sample_dir):
    plan = physical_plan(jobs.latest_server_errors(spark, sample_dir))
    assert re.search(r"row_number\(\), 100, Partial", plan)
    assert "StringStartsWith(status,5)" in plan


@pytest.mark.parametrize(
    "job",
    [
        "client_sessions",
        "consumer_lag_seconds",
        "consumer_stalls",
        "partition_balance",
        "peak_request_rates",
        "producer_retry_duplicates",
        "store_offset_gaps",
        "top_routes_daily",
        "traffic_by_network",
    ],
)
def test_range_and_ordering_jobs_avoid_nested_loop_joins_and_single_partition(
    spark, sample_dir, job
):
    plan = physical_plan(getattr(jobs, job)(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
