"""Check sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr, lit

from logweir import jobs
from logweir.plain_sql import get_plain_sql
from logweir.plans.clients.audience import AudienceSketches
from logweir.schemas import POINT_SCHEMA
from tests.compare import assert_same_rows, frame, run_sql, tuples
from tests.rows import at, make_point


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset with groups large enough that the sketches become approximate."""
    output_dir = tmp_path_factory.mktemp("crowded")
    exprs = {
        "ip": "string(id % 90001)",
        "byte_count": "bigint(pow(2, pmod(xxhash64(id), 62000) / 1000))",
        "point_time": "timestamp_seconds(id)",
        "msg_offset": "id",
    }
    defaults = {name: lit(value) for name, value in make_point(0).items()}
    points = spark.range(200_000).withColumns(
        defaults | {n: expr(e) for n, e in exprs.items()}
    )
    points.drop("id").write.parquet(str(output_dir / "access_points.parquet"))
    return str(output_dir)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_client_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = get_plain_sql(jobs.approx_distinct_clients, "exact_distinct_clients")
    estimates = sorted(tuples(jobs.approx_distinct_clients(spark, data_dir)))
    for actual, exact in zip(
        estimates, sorted(tuples(run_sql(exact_sql, data_dir))), strict=True
    ):
        assert actual[:3] == exact[:3]
        assert actual[3:] == pytest.approx(exact[3:], rel=0.05)


def test_sketches_persist_across_incremental_updates(spark, work_dir):
    sketches = AudienceSketches(spark, work_dir)
    for day, ips in [(0, ["", "a"]), (6, ["a", "b"]), (7, ["b"])]:
        sketches.update(
            frame(
                spark, [make_point(0, at(days=day), ip=ip) for ip in ips], POINT_SCHEMA
            )
        )
    estimates = sketches.estimates().orderBy("point_date")
    assert tuples(estimates.select("day_addresses", "week_addresses")) == [
        (2, 2),
        (2, 3),
        (1, 2),
    ]


def test_size_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = get_plain_sql(jobs.approx_size_percentiles, "sorted_sizes")
    estimates = sorted(tuples(jobs.approx_size_percentiles(spark, data_dir)))
    groups = sorted(tuples(run_sql(exact_sql, data_dir)))
    for actual, (*key, sizes) in zip(estimates, groups, strict=True):
        assert actual[:5] == (*key, len(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[5:], strict=True):
            lower_rank = bisect_left(sizes, estimate)
            upper_rank = bisect_right(sizes, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(sizes) - 0.005
                <= quantile
                <= upper_rank / len(sizes) + 0.005
            )


def test_sample_contains_all_errors_and_full_traces_for_ten_percent_of_clients(
    spark, data_dir
):
    sample_df = jobs.sample_client_traces(spark, data_dir)
    sampled_ips = {
        ip for (ip,) in tuples(sample_df.where("picked").select("ip").distinct())
    }
    all_points = run_sql(
        get_plain_sql(jobs.sample_client_traces, "distinct_points"), data_dir
    )
    num_ips = len(all_points["ip"].unique())
    assert abs(len(sampled_ips) - num_ips / 10) <= 1.5 * math.sqrt(num_ips) + 1

    expected = [
        row | {"picked": row["ip"] in sampled_ips, "weight": 1 if row["failed"] else 10}
        for row in all_points.to_pylist()
        if row["failed"] or row["ip"] in sampled_ips
    ]
    assert_same_rows(sample_df, frame(spark, expected, sample_df.schema.toDDL()))
