"""Operators that split skewed groups must match a window function over the whole group."""

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from logweir.operators import ordered, percentiles
from logweir.operators.ordered import (
    max_fold,
    lowest,
    total,
    with_range_buckets,
    with_preceding,
    with_preceding_by,
)
from logweir.operators.percentiles import exact_percentiles
from logweir.operators.skew import salted_join
from logweir.operators.spans import with_island
from logweir.operators.totals import with_group_totals
from logweir.session import temporary_settings
from tests.compare import assert_same_rows, frame, tuples
from tests.rows import LONG_MAX, LONG_MIN


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    keys = ["hot"] * 10 + ["", "a", "b"]
    values = [
        (rng.choice(keys), pos, rng.randrange(-40, 40)) for pos in range(-900, 900, 3)
    ]
    return frame(
        spark, [*values, ("single", 0, 7)], "key STRING, at BIGINT, value BIGINT"
    )


def test_running_aggregates_carry_across_buckets(rows, monkeypatch):
    monkeypatch.setattr(ordered, "PIECE_BITS", 4)
    value = col("value")
    sparse_value = when(col("value") > 36, col("at"))
    aggs = {"sum": total(value), "max": max_fold(sparse_value), "min": lowest(value)}
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = {
        "sum": zeroifnull(F.sum(value).over(window)),
        "max": F.max(sparse_value).over(window),
        "min": F.min(value).over(window),
    }
    assert_same_rows(
        with_preceding(rows, ["key"], "at", **aggs), rows.withColumns(expected)
    )


@pytest.mark.parametrize("fences", [(4, 2**14), (8, 200)])
def test_hot_key_with_tied_timestamps_is_split_into_range_buckets(
    spark, monkeypatch, fences
):
    monkeypatch.setattr(ordered, "ROWS_PER_FENCE", 32)
    monkeypatch.setattr(ordered, "FENCES_BY_LEVEL", fences)
    df = spark.range(12_000).selectExpr(
        "if(id % 2 = 0, 0, id % 101) AS key",
        "if(id % 6 < 4, 7, hash(id) % 50) AS instant",
        "id",
    )
    order_cols = ["instant", "id"]
    previous = lag(struct(*order_cols)).over(
        Window.partitionBy("key").orderBy(*order_cols)
    )
    actual = with_preceding_by(
        df, ["key"], order_cols, last=max_fold(struct(*order_cols))
    )
    assert (
        actual.exceptAll(df.withColumn("last", previous)).isEmpty()
        and actual.count() == 12_000
    )
    bucket_sizes = (
        with_range_buckets(df, ["key"], order_cols, df).groupBy("key", "piece").count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] < 600


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, rows, how):
    right_df = frame(
        spark, [("hot", 1), ("a", 2), ("absent", 3)], "key STRING, partner INT"
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        joined_df = salted_join(rows, right_df, ["key"], ["at"], how)
        actual = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), rows.join(right_df, "key", how))
    assert (
        how == "left_anti"
        or len({row[-1] for row in tuples(actual) if row[0] == "hot"}) > 2
    )


def test_percentiles_are_exact_across_buckets(rows, monkeypatch):
    monkeypatch.setattr(percentiles, "BUCKET_BITS", 3)
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    groups = tuples(rows.groupBy("key").agg(sort_array(collect_list("value"))))
    expected = [
        (
            key,
            *(values[math.ceil(p * len(values) / 100) - 1] for p in percents.values()),
        )
        for key, values in groups
    ]
    assert sorted(
        tuples(exact_percentiles(rows, ["key"], "value", percents))
    ) == sorted(expected)


def test_salted_totals_match_window_aggregates(rows):
    actual = with_group_totals(
        rows, ["key"], ["at"], sum=(F.sum, "value"), first=(F.min, "at")
    )
    window = Window.partitionBy("key")
    expected = {"sum": F.sum("value").over(window), "first": F.min("at").over(window)}
    assert_same_rows(actual, rows.withColumns(expected))


def test_islands_merge_spans_that_overlap_or_are_within_gap(spark):
    expected = {
        (LONG_MIN, LONG_MIN): 1,
        (0, 100): 2,
        (5, 6): 2,
        (110, 111): 2,
        (122, 122): 3,
        (LONG_MAX, LONG_MAX): 4,
    }
    spans_df = frame(spark, expected, "start BIGINT, end BIGINT").withColumn(
        "key", lit("a")
    )
    actual = tuples(with_island(spans_df, ["key"], col("start"), col("end"), gap=10))
    assert {(start, end): island for start, end, _, island in actual} == expected
