"""Traffic by method, status and response size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    grouping_id,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from logweir.functions.http import status_class
from logweir.functions.numbers import exact_sum
from logweir.operators.messages import with_point_date
from logweir.sources.datasets import read_dataset

SIZE_QUANTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}


def status_method_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by service, method and status class, marking subtotals with ``*``.

    The cube expands its input eightfold, so rows are pre-aggregated by dimensions and IP address.
    """
    dimensions = ["topic", "method", "status_class"]
    by_address = (
        read_dataset(spark, data_dir, "access_points")
        .withColumn("status_class", status_class())
        .groupBy(*dimensions, "ip")
        .agg(count("*").alias("requests"), exact_sum("byte_count").alias("total_bytes"))
    )
    totals = by_address.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("requests").alias("requests"),
        count_distinct("ip").alias("addresses"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    return totals.fillna("*", dimensions).select(
        "rolled_up", *dimensions, "requests", "addresses", "total_bytes"
    )


def approx_size_percentiles(
    spark: SparkSession, data_dir: str, sketch_size: int = 4096
) -> DataFrame:
    """Estimate median and tail response sizes per service, method and day.

    Each estimate is an observed value. At the default sketch size, the KLL rank error is below
    0.1%. Unlike ``percentile_approx``, the sketch does not round large values to doubles.
    """
    keys = ["topic", "method", "point_date"]
    points = with_point_date(read_dataset(spark, data_dir, "access_points"))
    groups = points.where("byte_count >= 0").groupBy(*keys)
    sketches = groups.agg(
        count("*").alias("requests"),
        F.max("byte_count").alias("max_bytes"),
        kll_sketch_agg_bigint("byte_count", sketch_size).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(quantile))
        for name, quantile in SIZE_QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
