"""Detect stalls: periods when a consumer group has lag but its committed offset does not move."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, unix_micros, when

from logweir.functions.times import HOUR_US, to_micros, time_bucket_index
from logweir.plans.lag.samples import CONSUMER_KEY, compute_lag_samples
from logweir.sources.datasets import read_dataset

_NOT_WAITING = -1


def _merge_runs(runs: DataFrame, keys: list[str], may_continue: Column) -> DataFrame:
    """Merge consecutive runs stalled at the same offset; ``run`` numbers the result from 1."""
    key_window = Window.partitionBy(*keys)
    time_window = key_window.orderBy("stall_start")
    continues_run = may_continue & col("stuck_at").eqNullSafe(
        lag("stuck_at").over(time_window)
    )
    return (
        runs.withColumn("opens", ~continues_run)
        .withColumn("run", count_if("opens").over(time_window))
        .groupBy(*keys, "run", "stuck_at")
        .agg(
            F.min("stall_start").alias("stall_start"),
            F.max("stall_end").alias("stall_end"),
            F.sum("samples").alias("samples"),
            F.max("peak_lag").alias("peak_lag"),
        )
        .withColumn("is_last", col("run") == F.max("run").over(key_window))
    )


def consumer_stalls(
    spark: SparkSession, data_dir: str, min_length: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find runs of scrapes in which a group had lag on a partition and stayed at the same offset.

    Runs are first computed per hour. Only those that reach ``min_length`` or are first or last in
    their hour are merged across hours, so no task processes a consumer's entire history.
    """
    stalled_offset = when(col("lag") > 0, col("committed_offset")).otherwise(
        _NOT_WAITING
    )
    samples = compute_lag_samples(
        read_dataset(spark, data_dir, "offset_scrapes")
    ).select(
        *CONSUMER_KEY,
        time_bucket_index("scraped_at", HOUR_US).alias("hour"),
        stalled_offset.alias("stuck_at"),
        col("scraped_at").alias("stall_start"),
        col("scraped_at").alias("stall_end"),
        lit(1).alias("samples"),
        col("lag").alias("peak_lag"),
    )
    duration_us = unix_micros("stall_end") - unix_micros("stall_start")
    is_stall = (col("stuck_at") != _NOT_WAITING) & (
        duration_us >= to_micros(min_length)
    )
    is_first_in_hour = col("run") == 1

    hourly_runs = _merge_runs(samples, [*CONSUMER_KEY, "hour"], may_continue=lit(True))
    candidates = hourly_runs.where(is_stall | is_first_in_hour | col("is_last"))
    stalls = _merge_runs(
        candidates, list(CONSUMER_KEY), may_continue=is_first_in_hour
    ).where(is_stall)
    return stalls.selectExpr(
        *CONSUMER_KEY,
        "stall_start",
        "stall_end",
        "stuck_at AS committed_offset",
        "samples",
        "peak_lag",
        "is_last AS ongoing",
    )
