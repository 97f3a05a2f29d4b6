"""Consumer group lag, measured in messages and in seconds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    last,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from logweir.functions.times import (
    MINUTE_US,
    SECOND_US,
    floor_time,
    to_micros,
    time_bucket_index,
)
from logweir.plans.lag.samples import (
    CONSUMER_KEY,
    get_committed_offset_samples,
    get_end_offset_samples,
    compute_lag_samples,
)
from logweir.schemas import TOPIC_PARTITION
from logweir.sources.datasets import read_dataset

_SLOT_KEY = [*TOPIC_PARTITION, "slot"]


def consumer_lag_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-minute lag per consumer group and topic, with the highest-lag partition."""
    lags = compute_lag_samples(read_dataset(spark, data_dir, "offset_scrapes"))
    minute = floor_time("scraped_at", MINUTE_US).alias("minute_start")
    closing_lags = lags.groupBy(*CONSUMER_KEY, minute).agg(
        max_by("lag", "scraped_at").alias("lag")
    )
    worst_partition = min_by("msg_partition", struct(-col("lag"), "msg_partition"))
    return closing_lags.groupBy("consumer_group", "topic", "minute_start").agg(
        count("*").alias("partition_count"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        worst_partition.alias("worst_partition"),
    )


def _assign_monotonic_runs(scrapes: DataFrame, horizon_us: int) -> DataFrame:
    """Assign end-offset and commit samples to horizon-sized time buckets and monotonic runs.

    Each bucket (``slot``) also includes the previous bucket's end-offset samples. A new run
    (``climb``) starts whenever the end offset decreases. Every sample has its offset as ``level``
    and the latest ``end_time`` so far as ``latest_end``; ``end_time`` itself is null for commits.
    """
    bucket = time_bucket_index("scraped_at", horizon_us)
    end_offsets = get_end_offset_samples(scrapes).withColumn(
        "slot", explode(array(bucket, bucket + 1))
    )
    commits = get_committed_offset_samples(scrapes).withColumn("slot", bucket)
    samples = end_offsets.withColumn("end_time", col("scraped_at")).unionByName(
        commits, allowMissingColumns=True
    )
    time_window = Window.partitionBy(*_SLOT_KEY).orderBy(
        "scraped_at", desc_nulls_last("end_time")
    )
    previous_end_offset = last("end_offset", True).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return samples.withColumn(
        "falls", col("end_offset") < previous_end_offset
    ).withColumns(
        {
            "level": coalesce("end_offset", "committed_offset"),
            "latest_end": F.max("end_time").over(time_window),
            "climb": count_if("falls").over(time_window),
            "last_climb": count_if("falls").over(bucket_window),
        }
    )


def _replicate_to_blocks(samples: DataFrame) -> DataFrame:
    """Replicate samples to group each commit with the end offsets of its own and all earlier runs.

    Samples from the same run share a block under ``bit`` -1. Samples from different runs share a
    block under the highest bit at which their run numbers differ, which is set only for the later
    run. If the end offset never decreases, no rows are duplicated.
    """
    bits = expr("sequence(-1, length(bin(last_climb)) - 1)")
    return (
        samples.withColumn("bit", explode(bits))
        .where("bit = -1 OR (shiftright(climb, bit) & 1) = if(end_time IS NULL, 1, 0)")
        .withColumn("block", expr("shiftright(climb, bit + 1)"))
    )


def consumer_lag_seconds(
    spark: SparkSession, data_dir: str, horizon: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return lag as the seconds since the end offset was last at or below the committed offset.

    The lag is null if it exceeds ``horizon``. Within a monotonic run, offset order matches time
    order, so a running maximum ordered by offset avoids joining commits to end-offset samples.
    """
    horizon_us = to_micros(horizon)
    samples = _replicate_to_blocks(
        _assign_monotonic_runs(
            read_dataset(spark, data_dir, "offset_scrapes"), horizon_us
        )
    )
    offset_window = Window.partitionBy(*_SLOT_KEY, "bit", "block").orderBy("level")
    commit_key = [*CONSUMER_KEY, "scraped_at", "committed_offset"]
    # Cap at latest_end: in the commit's own run, the matching sample may be later than the commit.
    caught_up_to = expr(
        "max(if(reached > latest_end, latest_end, reached)) AS level_at"
    )
    lag_us = unix_micros("scraped_at") - unix_micros("level_at")
    is_within_horizon = lag_us.between(0, horizon_us)
    return (
        samples.withColumn("reached", F.max("end_time").over(offset_window))
        .where("end_time IS NULL")
        .groupBy(*commit_key)
        .agg(caught_up_to)
        .select(
            *commit_key,
            when(is_within_horizon, col("level_at")).alias("caught_up_to"),
            when(is_within_horizon, lag_us / SECOND_US).alias("lag_seconds"),
        )
    )
