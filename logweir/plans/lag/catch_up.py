"""Estimate catch-up time for lagging consumer groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, min_by, unix_micros, when

from logweir.functions.times import HOUR_US, SECOND_US, floor_time
from logweir.plans.lag.samples import CONSUMER_KEY, compute_lag_samples
from logweir.sources.datasets import read_dataset


def consumer_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag change and estimated catch-up time per consumer group, topic and hour.

    The estimate extrapolates each partition's rate for the hour and takes the longest time. It is
    null if any partition is stuck: its lag is positive and no lower than at the start of the hour.
    """
    lags = compute_lag_samples(read_dataset(spark, data_dir, "offset_scrapes"))
    scraped_at_us = unix_micros("scraped_at")
    closing_lag = max_by("lag", scraped_at_us)
    opening_lag = min_by("lag", scraped_at_us)
    partition_stats = lags.groupBy(
        *CONSUMER_KEY, floor_time("scraped_at", HOUR_US).alias("hour_start")
    ).agg(
        closing_lag.alias("lag"),
        (closing_lag - opening_lag).alias("change"),
        ((F.max(scraped_at_us) - F.min(scraped_at_us)) / SECOND_US).alias("seconds"),
    )
    lag, lag_change = col("lag"), col("change")
    stuck_count = count_if((lag > 0) & (lag_change >= 0))
    catch_up_seconds = when(
        lag_change < 0, col("seconds") * lag / -lag_change
    ).otherwise(0)
    return partition_stats.groupBy("consumer_group", "topic", "hour_start").agg(
        F.sum(lag).alias("closing_lag"),
        F.sum(lag_change).alias("lag_change"),
        stuck_count.alias("stuck_partitions"),
        when(stuck_count == 0, F.max(catch_up_seconds)).alias("seconds_to_catch_up"),
    )
