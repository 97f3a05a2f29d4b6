"""Detection of polling clients, such as monitors, feed readers and scheduled scripts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lag, log, struct

from logweir.functions.http import url_path
from logweir.functions.numbers import floor_div
from logweir.functions.times import DAY_NS, SECOND_NS
from logweir.sources.datasets import read_dataset

# Request intervals are bucketed on a log scale, with this ratio between consecutive buckets.
INTERVAL_BUCKET_RATIO = 1.2


def periodic_clients(
    spark: SparkSession,
    data_dir: str,
    min_intervals: int = 20,
    min_regularity: float = 0.5,
    min_period_seconds: int = 10,
) -> DataFrame:
    """Find IPs that request a page at regular intervals, and report the polling period.

    Intervals are measured between the distinct seconds in a UTC day in which the IP requested the
    page. ``regularity`` is the share of intervals in the most frequent bucket and the period is
    that bucket's mean, so a monitor is still detected after an outage. Very short periods are
    excluded because any busy gateway produces them.
    """
    keys = ["ip", "topic", "path"]
    timestamp_ns = col("timestamp_ns")
    interval = col("pause")
    request_seconds = read_dataset(spark, data_dir, "access_points").select(
        "ip",
        "topic",
        url_path().alias("path"),
        floor_div(timestamp_ns, DAY_NS).alias("day"),
        floor_div(timestamp_ns, SECOND_NS).alias("second"),
    )
    previous_second = lag("second").over(
        Window.partitionBy(*keys, "day").orderBy("second")
    )
    interval_buckets = (
        request_seconds.distinct()
        .withColumn("pause", col("second") - previous_second)
        .where(interval.isNotNull())
        .groupBy(*keys, floor(log(INTERVAL_BUCKET_RATIO, interval)))
        .agg(count("*").alias("times"), avg(interval).alias("length"))
    )
    polling_stats = interval_buckets.groupBy(*keys).agg(
        F.sum("times").alias("pauses"),
        F.max(struct("times", "length"))["length"].alias("period_seconds"),
        (F.max("times") / F.sum("times")).alias("regularity"),
    )
    return polling_stats.where(
        (col("pauses") >= min_intervals)
        & (col("regularity") >= min_regularity)
        & (col("period_seconds") >= min_period_seconds)
    )
