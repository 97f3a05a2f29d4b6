"""Forecast hourly request counts one day ahead."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    nvl,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
)

from logweir.functions.numbers import floor_div
from logweir.functions.times import HOUR_US, time_bucket_start
from logweir.operators.calendar_grid import dense_series
from logweir.sources.datasets import read_dataset

# Hours beyond this many robust standard deviations from the median are spikes or outages.
OUTLIER_DEVIATIONS = 3
# Weight, in days, of the prior that shrinks the day-of-week factor towards 1.
PRIOR_DAYS = 3

_MAD_TO_STDDEV = 1.4826


def forecast_last_day(hourly_counts: DataFrame) -> DataFrame:
    """Return the last day of a dense hourly series, with ``baseline`` and ``predicted`` added.

    Both use only earlier days. The baseline is the mean for the hour of day. The prediction is
    that mean with outliers clipped, multiplied by a day-of-week factor.
    """
    topic_window = Window.partitionBy("topic")
    hour_window = Window.partitionBy("topic", "hour_of_day")
    day = floor_div(col("slot"), 24)
    days_ago = col("days_ago")
    past_requests = col("past")
    median = col("median")

    # Small counts have Poisson variance even when their median absolute deviation is zero.
    robust_stddev = (
        percentile(F.abs(past_requests - median), 0.5).over(hour_window)
        * _MAD_TO_STDDEV
    )
    max_deviation = OUTLIER_DEVIATIONS * greatest(robust_stddev, sqrt(median + 1))
    clipped = when(
        days_ago > 0,
        greatest(least(past_requests, median + max_deviation), median - max_deviation),
    )

    weekday_requests = when(days_ago % 7 == 0, col("clipped"))
    weekday_count = count(weekday_requests).over(topic_window) / 24
    ratio = try_divide(
        avg(weekday_requests).over(topic_window), avg("clipped").over(topic_window)
    )
    weekday_factor = (weekday_count * nvl(ratio, lit(1)) + PRIOR_DAYS) / (
        weekday_count + PRIOR_DAYS
    )
    return (
        hourly_counts.withColumn("hour_of_day", pmod("slot", lit(24)))
        .withColumn("days_ago", F.max(day).over(topic_window) - day)
        .withColumn("past", when(days_ago > 0, col("requests")))
        .withColumn("median", percentile(past_requests, 0.5).over(hour_window))
        .withColumn("clipped", clipped)
        .withColumn("baseline", avg(past_requests).over(hour_window))
        .withColumn("predicted", avg("clipped").over(hour_window) * weekday_factor)
        .withColumn("history", F.sum(past_requests).over(topic_window))
        .where((days_ago == 0) & (col("history") > 0))
    )


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last stored day from earlier days and return predictions alongside actuals."""
    points = read_dataset(spark, data_dir, "access_points")
    return forecast_last_day(dense_series(points, HOUR_US, requests=count("*"))).select(
        "topic",
        time_bucket_start(col("slot"), HOUR_US).alias("hour_start"),
        col("requests").alias("actual"),
        "baseline",
        "predicted",
    )
