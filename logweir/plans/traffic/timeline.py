"""Traffic time series by ingestion time. Intervals without traffic are zero-filled."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile,
    pmod,
    try_divide,
)

from logweir.functions.http import is_server_error
from logweir.functions.numbers import exact_sum
from logweir.functions.times import HOUR_US, MINUTE_US, time_bucket_start
from logweir.operators.calendar_grid import dense_series
from logweir.sources.datasets import read_dataset


def traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, server errors, bytes and rolling 15-minute requests per service and minute."""
    by_minute = dense_series(
        read_dataset(spark, data_dir, "access_points"),
        MINUTE_US,
        requests=count("*"),
        server_errors=count_if(is_server_error()),
        total_bytes=exact_sum("byte_count"),
    )
    window_15m = Window.partitionBy("topic").orderBy("slot").rangeBetween(-14, 0)
    return by_minute.select(
        "topic",
        time_bucket_start(col("slot"), MINUTE_US).alias("minute_start"),
        "requests",
        "server_errors",
        "total_bytes",
        try_divide("server_errors", "requests").alias("error_share"),
        F.sum("requests").over(window_15m).alias("requests_15m"),
    )


def traffic_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 5
) -> DataFrame:
    """Flag hours whose traffic deviates from the service's baseline for that hour of the day.

    Scores use the median and the median absolute deviation (MAD), so an outage or a traffic
    spike does not distort the baseline.
    """
    points = read_dataset(spark, data_dir, "access_points")
    baseline_window = Window.partitionBy("topic", "hour_of_day")
    deviation = col("requests") - col("usual")
    return (
        dense_series(points, HOUR_US, requests=count("*"))
        .withColumn("hour_of_day", pmod("slot", lit(24)))
        .withColumn("usual", percentile("requests", 0.5).over(baseline_window))
        .withColumn("spread", percentile(F.abs(deviation), 0.5).over(baseline_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .select(
            "topic",
            time_bucket_start(col("slot"), HOUR_US).alias("hour_start"),
            "requests",
            "usual",
            "spread",
            "score",
            (F.abs("score") > threshold).alias("is_anomaly"),
        )
    )
