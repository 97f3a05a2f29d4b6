"""Reports on individual server errors and error incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    unix_micros,
)

from logweir.functions.http import is_server_error
from logweir.functions.numbers import floor_div
from logweir.functions.times import (
    SECOND_US,
    to_micros,
    nanos,
    seoul_text,
    time_bucket_start,
)
from logweir.operators.ranking import top_n_per_group
from logweir.operators.spans import with_island
from logweir.schemas import COORDINATES
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import lookup_table


def latest_server_errors(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """List each service's latest server errors, with timestamps in Seoul local time."""
    detail_columns = ["ip", "method", "url", "status"]
    errors = read_dataset(spark, data_dir, "access_points").where(is_server_error())
    deduplicated = errors.select(*COORDINATES, "point_time", *detail_columns).distinct()
    newest_first = [desc("point_time"), desc("msg_partition"), desc("msg_offset")]
    seoul_time = seoul_text(unix_micros("point_time"), SECOND_US).alias("seoul_time")
    return top_n_per_group(deduplicated, ["topic"], newest_first, top_n).select(
        "topic",
        "place",
        "msg_partition",
        "msg_offset",
        "point_time",
        seoul_time,
        *detail_columns
    )


def error_incidents(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = timedelta(minutes=5),
    max_gap: timedelta = timedelta(minutes=15),
    min_errors: int = 2,
    min_percent: int = 20,
) -> DataFrame:
    """Group bursts of server errors into incidents, with their size and affected client count.

    An event-time window is bad if it has at least ``min_errors`` errors and they make up at least
    ``min_percent`` of its requests. Bad windows starting at most ``max_gap`` apart form one incident.
    """
    slot = col("slot")
    requests = col("requests")
    errors = col("server_errors")
    points = read_dataset(spark, data_dir, "access_points").withColumn(
        "slot", floor_div(col("timestamp_ns"), nanos(window))
    )
    windows = points.groupBy("topic", slot).agg(
        count("*").alias("requests"), count_if(is_server_error()).alias("server_errors")
    )
    bad_windows = windows.where(
        (errors >= min_errors) & (errors * 100 >= requests * min_percent)
    )
    bad_windows = lookup_table(
        with_island(bad_windows, ["topic"], slot, slot, max_gap // window)
    )

    incidents = bad_windows.groupBy("topic", "island").agg(
        time_bucket_start(F.min(slot), to_micros(window)).alias("incident_start"),
        time_bucket_start(F.max(slot) + 1, to_micros(window)).alias("incident_end"),
        count("*").alias("bad_windows"),
        F.sum(requests).alias("requests"),
        F.sum(errors).alias("server_errors"),
        F.max(errors / requests).alias("peak_share"),
    )
    affected_clients = (
        points.where(is_server_error())
        .join(bad_windows, ["topic", "slot"])
        .groupBy("topic", "island")
        .agg(count_distinct("ip").alias("addresses_hit"))
    )
    return incidents.join(affected_clients, ["topic", "island"]).select(
        "topic",
        "incident_start",
        "incident_end",
        "bad_windows",
        "requests",
        "server_errors",
        "addresses_hit",
        "peak_share",
    )
