"""Sessionization of each IP's requests across all services, based on an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from logweir.functions.http import is_server_error, url_path
from logweir.functions.numbers import floor_div
from logweir.functions.times import nanos
from logweir.operators.dedupe import get_earliest_points
from logweir.operators.spans import with_island
from logweir.schemas import COORDINATES
from logweir.sources.datasets import read_dataset

SESSION_GAP = timedelta(minutes=30)


def client_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each IP's requests into numbered sessions, with counts and entry and exit pages.

    Requests in the same time slot of length ``gap`` always belong to the same session, so they
    are pre-aggregated per slot and only each IP's slots need to be sorted.
    """
    points = read_dataset(spark, data_dir, "access_points")
    requests = get_earliest_points(
        points,
        "ip",
        "timestamp_ns",
        url_path().alias("path"),
        is_server_error().alias("failed"),
    )
    request = struct("timestamp_ns", *COORDINATES, "path")
    slot_stats = requests.groupBy(
        "ip", floor_div(col("timestamp_ns"), nanos(gap)), "topic"
    ).agg(
        F.min(request).alias("entry"),
        F.max(request).alias("exit"),
        count("*").alias("requests"),
        count_if("failed").alias("server_errors"),
    )
    start_ns = col("entry.timestamp_ns")
    end_ns = col("exit.timestamp_ns")
    return (
        with_island(slot_stats, ["ip"], start_ns, end_ns, nanos(gap))
        .groupBy("ip", col("island").alias("session_number"))
        .agg(
            F.min(start_ns).alias("start_ns"),
            F.max(end_ns).alias("end_ns"),
            F.sum("requests").alias("requests"),
            count_distinct("topic").alias("topics"),
            F.sum("server_errors").alias("server_errors"),
            F.min("entry")["path"].alias("entry_path"),
            F.max("exit")["path"].alias("exit_path"),
        )
    )
