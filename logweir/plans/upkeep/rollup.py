"""An incremental hourly rollup that is retained after its source points expire."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from logweir.functions.numbers import exact_sum
from logweir.functions.times import HOUR_US, floor_time, ns_to_timestamp, utc_date
from logweir.operators.merging import merge_totals
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import scratch_path
from logweir.sources.table import LoadId, Table

ROLLUP_SCHEMA = (
    "topic STRING, hour_start TIMESTAMP, status STRING, requests BIGINT, "
    "total_bytes DECIMAL(38,0), min_bytes BIGINT, max_bytes BIGINT, last_point_time TIMESTAMP, "
    "month DATE"
)
_MEASURES = {
    "requests": F.sum,
    "total_bytes": F.sum,
    "min_bytes": F.min,
    "max_bytes": F.max,
    "last_point_time": F.max,
}

DEFAULT_LOAD_BOUNDARIES = (
    datetime(2025, 3, 10, tzinfo=timezone.utc),
    datetime(2025, 3, 16, tzinfo=timezone.utc),
)


class HourlyRollup:
    """Request and byte aggregates per topic, event-time hour and status, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, ROLLUP_SCHEMA, partition_by="month")

    def merge(self, points: DataFrame, load_name: str) -> None:
        """Merge a batch of points, including late data. A repeated ``load_name`` is ignored."""
        hour = floor_time(ns_to_timestamp(col("timestamp_ns")), HOUR_US).alias(
            "hour_start"
        )
        delta = points.groupBy("topic", hour, "status").agg(
            count("*").alias("requests"),
            exact_sum("byte_count").alias("total_bytes"),
            F.min("byte_count").alias("min_bytes"),
            F.max("byte_count").alias("max_bytes"),
            F.max("point_time").alias("last_point_time"),
        )
        by_month = delta.withColumn("month", trunc(utc_date("hour_start"), "month"))
        merge_totals(self.table, by_month, _MEASURES, LoadId(load_name))

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


def merge_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    boundaries: Sequence[datetime] = DEFAULT_LOAD_BOUNDARIES,
) -> DataFrame:
    """Build the hourly rollup from the store in batches split at ingestion-time ``boundaries``."""
    rollup = HourlyRollup(spark, f"{work_dir or scratch_path(spark, 'rollup')}/hourly")
    points = read_dataset(spark, data_dir, "access_points")
    for start, end in zip([None, *boundaries], [*boundaries, None]):
        batch = points.where(col("point_time") >= start) if start else points
        batch = batch.where(col("point_time") < end) if end else batch
        rollup.merge(batch, f"{start or 'start'} to {end or 'end'}")
    rollup.table.sweep()
    return rollup.read()
