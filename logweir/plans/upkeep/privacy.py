"""Mask client IP addresses once they are no longer needed for abuse handling."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.functions.http import mask_ip_address
from logweir.operators.merging import distinct_values
from logweir.operators.messages import with_point_date
from logweir.plans.upkeep.retention import newest
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import scratch_path
from logweir.sources.store import point_table
from logweir.sources.table import LoadId, Table

ADDRESS_RETENTION = timedelta(days=3)


def mask_addresses(
    points: Table, now: datetime, retention: timedelta = ADDRESS_RETENTION
) -> None:
    """Atomically mask IP addresses in all date partitions that ended before ``now - retention``.

    Partitions that are already fully masked are not rewritten.
    """
    cutoff_date = (now.astimezone(timezone.utc) - retention).date().isoformat()
    expired = points.read(day for day in points.partitions() if day < cutoff_date)
    masked_ip = mask_ip_address(col("ip"))
    to_mask = points.folders(
        distinct_values(expired.where(col("ip") != masked_ip), "point_date")
    )
    if to_mask:
        points.replace(
            to_mask, points.read_folders(to_mask).withColumn("ip", masked_ip)
        )
        points.sweep()


def mask_old_addresses(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime | None = None,
    retention: timedelta = ADDRESS_RETENTION,
) -> DataFrame:
    """Return a copy of the store with older IP addresses masked to their network prefix."""
    points = point_table(
        spark, f"{work_dir or scratch_path(spark, 'privacy')}/masked_points"
    )
    original = read_dataset(spark, data_dir, "access_points")
    points.append(with_point_date(original), LoadId("copy"))
    mask_addresses(points, now or newest(original, "point_time"), retention)
    return points.read().drop("point_date")
