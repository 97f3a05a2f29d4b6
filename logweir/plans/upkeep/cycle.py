"""Periodic maintenance of a store under continuous ingestion."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from logweir.functions.numbers import exact_sum
from logweir.plans.upkeep.compaction import compact_closed_dates
from logweir.plans.upkeep.retention import POINT_RETENTION, remove_old_points
from logweir.sources.scratch import materialize
from logweir.sources.table import Table


def maintain_store(
    points: Table, now: datetime, retention: timedelta = POINT_RETENTION
) -> None:
    """Expire old points and compact UTC dates before ``now``. A rerun changes no data files."""
    remove_old_points(points, now, retention)
    compact_closed_dates(points, today=now.astimezone(timezone.utc).date())


def maintain_store_and_report(
    points: Table, now: datetime, retention: timedelta = POINT_RETENTION
) -> DataFrame:
    """Run ``maintain_store`` and report ``expired`` rows and the data left on disk per date.

    Disk statistics bypass the table's manifest, so they include any leftover replaced files.
    """
    counts_before = materialize(points.read().groupBy("point_date").count())
    maintain_store(points, now, retention)
    counts_after = points.read().groupBy("point_date").agg(count("*").alias("kept"))
    on_disk = points.read_disk().withColumn("file", col("_metadata.file_path"))
    disk_stats = on_disk.groupBy("point_date").agg(
        count("*").alias("stored"),
        exact_sum("byte_count").alias("total_bytes"),
        F.min("point_time").alias("oldest_point"),
        count_distinct("file").alias("data_files"),
    )
    report = counts_before.join(counts_after, "point_date", "left").join(
        disk_stats, "point_date", "full"
    )
    return materialize(
        report.selectExpr(
            "point_date",
            "zeroifnull(count) - zeroifnull(kept) AS expired",
            "zeroifnull(stored) AS stored",
            "zeroifnull(total_bytes) AS total_bytes",
            "oldest_point",
            "zeroifnull(data_files) AS data_files",
        )
    )
