"""Compact the small files produced by streaming writes."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, element_at, lit

from logweir.functions.numbers import exact_sum
from logweir.sources.table import Table

TARGET_FILE_BYTES = 256 * 1024**2
MAX_CONCURRENT_DATES = 8


def compact_folders(
    table: Table, folders: list[str], target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Coalesce the files in the given folders, without a shuffle, if that reduces the file count."""
    usage = table.usage(folders)
    target_file_count = math.ceil(usage.bytes / target_file_bytes)
    if target_file_count < usage.files:
        table.replace(folders, table.read_folders(folders).coalesce(target_file_count))


def compact_closed_dates(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES, today: date | None = None
) -> None:
    """Compact every date partition before ``today``, or all but the latest if it is not given.

    Each partition is replaced in its own atomic commit, so a stream can keep appending and an
    interrupted run keeps the partitions it has completed.
    """

    @inheritable_thread_target(table.spark)
    def compact_partition(day: str) -> None:
        compact_folders(table, table.folders([day]), target_file_bytes)

    days = table.partitions()
    closed_days = (
        [day for day in days if day < today.isoformat()] if today else days[:-1]
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_DATES) as pool:
        list(pool.map(compact_partition, closed_days))
    table.sweep()


def compact_points(
    points: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the point table's closed partitions and report row and file counts for every date."""
    days = points.partitions()
    files_before = [points.usage(points.folders([day])).files for day in days]
    compact_closed_dates(points, target_file_bytes)
    files_after = [points.usage(points.folders([day])).files for day in days]

    day_index = array_position(lit(days).cast("array<date>"), col("point_date")).cast(
        "int"
    )
    by_date = points.read(days).groupBy("point_date")
    return by_date.agg(
        (day_index < len(days)).alias("is_closed"),
        count("*").alias("points"),
        exact_sum("byte_count").alias("total_bytes"),
        F.min("point_time").alias("first_time"),
        F.max("point_time").alias("last_time"),
        element_at(lit(files_before).cast("array<bigint>"), day_index).alias(
            "files_before"
        ),
        element_at(lit(files_after).cast("array<bigint>"), day_index).alias(
            "files_after"
        ),
    )
