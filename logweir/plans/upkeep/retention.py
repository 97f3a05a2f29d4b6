"""Retention: points are kept for a week, topic messages for a day."""

import hashlib
from datetime import datetime, timedelta, timezone
from functools import reduce
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    length,
    lit,
    md5,
    some,
    unix_micros,
    when,
    zeroifnull,
)

from logweir import schemas
from logweir.functions.numbers import exact_sum
from logweir.operators.messages import with_point_date
from logweir.schemas import COORDINATES, TOPIC_PARTITION
from logweir.sources.datasets import read_dataset
from logweir.sources.log_files import relative_path
from logweir.sources.scratch import lookup_table, materialize, scratch_path
from logweir.sources.store import point_table
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import FolderTopics

POINT_RETENTION = timedelta(weeks=1)
MESSAGE_RETENTION = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def newest(df: DataFrame, column: str) -> datetime:
    """Return the latest timestamp in a column, used as the current time for historical data."""
    return _EPOCH + timedelta(
        microseconds=df.agg(unix_micros(F.max(column))).first()[0] or 0
    )


def remove_old_points(
    points: Table, now: datetime, retention: timedelta = POINT_RETENTION
) -> None:
    """Atomically delete the points ingested before ``now - retention``.

    Only the cutoff date's partition may be rewritten. Earlier partitions are dropped without
    being scanned, and later ones are unchanged.
    """
    cutoff = now.astimezone(timezone.utc) - retention
    is_retained = col("point_time") >= lit(cutoff)
    expired = points.folders(
        day for day in points.partitions() if day < cutoff.date().isoformat()
    )
    boundary_folders = points.folders([cutoff.date()])
    boundary_rows = points.read_folders(boundary_folders)
    if not boundary_rows.where(~is_retained).isEmpty():
        points.replace(expired + boundary_folders, boundary_rows.where(is_retained))
    elif expired:
        points.replace(expired, None)
    points.sweep()


def expire_points(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime | None = None,
    retention: timedelta = POINT_RETENTION,
) -> DataFrame:
    """Apply retention to a copy of the store and report retained and expired points per date."""
    points = point_table(
        spark, f"{work_dir or scratch_path(spark, 'retention')}/retained_points"
    )
    original = with_point_date(read_dataset(spark, data_dir, "access_points"))
    points.append(original, LoadId("copy"))
    remove_old_points(points, now or newest(original, "point_time"), retention)

    retained_stats = (
        points.read()
        .groupBy("point_date")
        .agg(
            count("*").alias("kept"),
            exact_sum("byte_count").alias("kept_bytes"),
            F.min("point_time").alias("oldest_kept"),
        )
    )
    original_counts = original.groupBy("point_date").agg(count("*").alias("before"))
    return original_counts.join(retained_stats, "point_date", "left").selectExpr(
        "point_date",
        "zeroifnull(kept) AS kept",
        "before - zeroifnull(kept) AS expired",
        "zeroifnull(kept_bytes) AS kept_bytes",
        "oldest_kept",
    )


def _get_retained_start_offsets(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each topic partition's ``start_offset`` after retention.

    As on a Kafka broker, a partition is truncated only from the start. Every message from the
    first unexpired offset onward is retained, regardless of its timestamp.
    """
    first_unexpired = F.min(when(col("msg_time") >= lit(cutoff), col("msg_offset")))
    start_offset = coalesce(first_unexpired, F.max("msg_offset") + 1).alias(
        "start_offset"
    )
    return lookup_table(messages.groupBy(*TOPIC_PARTITION).agg(start_offset))


def trim_live_topics(
    topics: FolderTopics, now: datetime, retention: timedelta = MESSAGE_RETENTION
) -> None:
    """Delete expired messages from topics that have streaming consumers.

    Streams track files by path, so a partially expired file is rewritten under the same name to
    keep consumers from reprocessing or missing its remaining messages. Files from another run
    cannot be rewritten; like broker log segments, they are dropped once their whole folder expires.
    """
    table, messages = topics.table, topics.read()
    if table.is_empty():
        return
    start_offsets = _get_retained_start_offsets(
        messages, now.astimezone(timezone.utc) - retention
    )
    with_file = messages.withColumn(
        "file", relative_path(table.root, "_metadata.file_path")
    )
    joined = with_file.join(start_offsets, list(TOPIC_PARTITION))
    is_retained = col("msg_offset") >= col("start_offset")
    file_stats = (
        joined.groupBy("file").agg(some(is_retained), every(is_retained)).collect()
    )

    active_folders = {
        dirname(file) for file, any_retained, _ in file_stats if any_retained
    }
    if expired_folders := [
        folder for folder in table.folders() if folder not in active_folders
    ]:
        table.replace(expired_folders, None)
    table.sweep()
    files_to_trim = {
        file: any_retained
        for file, any_retained, all_retained in file_stats
        if not all_retained
        and dirname(file) in active_folders
        and (table.root / file).is_own()
    }
    if files_to_trim:
        _replace_files(table, files_to_trim, joined.where(is_retained))


def _replace_files(table: Table, files: dict[str, bool], retained: DataFrame) -> None:
    """Rewrite files to contain only the ``retained`` rows. Each file is replaced atomically.

    ``files`` maps each path to whether it has any retained rows; files with none are deleted.
    """
    data_cols = [column for column in table.columns if column != table.partition_by]
    rows = retained.where(col("file").isin(*files)).select(
        *data_cols, md5("file").alias("of")
    )
    staging_dir = table.root.new_child("_pending")
    try:
        writer = rows.repartition("of").write.option("maxRecordsPerFile", 0)
        writer.partitionBy("of").parquet(staging_dir.path)
        for file, any_retained in files.items():
            if any_retained:
                source = staging_dir / f"of={hashlib.md5(file.encode()).hexdigest()}"
                (table.root / dirname(file)).replace_file(basename(file), source)
            else:
                (table.root / file).remove()
    finally:
        staging_dir.remove()


def trim_topics(
    messages: DataFrame,
    target: Table,
    now: datetime,
    retention: timedelta = MESSAGE_RETENTION,
) -> DataFrame:
    """Overwrite ``target`` with the retained messages and return per-partition statistics."""
    offset = col("msg_offset")
    start_offset = col("start_offset")
    start_offsets = _get_retained_start_offsets(
        messages, now.astimezone(timezone.utc) - retention
    )
    joined = messages.join(start_offsets, list(TOPIC_PARTITION))
    size = zeroifnull(when(offset >= start_offset, length("msg_value"))).alias("size")
    report = materialize(
        joined.select(*COORDINATES, start_offset, size)
        .distinct()
        .groupBy(*TOPIC_PARTITION, start_offset)
        .agg(
            count_if(offset >= start_offset).alias("kept"),
            count_if(offset < start_offset).alias("expired"),
            F.sum("size").alias("kept_bytes"),
        )
    )
    target.overwrite(joined.where(offset >= start_offset))
    return report


def expire_topic_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime | None = None,
    retention: timedelta = MESSAGE_RETENTION,
) -> DataFrame:
    """Apply retention to raw and encoded topics and report each partition's new start offset."""
    work_dir = work_dir or scratch_path(spark, "topic-retention")
    reports = []
    for name in ("raw_messages", "encoded_messages"):
        messages = read_dataset(spark, data_dir, name)
        target = Table(spark, f"{work_dir}/retained_{name}", schemas.MESSAGE_SCHEMA)
        report = trim_topics(
            messages, target, now or newest(messages, "msg_time"), retention
        )
        reports.append(report.select(lit(name).alias("source_table"), "*"))
    return reduce(DataFrame.unionByName, reports)
