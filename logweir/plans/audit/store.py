"""Store audits: completeness, duplicates and freshness."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, unix_micros

from logweir.functions.numbers import floor_div
from logweir.functions.times import HOUR_US, floor_time, to_micros
from logweir.operators.messages import ACCEPTED, validate_records
from logweir.operators.offsets import get_overlapping_offsets, filter_by_offset_ranges
from logweir.operators.ordered import max_fold, with_preceding
from logweir.operators.percentiles import exact_percentiles
from logweir.schemas import COORDINATES, POINT_FIELDS, TOPIC_PARTITION
from logweir.sources.datasets import read_dataset
from logweir.sources.positions import get_last_offsets
from logweir.sources.scratch import materialize


def reconcile_topics_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store by offset against the messages still retained in the topics.

    Both sides are filtered to their overlapping offset ranges before any decoding or shuffle.
    """
    messages = read_dataset(spark, data_dir, "encoded_messages")
    points = read_dataset(spark, data_dir, "access_points")
    offset_ranges = get_overlapping_offsets(messages, get_last_offsets(points))
    fields = struct(*POINT_FIELDS)

    validated = validate_records(filter_by_offset_ranges(messages, offset_ranges))
    is_accepted = (col("outcome") == ACCEPTED).alias("accepted")
    expected = validated.select(
        *COORDINATES, is_accepted, fields.alias("expected")
    ).distinct()
    # If both the min and the max match the expected fields, all of the message's points do.
    stored = (
        filter_by_offset_ranges(points, offset_ranges)
        .groupBy(*COORDINATES)
        .agg(
            count("*").alias("rows"),
            F.min(fields).alias("least"),
            F.max(fields).alias("most"),
        )
    )
    finding_sql = """CASE
        WHEN accepted IS NULL THEN 'orphan'
        WHEN rows IS NULL THEN if(accepted, 'lost', 'rejected')
        WHEN NOT accepted OR least <> expected OR most <> expected THEN 'differs'
        WHEN rows > 1 THEN 'duplicated'
        ELSE 'ok'
    END"""
    return expected.join(stored, list(COORDINATES), "full").selectExpr(
        *COORDINATES, "zeroifnull(rows) AS point_rows", f"{finding_sql} AS finding"
    )


def store_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store's offset gaps, caused by rejected messages or writes lost in a crash."""
    points = read_dataset(spark, data_dir, "access_points")
    offsets = points.groupBy(*COORDINATES).agg(F.min("point_time").alias("point_time"))
    previous = max_fold(struct("msg_offset", "point_time"))
    return (
        with_preceding(offsets, TOPIC_PARTITION, "msg_offset", previous=previous)
        .where("previous.msg_offset + 1 < msg_offset")
        .selectExpr(
            *TOPIC_PARTITION,
            "previous.msg_offset + 1 AS gap_start",
            "msg_offset - 1 AS gap_end",
            "msg_offset - 1 - previous.msg_offset AS missing",
            "previous.point_time AS time_before",
            "point_time AS time_after",
        )
    )


def point_time_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per hour that a store without tags would overwrite on timestamp collisions."""
    points = read_dataset(spark, data_dir, "access_points")
    timestamp_counts = (
        points.select("point_time", "measurement", *COORDINATES)
        .distinct()
        .groupBy("point_time", "measurement")
        .agg(
            count("*").alias("pileup"),
            (F.min("topic") != F.max("topic")).alias("mixed"),
        )
    )
    hour = floor_time("point_time", HOUR_US).alias("hour_start")
    return timestamp_counts.groupBy("measurement", hour).agg(
        F.sum("pileup").alias("points"),
        count("*").alias("survivors"),
        (F.sum("pileup") - count("*")).alias("overwritten"),
        F.max("pileup").alias("largest_pileup"),
        count_if("mixed").alias("mixed_instants"),
    )


def ingest_delay_percentiles(
    spark: SparkSession, data_dir: str, late_after: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Compute exact percentiles of the delay from request to stored point, per topic and hour."""
    keys = ["topic", "hour_start"]
    delay_us = unix_micros("point_time") - floor_div(col("timestamp_ns"), 1000)
    points_by_message = read_dataset(spark, data_dir, "access_points").groupBy(
        *COORDINATES
    )
    earliest_points = points_by_message.agg(
        floor_time(F.min("point_time"), HOUR_US).alias("hour_start"),
        min_by(delay_us, "point_time").alias("delay"),
    )
    delays = materialize(earliest_points.select(*keys, "delay"))
    totals = delays.groupBy(*keys).agg(
        count("*").alias("points"),
        F.max("delay").alias("max_us"),
        count_if(col("delay") < 0).alias("early"),
        count_if(col("delay") > to_micros(late_after)).alias("late"),
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    return totals.join(
        exact_percentiles(delays, keys, "delay", percentiles), keys
    ).select(*keys, "points", *percentiles, "max_us", "early", "late")
