"""Upsert replayed messages into the store and remove duplicate points caused by replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from logweir import schemas
from logweir.operators.dedupe import get_earliest_points
from logweir.operators.merging import cached, distinct_values
from logweir.operators.messages import (
    accepted,
    validate_records,
    rejected,
    prune_columns,
    with_ingestion_metadata,
    with_point_date,
)
from logweir.operators.offsets import get_overlapping_offsets, filter_by_offset_ranges
from logweir.schemas import COORDINATES, POINT_FIELDS, TOPIC_PARTITION
from logweir.sources.datasets import read_dataset
from logweir.sources.positions import get_last_offsets
from logweir.sources.scratch import lookup_table, materialize, scratch_path
from logweir.sources.store import point_table, quarantine_table
from logweir.sources.table import LoadId, Table


def _flag_beyond_last_offset(df: DataFrame, last_offsets: DataFrame) -> DataFrame:
    """Add an ``is_beyond`` flag for rows past the last stored offset of their partition."""
    is_beyond = coalesce(col("msg_offset") > col("last_offset"), lit(True))
    joined = df.join(last_offsets, list(TOPIC_PARTITION), "left")
    return joined.select(*df.columns, is_beyond.alias("is_beyond"))


def _find_upserts(replayed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the new or changed replayed points, with ``merge_action`` and ingestion metadata."""
    fields = struct(*POINT_FIELDS)
    existing = stored.select(*COORDINATES, "point_time", fields.alias("stored"))
    action = when(isnull("stored"), "inserted").when(col("stored") != fields, "updated")
    compared = replayed.join(existing, list(COORDINATES), "left").withColumn(
        "merge_action", action
    )
    changed = compared.where("merge_action IS NOT NULL").drop("stored")
    return with_ingestion_metadata(changed, coalesce("point_time", "msg_time"))


def _apply_upserts(points: Table, upserts: DataFrame, inserts: DataFrame) -> list[str]:
    """Apply the upserts and inserts atomically and return the folders that were not rewritten."""
    updates = upserts.where("merge_action = 'updated'")
    stale_folders = points.folders(distinct_values(updates, "point_date"))
    unchanged_folders = sorted(set(points.folders()) - set(stale_folders))
    retained_rows = points.read_folders(stale_folders).join(
        updates, list(COORDINATES), "left_anti"
    )
    new_rows = upserts.select(*points.columns).union(inserts.select(*points.columns))
    points.replace(stale_folders, retained_rows.unionByName(new_rows))
    points.sweep()
    return unchanged_folders


def merge_replay(messages: DataFrame, points: Table, quarantine: Table) -> DataFrame:
    """Upsert replayed messages: insert missing points and update those that differ.

    The table must hold each message at most once. An inserted point is dated by its message's
    send time; an updated point keeps its date. Only offsets where the replay and the table overlap
    are compared, and only date partitions with updates are rewritten.
    Returns the merged table with each point's ``merge_action``.
    """
    stored = points.read()
    last_offsets = lookup_table(get_last_offsets(stored))
    with cached(
        prune_columns(validate_records(messages), *COORDINATES, "msg_time").distinct()
    ) as validated:
        quarantine.append_missing(rejected(validated), COORDINATES)
        replayed = _flag_beyond_last_offset(accepted(validated), last_offsets)
        overlap = filter_by_offset_ranges(
            stored, get_overlapping_offsets(validated, last_offsets)
        )
        upserts = materialize(_find_upserts(replayed.where("NOT is_beyond"), overlap))
        inserts = with_ingestion_metadata(replayed.where("is_beyond"), col("msg_time"))
        unchanged_folders = _apply_upserts(points, upserts, inserts)

    written = points.read_folders(
        sorted(set(points.folders()) - set(unchanged_folders))
    )
    actions = upserts.select(*COORDINATES, "merge_action")
    labelled = _flag_beyond_last_offset(written, last_offsets).join(
        actions, list(COORDINATES), "left"
    )
    action = coalesce(
        "merge_action", when(col("is_beyond"), "inserted"), lit("unchanged")
    )
    merged = labelled.unionByName(
        points.read_folders(unchanged_folders), allowMissingColumns=True
    )
    return merged.select(*points.columns, action.alias("merge_action"))


def upsert_replayed_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the encoded topics into a copy of the store and return the merged points."""
    work_dir = work_dir or scratch_path(spark, "replay")
    points = point_table(spark, f"{work_dir}/merged_points")
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
    stored = read_dataset(spark, data_dir, "access_points")
    deduplicated = get_earliest_points(stored, "measurement", *POINT_FIELDS)
    points.append(with_point_date(deduplicated), LoadId("copy"))
    merged = merge_replay(
        read_dataset(spark, data_dir, "encoded_messages"), points, quarantine
    )
    return merged.select(*COORDINATES, "point_time", *POINT_FIELDS, "merge_action")


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Return the earliest point per message, with its ``copies`` count and ``last_point_time``."""
    earliest = min_by(struct("measurement", "point_time", *POINT_FIELDS), "point_time")
    messages = points.groupBy(*reversed(COORDINATES)).agg(
        earliest.alias("first"),
        count("*").alias("copies"),
        F.max("point_time").alias("last_point_time"),
    )
    return messages.select(*COORDINATES, "first.*", "copies", "last_point_time")


def drop_replayed_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the store and return it."""
    path = f"{work_dir or scratch_path(spark, 'clean')}/cleaned_points"
    cleaned = point_table(
        spark, path, f"{schemas.POINT_SCHEMA}, copies BIGINT, last_point_time TIMESTAMP"
    )
    deduplicated = deduplicate_points(read_dataset(spark, data_dir, "access_points"))
    cleaned.overwrite(with_point_date(deduplicated))
    return cleaned.read().drop("point_date")
