"""Batch load of a raw message backlog into the store, bypassing the encoded topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logweir.operators.merging import cached
from logweir.operators.messages import (
    ACCEPTED,
    accepted,
    validate_lines,
    rejected,
    prune_columns,
    with_ingestion_metadata,
)
from logweir.operators.offsets import get_overlapping_offsets, filter_by_offset_ranges
from logweir.schemas import COORDINATES, POINT_FIELDS
from logweir.sources.datasets import read_dataset
from logweir.sources.positions import get_last_offsets
from logweir.sources.scratch import scratch_path
from logweir.sources.store import point_table, quarantine_table
from logweir.sources.table import Table


def load_lines(messages: DataFrame, points: Table, quarantine: Table) -> None:
    """Append each raw message to the point or quarantine table, skipping those already loaded."""
    new_messages = messages
    if not points.is_empty():
        stored = points.read().select(*COORDINATES)
        overlap = filter_by_offset_ranges(
            stored, get_overlapping_offsets(messages, get_last_offsets(stored))
        )
        new_messages = messages.join(overlap, list(COORDINATES), "left_anti")
    with cached(
        prune_columns(validate_lines(new_messages), *COORDINATES, "msg_time")
    ) as validated:
        quarantine.append_missing(rejected(validated), COORDINATES)
        points.append(with_ingestion_metadata(accepted(validated)))


def read_outcomes(points: Table, quarantine: Table, *lineage_cols: str) -> DataFrame:
    """Union both tables, returning ``lineage_cols``, the outcome and, if accepted, point fields."""
    stored = points.read().select(
        *lineage_cols, lit(ACCEPTED).alias("outcome"), *POINT_FIELDS
    )
    quarantined = quarantine.read().select(
        *lineage_cols, col("reason").alias("outcome")
    )
    return stored.unionByName(quarantined, allowMissingColumns=True)


def load_raw_lines_direct(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the raw topics in one batch and return every message's outcome and point fields."""
    work_dir = work_dir or scratch_path(spark, "direct-load")
    points = point_table(spark, f"{work_dir}/access_points")
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
    load_lines(read_dataset(spark, data_dir, "raw_messages"), points, quarantine)
    return read_outcomes(points, quarantine, *COORDINATES)
