"""Replay quarantined records whose timestamps use an alternative format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logweir.functions.times import SEOUL_ZONE, normalize_time_text
from logweir.operators.merging import cached
from logweir.operators.messages import (
    ACCEPTED,
    BAD_TIMESTAMP,
    accepted,
    validate_records,
    compute_once,
    decode_records,
    rejected,
    prune_columns,
    with_ingestion_metadata,
    with_outcome,
)
from logweir.schemas import COORDINATES, POINT_FIELDS
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import scratch_path
from logweir.sources.store import point_table, quarantine_table
from logweir.sources.table import LoadId, Table


def replay_quarantine(quarantine: Table, points: Table, zone: str = SEOUL_ZONE) -> None:
    """Revalidate records rejected for a bad timestamp and store each valid one at most once.

    Timestamps without a time zone default to the offset ``zone``. Records that still fail remain
    quarantined with their original bytes and an updated reason. Points are written first, so an
    interruption may leave a message in both tables but cannot lose it.
    """
    folders = quarantine.folders()
    quarantined = quarantine.read_folders(folders)
    has_bad_timestamp = col("reason") == BAD_TIMESTAMP
    records = decode_records(
        quarantined.where(has_bad_timestamp).drop("reason").distinct()
    )
    normalized = compute_once(
        records, timestamp=normalize_time_text(col("timestamp"), zone)
    )
    # A raw line with a bad timestamp cannot be decoded as a record, so it keeps its reason.
    with cached(
        prune_columns(with_outcome(normalized, BAD_TIMESTAMP), *COORDINATES, "msg_time")
    ) as revalidated:
        if not revalidated.where(col("outcome") != BAD_TIMESTAMP).isEmpty():
            points.append_missing(
                with_ingestion_metadata(accepted(revalidated)), COORDINATES
            )
            remaining = rejected(revalidated).select(*quarantine.columns)
            quarantine.replace(
                folders, quarantined.where(~has_bad_timestamp).union(remaining)
            )
    quarantine.sweep()


def replay_quarantine_after_fix(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    zone: str = SEOUL_ZONE,
) -> DataFrame:
    """Quarantine encoded rejects, replay with relaxed timestamp parsing and return the outcomes."""
    work_dir = work_dir or scratch_path(spark, "relaxed-replay")
    points = point_table(spark, f"{work_dir}/replayed_points")
    quarantine = quarantine_table(spark, f"{work_dir}/encoded_quarantine")
    rejects = rejected(
        validate_records(read_dataset(spark, data_dir, "encoded_messages"))
    )
    quarantine.append(rejects.select(*quarantine.columns).distinct(), LoadId("rejects"))
    replay_quarantine(quarantine, points, zone)

    outcome_columns = lit(BAD_TIMESTAMP).alias("old_reason"), lit(ACCEPTED).alias(
        "outcome"
    )
    stored = points.read().select(*COORDINATES, *outcome_columns, *POINT_FIELDS)
    still_rejected = validate_records(quarantine.read()).selectExpr(
        *COORDINATES, "outcome AS old_reason", "reason AS outcome"
    )
    return stored.unionByName(still_rejected, allowMissingColumns=True)
