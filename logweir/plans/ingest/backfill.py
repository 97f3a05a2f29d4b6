"""Backfill from daily server log files, recording file path and line number for lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from logweir.operators.merging import cached
from logweir.operators.messages import (
    accepted,
    validate_lines,
    rejected,
    prune_columns,
    with_ingestion_metadata,
)
from logweir.plans.ingest.direct_load import read_outcomes
from logweir.schemas import POINT_FIELD_COLUMNS, SERVICES
from logweir.sources.log_files import small_file_read_settings, read_numbered_lines
from logweir.sources.scratch import lookup_table, scratch_path
from logweir.sources.store import point_table
from logweir.sources.table import Table

LOG_NAME_GLOB = "{" + ",".join(SERVICES) + "}_access_log_" + "[0-9]" * 8 + ".log"

LINEAGE_FIELDS = ("file_path", "line_number", "service")
_LINEAGE_COLUMNS = "file_path STRING, line_number BIGINT, service STRING"
FILE_POINT_SCHEMA = f"{_LINEAGE_COLUMNS}, measurement STRING, point_time TIMESTAMP, {POINT_FIELD_COLUMNS}"
QUARANTINED_LINE_SCHEMA = f"{_LINEAGE_COLUMNS}, line_bytes BINARY, reason STRING"


def _exclude_loaded_files(lines: DataFrame, table: Table) -> DataFrame:
    """Drop lines from files that already have rows in the table; each file is loaded atomically."""
    if table.is_empty():
        return lines
    loaded_files = lookup_table(table.read().select("file_path").distinct())
    return lines.join(loaded_files, "file_path", "left_anti")


def _load_lines(lines: DataFrame, points: Table, quarantine: Table) -> None:
    service = substring_index(substring_index("file_path", "/", -1), "_", 1)
    new_lines = _exclude_loaded_files(lines, points).withColumn("service", service)
    with cached(
        prune_columns(
            validate_lines(new_lines, "line_bytes"), *LINEAGE_FIELDS, value="line_bytes"
        )
    ) as validated:
        # Write points last, so any file with points already has its rejected lines quarantined.
        quarantine.append(
            quarantine.balanced(_exclude_loaded_files(rejected(validated), quarantine))
        )
        points.append(with_ingestion_metadata(accepted(validated)))


def load_log_folder(
    spark: SparkSession, log_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load every ``SERVICE_access_log_YYYYMMDD.log`` under ``log_dir``; return each line's outcome.

    Previously loaded files are skipped, so the job can be rerun after a crash or when new
    files arrive.
    """
    work_dir = work_dir or scratch_path(spark, "backfill")
    points = point_table(spark, f"{work_dir}/file_points", FILE_POINT_SCHEMA)
    quarantine = Table(spark, f"{work_dir}/file_quarantine", QUARANTINED_LINE_SCHEMA)
    with small_file_read_settings(spark):
        _load_lines(
            read_numbered_lines(spark, log_dir, LOG_NAME_GLOB), points, quarantine
        )
    return read_outcomes(points, quarantine, *LINEAGE_FIELDS)
