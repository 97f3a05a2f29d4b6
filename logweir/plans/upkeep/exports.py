"""Export the point store as directories of plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, substring, substring_index

from logweir.functions.line_protocol import to_line_protocol
from logweir.functions.lines import render_line
from logweir.functions.times import SECOND_NS, seoul_text
from logweir.operators.dedupe import get_earliest_points
from logweir.operators.messages import with_point_date
from logweir.schemas import (
    COORDINATE_COLUMNS,
    COORDINATES,
    ENCODED_SUFFIX,
    ENCODED_TOPICS,
    POINT_FIELDS,
)
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import lookup_table, scratch_path
from logweir.sources.table import Table
from logweir.sources.text_tree import TextExport

UNEXPORTED_POINT_SCHEMA = f"{COORDINATE_COLUMNS}, line STRING, log_name STRING"

# Keep each part file of a daily log small enough for a single task to read and number its lines.
LINES_PER_PIECE = 80_000


def write_line_protocol(points: DataFrame, work_dir: str) -> TextExport:
    """Write the points as line protocol text files, partitioned by ingestion date."""
    export = TextExport(points.sparkSession, work_dir, "line_protocol", "point_date")
    export.replace(with_point_date(points).withColumn("line", to_line_protocol()))
    return export


def export_line_protocol(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the store for bulk loading into a time-series database; return each point's line."""
    points = read_dataset(spark, data_dir, "access_points")
    write_line_protocol(points, work_dir or scratch_path(spark, "export"))
    return points.select(*COORDINATES, to_line_protocol().alias("line"))


class DailyLogs:
    """One time-ordered access log per service and day (Seoul time), stored as ordered part files.

    Points whose fields contain line breaks are written to the ``set_aside`` table instead.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.logs = TextExport(spark, work_dir, "daily_logs", "log_name")
        self.set_aside = Table(
            spark, f"{work_dir}/unexported_points", UNEXPORTED_POINT_SCHEMA
        )

    def write(self, points: DataFrame) -> None:
        """Export each message once, using range partitioning to spread large days across tasks."""
        points = points.where(col("topic").isin(*ENCODED_TOPICS))
        text = concat("ip", "method", "url", "status")
        has_line_break = text.contains("\n") | text.contains("\r")
        flagged_keys = lookup_table(
            points.where(has_line_break).select(*COORDINATES).distinct()
        )
        flagged_lines = _format_log_lines(
            points.join(flagged_keys, list(COORDINATES), "left_semi")
        )
        self.set_aside.overwrite(flagged_lines.where(has_line_break))

        sort_cols = ["log_name", "timestamp_ns", "msg_partition", "msg_offset"]
        valid_lines = (
            _format_log_lines(points).where(~has_line_break).select(*sort_cols, "line")
        )
        sorted_lines = valid_lines.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        self.logs.replace(sorted_lines, LINES_PER_PIECE)

    def read(self) -> DataFrame:
        """Read the exported files as ``log_name``, ``line_number`` and ``line``."""
        return self.logs.read()


def _format_log_lines(points: DataFrame) -> DataFrame:
    """Return the earliest point for each message, with ``line`` and ``log_name`` added."""
    requests = get_earliest_points(points, *POINT_FIELDS)
    with_time = requests.withColumn(
        "time_text", seoul_text(col("timestamp_ns"), SECOND_NS)
    )
    log_name = concat(
        substring_index("topic", ENCODED_SUFFIX, 1),
        lit("_access_log_"),
        replace(substring("time_text", 1, 10), lit("-")),
        lit(".log"),
    )
    return with_time.withColumns(
        {"log_name": log_name, "line": render_line(col("time_text"))}
    )


def export_daily_log_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the store as daily access logs and return their numbered lines."""
    logs = DailyLogs(spark, work_dir or scratch_path(spark, "daily-logs"))
    logs.write(read_dataset(spark, data_dir, "access_points"))
    return logs.read()
