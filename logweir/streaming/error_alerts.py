"""Alerts on each service's server error rate, computed directly from the raw topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    sequence,
    unix_date,
)

from logweir.functions.http import is_server_error
from logweir.functions.numbers import floor_div
from logweir.functions.times import (
    MINUTE_US,
    date_text,
    epoch_date,
    time_bucket_index,
    time_bucket_start,
)
from logweir.operators.merging import cached, distinct_values, merge_totals
from logweir.operators.messages import parse_lines
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.runtime import StreamJob, run

MINUTES_PER_DAY = 24 * 60

MINUTE_COUNT_SCHEMA = (
    "topic STRING, minute BIGINT, requests BIGINT, server_errors BIGINT, day DATE"
)
ALERT_SCHEMA = (
    "topic STRING, window_start TIMESTAMP, window_end TIMESTAMP, requests BIGINT, "
    "server_errors BIGINT, error_share DOUBLE, day DATE"
)


class ErrorAlerts:
    """Flags sliding windows with at least ``min_errors`` and an error rate above ``max_percent``.

    The only state is per-minute counts. Alerts are recomputed from them for each day a batch
    affects, which also updates or retracts an alert when late data changes its window.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        window_minutes: int = 5,
        min_errors: int = 3,
        max_percent: int = 10,
    ):
        self.minutes = Table(
            spark, f"{work_dir}/minutes", MINUTE_COUNT_SCHEMA, partition_by="day"
        )
        self.alerts = Table(
            spark, f"{work_dir}/alerts", ALERT_SCHEMA, partition_by="day"
        )
        self.progress_dir = f"{work_dir}/progress/error-alerts"
        self.window_minutes = window_minutes
        self.min_errors = min_errors
        self.max_percent = max_percent

    def job(self, source: Source) -> StreamJob:
        lines = parse_lines(source.subscribe(self.progress_dir)).where(
            isnotnull("status")
        )
        stream = lines.select(
            "topic", time_bucket_index("msg_time", MINUTE_US).alias("minute"), "status"
        )
        return StreamJob("error-alerts", stream, self.progress_dir, self._write_batch)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("day")

    def _write_batch(self, batch: DataFrame, load_id: LoadId) -> None:
        delta = batch.groupBy("topic", "minute").agg(
            count("*").alias("requests"),
            count_if(is_server_error()).alias("server_errors"),
            epoch_date(col("minute"), MINUTES_PER_DAY).alias("day"),
        )
        with cached(delta):
            window_starts = delta.select(self._window_starts())
            days = distinct_values(
                window_starts, floor_div(col("start"), MINUTES_PER_DAY)
            )
            merge_totals(
                self.minutes,
                delta,
                {"requests": F.sum, "server_errors": F.sum},
                load_id,
            )
        # Windows can span midnight, so also read the next day's partition.
        counts = self.minutes.read(
            date_text(day + offset) for day in days for offset in (0, 1)
        )
        alerts = self._alerts(counts).where(unix_date("day").isin(days))
        self.alerts.rewrite(map(date_text, days), lambda _: alerts, load_id)

    def _window_starts(self) -> Column:
        earliest_start = col("minute") - (self.window_minutes - 1)
        return explode(sequence(earliest_start, "minute")).alias("start")

    def _alerts(self, minute_counts: DataFrame) -> DataFrame:
        start = col("start")
        requests = col("requests")
        errors = col("server_errors")
        windows = (
            minute_counts.select("topic", requests, errors, self._window_starts())
            .groupBy("topic", start)
            .agg(
                F.sum(requests).alias("requests"), F.sum(errors).alias("server_errors")
            )
        )
        is_alert = (errors >= self.min_errors) & (
            errors * 100 > requests * self.max_percent
        )
        return windows.where(is_alert).withColumns(
            {
                "window_start": time_bucket_start(start, MINUTE_US),
                "window_end": time_bucket_start(start + self.window_minutes, MINUTE_US),
                "error_share": errors / requests,
                "day": epoch_date(start, MINUTES_PER_DAY),
            }
        )


def error_alerts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the five-minute windows in which a service's server error rate exceeds 10%."""
    view = ErrorAlerts(spark, work_dir or scratch_path(spark, "error-alerts"))
    run(view.job(dataset_topics(spark, data_dir, "raw_messages")))
    return view.read()
