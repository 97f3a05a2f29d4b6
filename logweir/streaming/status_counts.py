"""Live request counts by service, minute and status."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from logweir.functions.numbers import exact_sum
from logweir.functions.times import (
    MINUTE_US,
    floor_time,
    to_micros,
    ns_to_timestamp,
    utc_date,
)
from logweir.operators.merging import cached, merge_totals
from logweir.operators.messages import accepted, validate_records
from logweir.schemas import COORDINATE_COLUMNS
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.runtime import StreamJob, run

STATUS_COUNT_SCHEMA = (
    "topic STRING, minute_start TIMESTAMP, status STRING, requests BIGINT, "
    "total_bytes DECIMAL(38,0), day DATE"
)
OUT_OF_TOLERANCE_SCHEMA = (
    f"{COORDINATE_COLUMNS}, msg_time TIMESTAMP, event_time TIMESTAMP, status STRING, "
    "byte_count BIGINT"
)


class StatusCounts:
    """Counts records in one-minute event-time windows.

    A record whose event time differs from its message timestamp by more than ``tolerance`` is
    routed to ``untimely`` instead. Unlike a watermark, this check is independent of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        tolerance: timedelta = timedelta(minutes=10),
    ):
        self.counts = Table(
            spark, f"{work_dir}/status_counts", STATUS_COUNT_SCHEMA, partition_by="day"
        )
        self.untimely = Table(
            spark, f"{work_dir}/untimely_records", OUT_OF_TOLERANCE_SCHEMA
        )
        self.progress_dir = f"{work_dir}/progress/status-counts"
        self.tolerance = tolerance

    def job(self, encoded_source: Source) -> StreamJob:
        records = accepted(
            validate_records(encoded_source.subscribe(self.progress_dir))
        )
        events = records.withColumn("event_time", ns_to_timestamp(col("timestamp_ns")))
        stream = events.select(*self.untimely.columns)
        return StreamJob("status-counts", stream, self.progress_dir, self._write_batch)

    def read(self) -> DataFrame:
        return self.counts.read().drop("day")

    def _write_batch(self, batch_df: DataFrame, load_id: LoadId) -> None:
        drift_us = F.abs(unix_micros("event_time") - unix_micros("msg_time"))
        is_within_tolerance = drift_us <= to_micros(self.tolerance)
        with cached(batch_df):
            self.untimely.append(
                self.untimely.balanced(batch_df.where(~is_within_tolerance)), load_id
            )
            batch_counts = (
                batch_df.where(is_within_tolerance)
                .withColumn("minute_start", floor_time("event_time", MINUTE_US))
                .groupBy("topic", "minute_start", "status")
                .agg(
                    count("*").alias("requests"),
                    exact_sum("byte_count").alias("total_bytes"),
                )
                .withColumn("day", utc_date("minute_start"))
            )
            merge_totals(
                self.counts,
                batch_counts,
                {"requests": F.sum, "total_bytes": F.sum},
                load_id,
            )


def status_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count encoded-topic records within the time tolerance by service, minute and status."""
    view = StatusCounts(spark, work_dir or scratch_path(spark, "status-counts"))
    run(view.job(dataset_topics(spark, data_dir, "encoded_messages")))
    return view.read()
