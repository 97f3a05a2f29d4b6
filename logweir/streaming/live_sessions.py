"""Incremental sessionization of the raw topics by service and IP address."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    max_by,
    sequence,
    some,
    struct,
    unix_micros,
)

from logweir.functions.http import is_server_error
from logweir.functions.numbers import exact_sum
from logweir.functions.times import (
    DAY_US,
    epoch_date,
    to_micros,
    ns_to_timestamp,
    time_bucket_index,
    utc_date,
)
from logweir.operators.merging import touched
from logweir.operators.messages import accepted, validate_lines
from logweir.operators.spans import with_island
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import lookup_table, scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.changes import MergeOnReadTable
from logweir.streaming.runtime import StreamJob, run

SESSION_SCHEMA = (
    "topic STRING, ip STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT, "
    "server_errors BIGINT, total_bytes DECIMAL(38,0), days STRING"
)


def _session_aggregations() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("server_errors").alias("server_errors"),
        exact_sum("total_bytes").alias("total_bytes"),
    ]


class LiveSessions:
    """Groups requests into sessions, splitting on inactivity longer than ``gap``.

    Late events extend or merge existing sessions. A batch upserts only the sessions that contain
    its events, and each of these supersedes the stored sessions it covers.

    Sessions have no maximum length, so the table is partitioned by start and end date combined,
    e.g. ``days=2025-03-20_2025-03-21``. Partitions can then be pruned by name alone, and an event
    dated 1970 does not trigger a scan of every later partition.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, gap: timedelta = timedelta(minutes=30)
    ):
        table = Table(
            spark, f"{work_dir}/sessions", SESSION_SCHEMA, partition_by="days"
        )
        self.sessions = MergeOnReadTable(table, self._latest)
        self.progress_dir = f"{work_dir}/progress/live-sessions"
        self.gap_us = to_micros(gap)

    def job(self, raw_source: Source) -> StreamJob:
        event_time = ns_to_timestamp(col("timestamp_ns"))
        single_request_sessions = accepted(
            validate_lines(raw_source.subscribe(self.progress_dir))
        ).select(
            "topic",
            "ip",
            event_time.alias("session_start"),
            event_time.alias("session_end"),
            lit(1).alias("requests"),
            is_server_error().cast("int").alias("server_errors"),
            col("byte_count").alias("total_bytes"),
        )
        return StreamJob(
            "live-sessions",
            single_request_sessions,
            self.progress_dir,
            self._write_batch,
        )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("days")

    def _write_batch(self, batch_df: DataFrame, load_id: LoadId) -> None:
        bucket = time_bucket_index("session_start", self.gap_us).alias("slot")
        partial_sessions = (
            batch_df.groupBy("topic", "ip", bucket)
            .agg(*_session_aggregations())
            .drop("slot")
        )
        start_date = epoch_date(unix_micros("session_start") - self.gap_us, DAY_US)
        end_date = epoch_date(unix_micros("session_end") + self.gap_us, DAY_US)
        days = explode(sequence(start_date, end_date))
        with touched(self.sessions.table, partial_sessions, days) as affected_days:
            candidates = partial_sessions.withColumn("is_new", lit(True))
            if affected_days:
                stored_sessions = self._stored_for(
                    partial_sessions, affected_days
                ).drop("days")
                candidates = candidates.unionByName(
                    stored_sessions.withColumn("is_new", lit(False))
                )
            sessions = self._islands(candidates).agg(
                *_session_aggregations(), some("is_new").alias("grew")
            )
            date_range = concat_ws(
                "_", utc_date("session_start"), utc_date("session_end")
            )
            self.sessions.upsert(
                sessions.where("grew").withColumn("days", date_range), load_id
            )

    def _stored_for(self, partial_sessions: DataFrame, days: list[str]) -> DataFrame:
        """Return the current sessions overlapping ``days`` for clients in ``partial_sessions``."""
        date_ranges = (
            partition.split("_") for partition in self.sessions.table.partitions()
        )
        partitions = [
            f"{start}_{end}"
            for start, end in date_ranges
            if any(start <= day <= end for day in days)
        ]
        clients = lookup_table(partial_sessions.select("topic", "ip").distinct())
        return self._latest(
            self.sessions.table.read(partitions).join(clients, ["topic", "ip"], "semi")
        )

    def _islands(self, sessions: DataFrame) -> GroupedData:
        start = unix_micros("session_start")
        end = unix_micros("session_end")
        islands = with_island(sessions, ["topic", "ip"], start, end, self.gap_us)
        return islands.groupBy("topic", "ip", "island")

    def _latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each session.

        Sessions only grow, so among overlapping rows the one with the most requests is the latest.
        """
        latest_version = max_by(struct(*versions.columns), "requests").alias("session")
        return self._islands(versions).agg(latest_version).select("session.*")


def client_sessions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the requests on the raw topics by service and IP address."""
    view = LiveSessions(spark, work_dir or scratch_path(spark, "live-sessions"))
    run(view.job(dataset_topics(spark, data_dir, "raw_messages")))
    return view.read()
