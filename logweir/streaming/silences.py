"""Detect when a service stops sending logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lead,
    timestamp_micros,
    unix_micros,
)

from logweir.functions.numbers import floor_div
from logweir.functions.times import SECOND_US, to_micros
from logweir.operators.spans import with_island
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.runtime import StreamJob, run

ACTIVITY_SCHEMA = "topic STRING, first_us BIGINT, last_us BIGINT"
SILENCE_SCHEMA = (
    "topic STRING, silent_from TIMESTAMP, silent_until TIMESTAMP, silent_seconds BIGINT, "
    "ongoing BOOLEAN"
)


class TopicSilences:
    """Detects gaps longer than ``max_gap`` between a topic's message timestamps.

    The state has one row per continuous activity interval; a late message extends, adds or merges
    intervals. A silence is ongoing if it lasts until the latest message across all topics.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        max_gap: timedelta = timedelta(minutes=10),
    ):
        self.activity = Table(spark, f"{work_dir}/activity", ACTIVITY_SCHEMA)
        self.silences = Table(spark, f"{work_dir}/silences", SILENCE_SCHEMA)
        self.progress_dir = f"{work_dir}/progress/topic-silences"
        self.limit_us = to_micros(max_gap)

    def job(self, raw_source: Source) -> StreamJob:
        messages = raw_source.subscribe(self.progress_dir)
        stream = messages.select("topic", unix_micros("msg_time").alias("sent_us"))
        return StreamJob("topic-silences", stream, self.progress_dir, self._write_batch)

    def read(self) -> DataFrame:
        return self.silences.read()

    def _write_batch(self, batch_df: DataFrame, load_id: LoadId) -> None:
        buckets = batch_df.groupBy(
            "topic", floor_div(col("sent_us"), self.limit_us)
        ).agg(F.min("sent_us").alias("first_us"), F.max("sent_us").alias("last_us"))
        new_intervals = buckets.select(*self.activity.columns)
        self.activity.rewrite(
            None,
            lambda existing: self._joined(existing.unionByName(new_intervals)),
            load_id,
        )
        self.silences.overwrite(self._silences(self.activity.read()), load_id)

    def _joined(self, intervals: DataFrame) -> DataFrame:
        start, end = col("first_us"), col("last_us")
        islands = with_island(intervals, ["topic"], start, end, self.limit_us)
        return islands.groupBy("topic", "island").agg(
            F.min(start).alias("first_us"), F.max(end).alias("last_us")
        )

    def _silences(self, intervals: DataFrame) -> DataFrame:
        next_start_us = lead("first_us").over(
            Window.partitionBy("topic").orderBy("first_us")
        )
        latest_us = intervals.agg(F.max("last_us")).scalar()
        gap_us = col("until_us") - col("last_us")
        return (
            intervals.withColumn("resumed_us", next_start_us)
            .withColumn("until_us", coalesce("resumed_us", latest_us))
            .where(gap_us > self.limit_us)
            .select(
                "topic",
                timestamp_micros("last_us").alias("silent_from"),
                timestamp_micros("until_us").alias("silent_until"),
                floor_div(gap_us, SECOND_US).alias("silent_seconds"),
                isnull("resumed_us").alias("ongoing"),
            )
        )


def topic_silences_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return silences longer than ten minutes on the raw topics, including ongoing ones."""
    view = TopicSilences(spark, work_dir or scratch_path(spark, "topic-silences"))
    run(view.job(dataset_topics(spark, data_dir, "raw_messages")))
    return view.read()
