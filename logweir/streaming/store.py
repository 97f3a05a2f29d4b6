"""Store stage: write records from all encoded topics as points in one time-series table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from logweir.operators.merging import cached
from logweir.operators.messages import (
    accepted,
    validate_records,
    rejected,
    prune_columns,
    with_ingestion_metadata,
)
from logweir.schemas import COORDINATES, ENCODED_TOPICS, TOPIC_PARTITION
from logweir.sources.datasets import dataset_topics
from logweir.sources.positions import StartPosition
from logweir.sources.scratch import scratch_path
from logweir.sources.store import point_table, quarantine_table
from logweir.sources.table import LoadId
from logweir.sources.topics import Source
from logweir.streaming.deliveries import ProcessedOffsetTracker
from logweir.streaming.runtime import StreamJob, run


class StoreStage:
    """Stores every delivery from the earliest offsets onward and quarantines invalid records."""

    def __init__(
        self, spark: SparkSession, work_dir: str, topics: Sequence[str] = ENCODED_TOPICS
    ):
        self.points = point_table(spark, f"{work_dir}/access_points")
        self.quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
        self.progress_dir = f"{work_dir}/progress/store"
        self.topics = topics

    def job(self, encoded_source: Source) -> StreamJob:
        stream = self._checked(encoded_source.subscribe(self.progress_dir, self.topics))
        return StreamJob("store", stream, self.progress_dir, self._write_batch)

    @staticmethod
    def _checked(messages: DataFrame) -> DataFrame:
        """Validate messages and add the batch timestamp, keeping accepted and rejected rows."""
        return with_ingestion_metadata(
            prune_columns(validate_records(messages), *COORDINATES, "msg_time")
        )

    def _write_batch(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            self._store(batch_df, load_id)

    def _store(self, validated_df: DataFrame, load_id: LoadId) -> None:
        self.points.append(accepted(validated_df), load_id)
        self.quarantine.append(
            self.quarantine.balanced(rejected(validated_df)), load_id
        )


class ResumedStoreStage(StoreStage):
    """Resumes a run whose checkpoint was lost, without storing any message twice.

    Each partition resumes after its highest offset in ``existing_points`` as of the first start.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        existing_points: DataFrame,
        topics: Sequence[str] = ENCODED_TOPICS,
    ):
        super().__init__(spark, work_dir, topics)
        self.start = StartPosition(
            spark, f"{self.progress_dir}/resume_after", existing_points
        )
        self.ledger = ProcessedOffsetTracker(spark, f"{self.progress_dir}/delivered")

    def job(self, encoded_source: Source) -> StreamJob:
        messages = self.start.after(
            encoded_source.subscribe(self.progress_dir, self.topics)
        )
        stream = messages.select(*COORDINATES, "msg_time", "msg_value")
        return StreamJob("store", stream, self.progress_dir, self._write_batch)

    def report(self, messages: DataFrame) -> DataFrame:
        """Return the resume offset, counts by outcome and next offset for each topic partition."""
        keys = list(TOPIC_PARTITION)
        flagged_messages = self.start.mark(
            messages.where(col("topic").isin(*self.topics))
        )
        offset_stats = flagged_messages.groupBy(
            *keys, col("last_offset").alias("resume_after")
        ).agg(
            count_distinct(when(col("skipped"), col("msg_offset"))).alias("skipped"),
            F.max("msg_offset").alias("newest"),
        )
        accepted_counts, rejected_counts = (
            self.start.after(table.read()).groupBy(*keys).agg(count("*").alias(name))
            for table, name in [
                (self.points, "accepted"),
                (self.quarantine, "rejected"),
            ]
        )
        return (
            offset_stats.join(accepted_counts, keys, "left")
            .join(rejected_counts, keys, "left")
            .selectExpr(
                *keys,
                "resume_after",
                "skipped",
                "zeroifnull(accepted) AS accepted",
                "zeroifnull(rejected) AS rejected",
                "greatest(newest, resume_after) + 1 AS next_offset",
            )
        )

    def _write_batch(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self.ledger.handle_once(batch_df, load_id, self._checked, self._store)


def store_points_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the encoded topics and return the point table."""
    stage = StoreStage(spark, work_dir or scratch_path(spark, "store"))
    run(stage.job(dataset_topics(spark, data_dir, "encoded_messages")))
    return stage.points.read().drop("point_date")
