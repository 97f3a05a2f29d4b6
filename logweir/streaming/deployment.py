"""The end-to-end ingest pipeline: raw topics -> encoded topics -> point table."""

from collections.abc import Collection, Mapping
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from logweir.schemas import POINT_FIELDS, TOPIC_ROUTES
from logweir.sources.datasets import dataset_topics
from logweir.sources.kafka import KafkaTopics
from logweir.sources.scratch import scratch_path
from logweir.sources.topics import FolderTopics, Source, StartingOffsets
from logweir.streaming.encode import EncodeStage
from logweir.streaming.runtime import run
from logweir.streaming.store import StoreStage

STAGES = ("encode", "store")


class Deployment:
    """An ingest pipeline instance, with its tables and checkpoints under ``work_dir``.

    The stages share only the encoded topics and quarantine table, so they restart independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        raw: Source,
        encoded: FolderTopics | KafkaTopics | None = None,
        routes: Mapping[str, str] = TOPIC_ROUTES,
        unwrap: bool = False,
    ):
        self.raw = raw
        self.encoded = encoded or FolderTopics(spark, f"{work_dir}/encoded_messages")
        self.encode = EncodeStage(spark, work_dir, self.encoded, routes, unwrap)
        self.store = StoreStage(spark, work_dir, list(routes.values()))

    def ingest(
        self,
        stages: Collection[str] = STAGES,
        start: StartingOffsets = StartingOffsets.OLDEST,
        interval: str | None = None,
        stop: Event | None = None,
    ) -> None:
        """Trigger the stages every ``interval``; if unset, run each in turn on the available data."""
        encode_jobs = self.encode.jobs(self.raw, start) if "encode" in stages else []
        store_jobs = [self.store.job(self.encoded)] if "store" in stages else []
        if interval:
            run(*encode_jobs, *store_jobs, interval=interval, stop=stop)
        else:
            run(*encode_jobs, stop=stop)
            run(*store_jobs, stop=stop)


def ingest_end_to_end_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run both ingest stages on the raw topics and return the point table."""
    raw = dataset_topics(spark, data_dir, "raw_messages")
    deployment = Deployment(spark, work_dir or scratch_path(spark, "ingest"), raw)
    deployment.ingest()
    points = deployment.store.points.read()
    return points.select("topic", "measurement", "point_time", *POINT_FIELDS)
