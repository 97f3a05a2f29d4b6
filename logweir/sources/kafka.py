"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.table import LoadId
from logweir.sources.topics import StartingOffsets

# Process backlogs in bounded micro-batches and split high-volume partitions across tasks.
DEFAULT_READ_LIMITS = {
    "maxOffsetsPerTrigger": "1000000000",
    "maxRecordsPerPartition": "1000000",
}


def to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``."""
    return records.selectExpr(
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS msg_time",
        "timestampType AS msg_time_type",
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records with a topic and value but no key."""
    return messages.selectExpr("topic", "msg_value AS value")


class KafkaTopics:
    """A Kafka source and sink. ``topics`` is the default subscription.

    Kafka assigns partitions and offsets. Delivery is at-least-once: a batch retried after a crash
    may be published twice. ``options`` are passed through to the connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topics: Iterable[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.topics = tuple(topics)
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read_options(
        self, topics: Iterable[str] | None, start: StartingOffsets
    ) -> dict[str, str]:
        topic_names = ",".join(self.topics if topics is None else topics)
        subscription = {"subscribe": topic_names, "startingOffsets": start.value}
        return DEFAULT_READ_LIMITS | self.options | subscription

    def subscribe(
        self,
        progress_dir: str,
        topics: Iterable[str] | None = None,
        start: StartingOffsets = StartingOffsets.OLDEST,
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(topics, start)
        )
        return to_messages(reader.load())

    def publish(self, messages: DataFrame, load_id: LoadId | None = None) -> None:
        to_records(messages).write.format("kafka").options(**self.options).save()
