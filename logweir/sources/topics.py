"""Topic source and sink interfaces, with Parquet-backed implementations that need no broker.

All sources return rows in ``MESSAGE_SCHEMA``, so jobs are independent of the implementation.
"""

import re
from collections.abc import Iterable, Mapping
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from logweir import schemas
from logweir.schemas import COORDINATES
from logweir.sources.positions import StartPosition
from logweir.sources.table import LoadId, Table

DEFAULT_STREAM_OPTIONS = {
    # Cap the micro-batch size so that progress is checkpointed while processing a backlog.
    "maxBytesPerTrigger": str(64 * 1024**3),
    # By default Spark silently skips files more than a week older than the newest it has seen.
    "maxFileAge": "36500d",
}


class StartingOffsets(Enum):
    """Where a new subscription starts. A restarted one resumes from its checkpoint."""

    OLDEST = "earliest"
    LATEST = "latest"


class Source(Protocol):
    def subscribe(
        self,
        progress_dir: str,
        topics: Iterable[str] | None = None,
        start: StartingOffsets = StartingOffsets.OLDEST,
    ) -> DataFrame:
        """Stream the given topics (all if ``None``) for the job that owns ``progress_dir``."""


class Target(Protocol):
    def publish(self, messages: DataFrame, load_id: LoadId | None = None) -> None:
        """Send each row's ``msg_value``, without a key, to the row's ``topic``."""


def _filter_topics(messages: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    return messages if topics is None else messages.where(col("topic").isin(*topics))


class ArchivedTopics:
    """Read-only topics backed by a Parquet file or a landing folder of Parquet files."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.options = {**DEFAULT_STREAM_OPTIONS, **(options or {})}

    def read(self) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return self.spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(
        self,
        progress_dir: str,
        topics: Iterable[str] | None = None,
        start: StartingOffsets = StartingOffsets.OLDEST,
    ) -> DataFrame:
        backlog = (
            _filter_topics(self.read(), topics)
            if start is StartingOffsets.LATEST
            else None
        )
        position = StartPosition(self.spark, f"{progress_dir}/backlog", backlog)
        return position.after(_filter_topics(self._stream(), topics))

    def _stream(self) -> DataFrame:
        # The file source treats a plain path as a directory. A glob can also match a single file.
        glob_path = re.sub(r"([^/])\Z", r"[\1]", self.path)
        reader = self.spark.readStream.schema(schemas.MESSAGE_SCHEMA).options(
            **self.options
        )
        return reader.parquet(glob_path, recursiveFileLookup=True)


class FolderTopics(ArchivedTopics):
    """Readable and writable topics, stored in a table partitioned by topic.

    Messages keep the partition and offset assigned by the publisher, and publishing is
    idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark, path, options)
        self.table = Table(spark, path, schemas.MESSAGE_SCHEMA, partition_by="topic")

    def read(self) -> DataFrame:
        return self.table.read()

    def publish(self, messages: DataFrame, load_id: LoadId | None = None) -> None:
        keyless_messages = messages.withColumns(
            {"msg_key": lit(None).cast("binary"), "msg_time_type": lit(0)}
        )
        if load_id is None:
            self.table.append_missing(keyless_messages, COORDINATES)
        else:
            self.table.append(keyless_messages, load_id)

    def _stream(self) -> DataFrame:
        data_fields = [field for field in self.table.schema if field.name != "topic"]
        schema = StructType(data_fields).add("version", "long").add("topic", "string")
        self.table.root.create()
        reader = self.spark.readStream.schema(schema).options(**self.options)
        return reader.parquet(self.path).selectExpr(*self.table.columns)
