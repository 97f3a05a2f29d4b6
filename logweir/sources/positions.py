"""Track a job's starting offsets for each topic partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from logweir.schemas import TOPIC_PARTITION
from logweir.sources.scratch import broadcast_if_small
from logweir.sources.table import LoadId, Table

LAST_OFFSET_SCHEMA = "topic STRING, msg_partition INT, last_offset BIGINT"


def get_last_offsets(df: DataFrame) -> DataFrame:
    """Return the highest offset of each topic partition as ``last_offset``."""
    return df.groupBy(*TOPIC_PARTITION).agg(F.max("msg_offset").alias("last_offset"))


class StartPosition:
    """A snapshot of the last offsets in ``earlier``, taken when a job first starts.

    The offsets are persisted at ``path``, so a restart reuses them without rescanning those rows.
    """

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None):
        self.table = Table(spark, path, LAST_OFFSET_SCHEMA)
        offsets = None if earlier is None else get_last_offsets(earlier)
        self.table.replace([], offsets, LoadId("first start"))

    def mark(self, messages: DataFrame) -> DataFrame:
        """Add the partition's ``last_offset`` (null if absent) and a ``skipped`` flag."""
        size_bytes = self.table.usage(self.table.folders()).bytes
        offsets = broadcast_if_small(self.table.read(), size_bytes)
        skipped = coalesce(col("msg_offset") <= col("last_offset"), lit(False))
        return messages.join(offsets, list(TOPIC_PARTITION), "left").withColumn(
            "skipped", skipped
        )

    def after(self, messages: DataFrame) -> DataFrame:
        """Filter out messages at or before their partition's saved offset."""
        if self.table.is_empty():
            return messages
        return self.mark(messages).where("NOT skipped").drop("last_offset", "skipped")
