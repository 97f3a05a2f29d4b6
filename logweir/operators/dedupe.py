"""Message deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, sha2, unhex

from logweir.schemas import COORDINATES, TOPIC_PARTITION

# Deduplication key for producer retries, which differ only by offset.
SEND_KEY_COLUMNS = ("msg_time", *TOPIC_PARTITION, "value_digest")


def with_value_digest(messages: DataFrame) -> DataFrame:
    """Add the SHA-256 digest used in place of the message value in shuffles and stored state."""
    return messages.withColumn("value_digest", unhex(sha2("msg_value", 256)))


def get_earliest_points(points: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the coordinates, ``point_time`` and given columns of each message's earliest point.

    Spark drops duplicates both before and after the shuffle, so a heavily duplicated message
    does not cause skew. The offset comes first in the key because it sorts fastest.
    """
    window = Window.partitionBy(*reversed(COORDINATES)).orderBy("point_time")
    selected = points.select(*COORDINATES, "point_time", *columns)
    return (
        selected.withColumn("write", row_number().over(window))
        .where("write = 1")
        .drop("write")
    )
