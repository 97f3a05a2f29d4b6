"""Strict encoding for consumers that cannot skip lines: stop a partition at its first bad line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnull, length, lit, when

from logweir.functions.lines import is_access_line, utf8_text
from logweir.operators.messages import encode_lines, with_raw_topic
from logweir.schemas import COORDINATES, ENCODED_SUFFIX, TOPIC_PARTITION
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import lookup_table, scratch_path
from logweir.sources.topics import FolderTopics, Target


def publish_until_unparsed(messages: DataFrame, target: Target) -> DataFrame:
    """Publish each partition up to its first unparsed message.

    Returns the ``messages`` count, ``unparsed`` count and ``blocking_offset`` for each partition.
    """
    offset = col("msg_offset")
    is_unparsed = ~is_access_line(utf8_text(col("msg_value")))
    flagged = messages.withColumn("bad_offset", when(is_unparsed, offset))
    partition_stats = lookup_table(
        flagged.groupBy(*TOPIC_PARTITION).agg(
            count("*").alias("messages"),
            count("bad_offset").alias("unparsed"),
            F.min("bad_offset").alias("blocking_offset"),
        )
    )
    is_publishable = isnull("blocking_offset") | (offset < col("blocking_offset"))
    records = encode_lines(
        messages.join(partition_stats, list(TOPIC_PARTITION)).where(is_publishable)
    )
    target.publish(records.withColumn("topic", concat("topic", lit(ENCODED_SUFFIX))))
    return partition_stats


def encode_until_unparsed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Strictly encode the raw topics and report each partition's counts and blocking message."""
    work_dir = work_dir or scratch_path(spark, "strict-encode")
    encoded_topics = FolderTopics(spark, f"{work_dir}/encoded_messages")
    messages = read_dataset(spark, data_dir, "raw_messages")
    partition_stats = publish_until_unparsed(messages, encoded_topics)

    blocking_offsets = partition_stats.select(
        *TOPIC_PARTITION, col("blocking_offset").alias("msg_offset")
    )
    blocking_messages = messages.join(
        blocking_offsets, list(COORDINATES), "left_semi"
    ).select(*TOPIC_PARTITION, F.hex("msg_value").alias("blocking_hex"))
    by_partition = with_raw_topic(encoded_topics.read()).groupBy(*TOPIC_PARTITION)
    publish_stats = by_partition.agg(
        count("*").alias("sent"), F.sum(length("msg_value")).alias("bytes")
    )
    return (
        partition_stats.join(blocking_messages, list(TOPIC_PARTITION), "left")
        .join(publish_stats, list(TOPIC_PARTITION), "left")
        .selectExpr(
            *TOPIC_PARTITION,
            "blocking_offset",
            "blocking_hex",
            "zeroifnull(sent) AS published",
            "zeroifnull(bytes) AS published_bytes",
            "messages - zeroifnull(sent) AS held",
            "unparsed",
        )
    )
