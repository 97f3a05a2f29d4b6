"""Filtering rows by per-partition offset bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logweir.schemas import TOPIC_PARTITION
from logweir.sources.scratch import lookup_table


def get_overlapping_offsets(messages: DataFrame, last_offsets: DataFrame) -> DataFrame:
    """Return the first message offset and stored ``last_offset`` for partitions in both inputs."""
    first_offsets = messages.groupBy(*TOPIC_PARTITION).agg(
        F.min("msg_offset").alias("first_offset")
    )
    return lookup_table(first_offsets.join(last_offsets, list(TOPIC_PARTITION)))


def filter_by_offset_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep rows between their partition's ``first_offset`` and ``last_offset``, inclusive."""
    in_range = col("msg_offset").between(col("first_offset"), col("last_offset"))
    return (
        rows.join(ranges, list(TOPIC_PARTITION)).where(in_range).select(*rows.columns)
    )
