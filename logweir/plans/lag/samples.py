"""Extract deduplicated offset samples from scrapes, dropping null and negative values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from logweir.schemas import TOPIC_PARTITION

CONSUMER_KEY = ("consumer_group", *TOPIC_PARTITION)


def get_end_offset_samples(scrapes: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset`` per scrape."""
    valid_scrapes = scrapes.where(
        "metric = 'end_offset' AND consumer_group = '' AND metric_value >= 0"
    )
    offset = col("metric_value").alias("end_offset")
    return valid_scrapes.select(*TOPIC_PARTITION, "scraped_at", offset).distinct()


def get_committed_offset_samples(scrapes: DataFrame) -> DataFrame:
    """Return each consumer group's ``committed_offset`` per partition and scrape."""
    valid_scrapes = scrapes.where("metric = 'committed_offset' AND metric_value >= 0")
    offset = col("metric_value").alias("committed_offset")
    return valid_scrapes.select(*CONSUMER_KEY, "scraped_at", offset).distinct()


def compute_lag_samples(scrapes: DataFrame) -> DataFrame:
    """Inner join committed and end offsets from the same scrape and add ``lag``, floored at 0."""
    joined = get_committed_offset_samples(scrapes).join(
        get_end_offset_samples(scrapes), ["scraped_at", *TOPIC_PARTITION]
    )
    return joined.withColumn("lag", expr("greatest(end_offset - committed_offset, 0)"))
