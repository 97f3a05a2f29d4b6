"""Producer throughput per topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, struct, when

from logweir.functions.times import HOUR_US, MINUTE_US, floor_time, time_bucket_index
from logweir.operators.ordered import max_fold, with_preceding
from logweir.plans.lag.samples import get_end_offset_samples
from logweir.schemas import TOPIC_PARTITION
from logweir.sources.datasets import read_dataset


def topic_produce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's messages per minute and per second from its end offsets.

    An increase is attributed to the minute it is observed, even if scrapes were missed. A decrease
    is treated as an offset reset to 0.
    """
    end_offsets = get_end_offset_samples(
        read_dataset(spark, data_dir, "offset_scrapes")
    )
    with_previous = with_preceding(
        end_offsets,
        TOPIC_PARTITION,
        "scraped_at",
        piece=time_bucket_index("scraped_at", HOUR_US),
        previous=max_fold(struct("scraped_at", "end_offset")),
    )
    offset_delta = col("end_offset") - col("previous.end_offset")
    produced = F.sum(when(offset_delta < 0, col("end_offset")).otherwise(offset_delta))
    return (
        with_previous.where("previous IS NOT NULL")
        .groupBy("topic", floor_time("scraped_at", MINUTE_US).alias("minute_start"))
        .agg(
            produced.alias("produced"),
            (produced / 60).alias("per_second"),
            count_if(offset_delta < 0).alias("resets"),
            count_distinct("msg_partition").alias("partition_count"),
        )
    )
