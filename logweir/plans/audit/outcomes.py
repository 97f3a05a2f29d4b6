"""Reports on message validation outcomes and the causes of parse failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from logweir.functions.envelope import unwrap_line
from logweir.functions.lines import first_invalid_part, is_access_line, utf8_text
from logweir.functions.times import HOUR_US, floor_time
from logweir.operators.messages import (
    ACCEPTED,
    BAD_BYTE,
    BAD_RECORD,
    BAD_TIMESTAMP,
    UNPARSED,
    validate_lines,
    validate_records,
)
from logweir.schemas import COORDINATES
from logweir.sources.datasets import read_dataset


def ingest_outcome_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted messages and rejections by reason for each stage, topic and hour."""
    message_cols = [*COORDINATES, "msg_time", "outcome"]
    # Only encoded topics have redeliveries, so raw messages skip the deduplication shuffle.
    raw = validate_lines(read_dataset(spark, data_dir, "raw_messages")).selectExpr(
        *message_cols, "1L AS deliveries", "'raw' AS stage"
    )
    encoded = (
        validate_records(read_dataset(spark, data_dir, "encoded_messages"))
        .groupBy(*message_cols)
        .agg(count("*").alias("deliveries"), lit("encoded").alias("stage"))
    )
    outcome = col("outcome")
    return (
        raw.unionByName(encoded)
        .groupBy("stage", "topic", floor_time("msg_time", HOUR_US).alias("hour_start"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("messages"),
            count_if(outcome.isin(UNPARSED, BAD_RECORD)).alias("unreadable"),
            count_if(outcome == BAD_TIMESTAMP).alias("bad_timestamp"),
            count_if(outcome == BAD_BYTE).alias("bad_byte"),
            count_if(outcome == ACCEPTED).alias("accepted"),
        )
        .withColumn("reject_share", expr("(messages - accepted) / messages"))
    )


def unparsed_line_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparsed lines by topic and first parse error, with an example of each."""
    text = utf8_text(col("msg_value"))
    cause = (
        when(isnull("msg_value"), "null_value")
        .when(isnull(text), "bad_utf8")
        .when(isnotnull(unwrap_line(text)), "envelope")
        .otherwise(first_invalid_part(text))
    )
    example = F.min(struct("msg_partition", "msg_offset"))
    return (
        read_dataset(spark, data_dir, "raw_messages")
        .where(~is_access_line(text))
        .groupBy("topic", cause.alias("cause"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
            example["msg_partition"].alias("example_partition"),
            example["msg_offset"].alias("example_offset"),
        )
    )
