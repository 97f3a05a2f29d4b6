"""Report the encoded messages rejected by the store stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from logweir import schemas
from logweir.operators.messages import (
    BAD_BYTE,
    BAD_TIMESTAMP,
    validate_records,
    rejected,
)
from logweir.schemas import COORDINATES
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import scratch_path
from logweir.sources.table import Table

REJECT_DETAIL_SCHEMA = (
    f"{schemas.QUARANTINE_SCHEMA}, bad_text STRING, deliveries BIGINT"
)


def explain_rejects(messages: DataFrame) -> DataFrame:
    """Return one row per rejected message with its reason, invalid value and delivery count."""
    reason = col("reason")
    invalid_value = when(reason == BAD_TIMESTAMP, col("timestamp")).when(
        reason == BAD_BYTE, col("byte")
    )
    return (
        rejected(validate_records(messages))
        .groupBy(
            *COORDINATES,
            "msg_time",
            "msg_value",
            reason,
            invalid_value.alias("bad_text"),
        )
        .agg(count("*").alias("deliveries"))
    )


def quarantine_encoded_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the encoded topics' rejects with their original bytes and return the table."""
    work_dir = work_dir or scratch_path(spark, "rejects")
    quarantine = Table(spark, f"{work_dir}/rejects", REJECT_DETAIL_SCHEMA)
    rejects = explain_rejects(read_dataset(spark, data_dir, "encoded_messages"))
    quarantine.append_missing(rejects, COORDINATES)
    return quarantine.read().selectExpr(
        *COORDINATES,
        "msg_time",
        "reason",
        "bad_text",
        "hex(msg_value) AS value_hex",
        "deliveries",
    )
