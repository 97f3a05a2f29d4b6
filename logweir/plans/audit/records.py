"""Data quality audits of the encoded topics, beyond the store stage's validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    octet_length,
    when,
    zeroifnull,
)

from logweir.functions.avro import decode_avro_record, encode_avro_record
from logweir.functions.numbers import sum_if
from logweir.operators.messages import decode_records
from logweir.operators.ranking import most_frequent
from logweir.schemas import COORDINATES, TEXT_FIELDS
from logweir.sources.datasets import read_dataset


def encoded_framing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit Avro framing per topic, including decodable records with padding or trailing bytes."""
    messages = read_dataset(spark, data_dir, "encoded_messages")
    reencoded = encode_avro_record(
        decode_avro_record(messages, "msg_value"), "rewritten"
    )
    framing = coalesce(
        "fault",
        when(col("trailing_bytes") > 0, "trailing")
        .when(col("rewritten") != col("msg_value"), "padded")
        .otherwise("clean"),
    )
    classified = reencoded.select(
        *COORDINATES,
        "msg_time",
        framing.alias("framing"),
        zeroifnull(F.length("msg_value")).alias("size"),
        when(isnull("fault"), col("trailing_bytes")).otherwise(0).alias("ignored"),
    )
    return (
        classified.distinct()
        .groupBy("topic", "framing")
        .agg(
            count("*").alias("messages"),
            F.sum("size").alias("value_bytes"),
            F.sum("ignored").alias("ignored_bytes"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seven text fields per topic; five of them are stored without validation."""
    records = decode_records(read_dataset(spark, data_dir, "encoded_messages")).where(
        "decoded"
    )
    value_counts = (
        records.select(*COORDINATES, *TEXT_FIELDS)
        .distinct()
        .unpivot("topic", list(TEXT_FIELDS), "field_name", "value")
        .groupBy("topic", "field_name", "value")
        .count()
    )
    length = F.length("value")
    return value_counts.groupBy("topic", "field_name").agg(
        F.sum("count").alias("records"),
        sum_if(length == 0, "count").alias("empty_values"),
        sum_if(length < octet_length("value"), "count").alias("non_ascii_values"),
        count("*").alias("distinct_values"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        most_frequent("value", "count").alias("top_value"),
        F.max("count").alias("top_count"),
    )
