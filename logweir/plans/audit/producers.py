"""Producer audits: retry duplicates, clock offsets and partition balance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    length,
    lit,
    regexp_extract,
    size,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from logweir.functions.numbers import floor_div
from logweir.functions.times import MINUTE_US, parse_epoch_ns, utc_date
from logweir.operators.dedupe import SEND_KEY_COLUMNS, with_value_digest
from logweir.operators.messages import compute_once, unwrap_envelopes
from logweir.operators.ordered import max_fold, lowest, total, with_preceding
from logweir.schemas import COORDINATES, TOPIC_PARTITION
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import lookup_table, materialize


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw messages with the same partition, send time and payload as an earlier message.

    Prefilters on repeated 64-bit hashes so that only the few candidate duplicates are compared.
    """
    messages = read_dataset(spark, data_dir, "raw_messages").where(
        "msg_value IS NOT NULL"
    )
    hashed = messages.withColumn(
        "hash", xxhash64(*TOPIC_PARTITION, "msg_time", "msg_value")
    )
    duplicate_hashes = lookup_table(
        hashed.groupBy("hash").count().where("count > 1").select("hash")
    )
    candidates = with_value_digest(hashed.join(duplicate_hashes, "hash", "left_semi"))
    send_offsets = materialize(candidates.select(*SEND_KEY_COLUMNS, "msg_offset"))
    running_aggs = {
        "original_offset": lowest(col("msg_offset")),
        "earlier": total(lit(1)),
    }
    return (
        with_preceding(send_offsets, SEND_KEY_COLUMNS, "msg_offset", **running_aggs)
        .where("earlier > 0")
        .selectExpr(
            *COORDINATES, "msg_time", "original_offset", "earlier + 1 AS copy_number"
        )
    )


def clock_offset_audit(
    spark: SparkSession, data_dir: str, step_minutes: int = 15
) -> DataFrame:
    """Compare each line's timestamp with its send time to detect clock skew and time zone errors.

    Differences are rounded half up to a multiple of ``step_minutes``. For example, Seoul time
    mislabeled as UTC (``Z``) appears as a 540-minute shift.
    """
    timestamp_text = regexp_extract("line", r"\A[^\[]*+\[([^\]]*+)\]", 1)
    lines = unwrap_envelopes(read_dataset(spark, data_dir, "raw_messages")).withColumn(
        "stamp", timestamp_text
    )
    timestamped_lines = compute_once(lines, stamp_ns=parse_epoch_ns(col("stamp")))

    step_us = step_minutes * MINUTE_US
    clock_offset_us = floor_div(col("stamp_ns"), 1000) - unix_micros("msg_time")
    shift_minutes = floor_div(clock_offset_us + step_us // 2, step_us) * step_minutes
    producer = when(col("was_wrapped"), "envelope").otherwise("plain")
    shift_stats = (
        timestamped_lines.where("stamp_ns IS NOT NULL")
        .groupBy(
            "topic", producer.alias("producer"), shift_minutes.alias("shift_minutes")
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    share = col("messages") / F.sum("messages").over(
        Window.partitionBy("topic", "producer")
    )
    return shift_stats.withColumn("message_share", share).select(
        "topic",
        "producer",
        "shift_minutes",
        "messages",
        "message_share",
        "first_seen",
        "last_seen",
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily partition skew and how far send times deviate from offset order."""
    messages = read_dataset(spark, data_dir, "raw_messages").select(
        *COORDINATES, "msg_time", zeroifnull(length("msg_value")).alias("size")
    )
    send_time_us = unix_micros("msg_time")
    lateness_us = greatest(col("latest_before") - send_time_us, lit(0))
    daily_stats = (
        with_preceding(
            messages,
            TOPIC_PARTITION,
            "msg_offset",
            latest_before=max_fold(send_time_us),
        )
        .groupBy(*TOPIC_PARTITION, utc_date("msg_time").alias("msg_date"))
        .agg(
            count("*").alias("messages"),
            F.sum("size").alias("value_bytes"),
            count_if(lateness_us > 0).alias("out_of_order"),
            F.max(lateness_us).alias("max_behind_us"),
        )
    )
    partition_count = size(
        collect_set("msg_partition").over(Window.partitionBy("topic"))
    )
    daily_total = F.sum("messages").over(Window.partitionBy("topic", "msg_date"))
    return daily_stats.select(
        *TOPIC_PARTITION,
        "msg_date",
        "messages",
        "value_bytes",
        (col("messages") * partition_count / daily_total).alias("load_ratio"),
        "out_of_order",
        "max_behind_us",
    )
