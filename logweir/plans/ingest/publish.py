"""Publish requests as log lines to each service's raw topic."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, pmod, unix_micros, when

from logweir import schemas
from logweir.functions.envelope import wrap_line
from logweir.functions.lines import render_line
from logweir.functions.times import SECOND_US, format_micros_z, seoul_text
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import scratch_path
from logweir.sources.table import Table
from logweir.sources.topics import FolderTopics, Target

PARTITIONS_PER_TOPIC = 3

REJECTED_REQUEST_SCHEMA = f"{schemas.REQUEST_SCHEMA}, reason STRING"


class Publisher(NamedTuple):
    """Serializes a request as a message ``value``. ``number`` must be unique within a topic."""

    number: int
    value: Column


def plain_publisher() -> Publisher:
    """Return a publisher of plain log lines in Seoul time, with second precision."""
    time_text = seoul_text(unix_micros("requested_at"), SECOND_US)
    return Publisher(0, concat(render_line(time_text), lit("\n")))


def json_publisher(zone: str = "UTC") -> Publisher:
    """Return a JSON envelope publisher with microsecond timestamps in ``zone``, suffixed with Z."""
    time_text = format_micros_z(col("requested_at"), zone)
    return Publisher(1, wrap_line(concat(render_line(time_text), lit("\n"))))


def rejected_requests_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the table of requests rejected as ``incomplete`` or ``unknown_service``."""
    return Table(spark, f"{work_dir}/unpublished_requests", REJECTED_REQUEST_SCHEMA)


def publish_requests(
    requests: DataFrame, publisher: Publisher, target: Target, work_dir: str
) -> None:
    """Publish complete requests for known services and write the rest to the rejects table.

    If the target does not assign offsets, the request id is used as the offset. Each publisher
    then writes to its own partitions to avoid offset collisions with other publishers.
    """
    is_incomplete = expr(
        " OR ".join(f"{column} IS NULL" for column in requests.columns)
    )
    reason = when(is_incomplete, "incomplete").when(
        ~col("service").isin(*schemas.SERVICES), "unknown_service"
    )
    validated = requests.withColumn("reason", reason)
    partition_index = pmod(F.hash("request_id"), lit(PARTITIONS_PER_TOPIC))
    target.publish(
        validated.where("reason IS NULL").select(
            col("service").alias("topic"),
            (partition_index + publisher.number * PARTITIONS_PER_TOPIC).alias(
                "msg_partition"
            ),
            col("request_id").alias("msg_offset"),
            publisher.value.cast("binary").alias("msg_value"),
            col("requested_at").alias("msg_time"),
        )
    )
    rejects_table = rejected_requests_table(requests.sparkSession, work_dir)
    rejects_table.append_missing(validated.where("reason IS NOT NULL"), ["request_id"])


def _publish_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    publisher: Publisher,
    value_alias: str,
) -> DataFrame:
    work_dir = work_dir or scratch_path(spark, "publish")
    raw_topics = FolderTopics(spark, f"{work_dir}/raw_messages")
    publish_requests(
        read_dataset(spark, data_dir, "request_records"),
        publisher,
        raw_topics,
        work_dir,
    )
    published = raw_topics.read().where(
        f"msg_partition div {PARTITIONS_PER_TOPIC} = {publisher.number}"
    )
    return published.selectExpr(
        "msg_offset AS request_id", "topic", f"string(msg_value) AS {value_alias}"
    )


def publish_plain_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the requests as plain log lines and return all plain lines in the topics."""
    return _publish_dataset(spark, data_dir, work_dir, plain_publisher(), "line")


def publish_json_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Publish the requests as JSON envelopes and return all envelopes in the topics."""
    return _publish_dataset(spark, data_dir, work_dir, json_publisher(zone), "envelope")
