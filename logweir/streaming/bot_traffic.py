"""Live traffic split into bots, people and unreviewed clients."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from logweir.functions.numbers import exact_sum
from logweir.functions.times import HOUR_US, floor_time, utc_date
from logweir.operators.merging import cached
from logweir.operators.messages import accepted, validate_lines
from logweir.operators.skew import salted_join
from logweir.sources.datasets import dataset_topics, read_dataset
from logweir.sources.scratch import lookup_table, scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.changes import MergeOnReadTable
from logweir.streaming.runtime import StreamJob, run

TRAFFIC_SCHEMA = (
    "topic STRING, hour_start TIMESTAMP, client_kind STRING, requests BIGINT, "
    "total_bytes DECIMAL(38,0), day DATE"
)


def build_label_history(reviews: DataFrame) -> DataFrame:
    """Return the label ``changes`` per ``ip`` in time order, ignoring null ``is_bot`` reviews."""
    grouped_reviews = reviews.where("is_bot IS NOT NULL").groupBy("ip", "reviewed_at")
    prev_label = lag("is_bot").over(Window.partitionBy("ip").orderBy("reviewed_at"))
    labels = grouped_reviews.agg(F.max("is_bot").alias("is_bot")).withColumn(
        "before", prev_label
    )
    changes = sort_array(collect_list(struct("reviewed_at", "is_bot"))).alias("changes")
    return labels.where("NOT is_bot <=> before").groupBy("ip").agg(changes)


def _aggregate_traffic(rows: DataFrame) -> DataFrame:
    sums = F.sum("requests").alias("requests"), exact_sum("total_bytes").alias(
        "total_bytes"
    )
    return rows.groupBy("topic", "hour_start", "client_kind", "day").agg(*sums)


class BotTraffic:
    """Aggregates requests by the label of their IP address as of the message timestamp.

    The reviews are read once, at startup.
    """

    def __init__(self, spark: SparkSession, work_dir: str, reviews: DataFrame):
        table = Table(
            spark, f"{work_dir}/bot_traffic", TRAFFIC_SCHEMA, partition_by="day"
        )
        self.traffic = MergeOnReadTable(table, _aggregate_traffic)
        self.progress_dir = f"{work_dir}/progress/bot-traffic"
        self.verdicts = lookup_table(build_label_history(reviews))

    def job(self, source: Source) -> StreamJob:
        lines = accepted(validate_lines(source.subscribe(self.progress_dir)))
        stream = lines.select("topic", "msg_offset", "msg_time", "ip", "byte_count")
        return StreamJob("bot-traffic", stream, self.progress_dir, self._write_batch)

    def read(self) -> DataFrame:
        hourly_requests = F.sum("requests").over(
            Window.partitionBy("topic", "hour_start")
        )
        totals = self.traffic.read().drop("day")
        return totals.withColumn("request_share", col("requests") / hourly_requests)

    def _write_batch(self, batch: DataFrame, load_id: LoadId) -> None:
        prior_changes = F.filter(
            "changes", lambda change: change["reviewed_at"] <= col("msg_time")
        )
        is_bot = try_element_at(prior_changes, lit(-1))["is_bot"]
        client_kind = (
            when(is_bot, "bot").when(~is_bot, "person").otherwise("unreviewed")
        )
        with cached(batch):
            lines = salted_join(
                batch, self.verdicts, ["ip"], ["msg_offset"], "left"
            ).select(
                "topic",
                floor_time("msg_time", HOUR_US).alias("hour_start"),
                client_kind.alias("client_kind"),
                utc_date("msg_time").alias("day"),
                lit(1).alias("requests"),
                col("byte_count").alias("total_bytes"),
            )
            self.traffic.upsert(_aggregate_traffic(lines), load_id)


def bot_traffic_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split each service's hourly traffic on the raw topics by operator-assigned IP label."""
    reviews = read_dataset(spark, data_dir, "address_labels")
    view = BotTraffic(spark, work_dir or scratch_path(spark, "bot-traffic"), reviews)
    run(view.job(dataset_topics(spark, data_dir, "raw_messages")))
    return view.read()
