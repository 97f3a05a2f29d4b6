"""Match server errors to client retries and record the status of each retry."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    sha2,
    struct,
    substring,
    try_add,
    unhex,
    xxhash64,
)

from logweir.functions.http import is_server_error
from logweir.functions.numbers import is_within_distance, floor_div
from logweir.functions.times import nanos, ns_to_timestamp
from logweir.operators.merging import cached
from logweir.operators.messages import accepted, validate_lines
from logweir.schemas import COORDINATE_COLUMNS, COORDINATES
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import lookup_table, scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.changes import MergeOnReadTable
from logweir.streaming.hours import HOUR_COLUMNS, read_matching_hours, with_hour
from logweir.streaming.runtime import StreamJob, run

RETRY_MATCH_KEY = ("topic", "ip", "method", "url")

# The digest is a hash of RETRY_MATCH_KEY. The retry struct's field order defines its sort order.
REQUEST_DIGEST_SCHEMA = (
    "digest BINARY, timestamp_ns BIGINT, msg_partition INT, msg_offset BIGINT, status STRING, "
    f"{HOUR_COLUMNS}"
)
FAILURE_SCHEMA = (
    f"{COORDINATE_COLUMNS}, ip STRING, digest BINARY, timestamp_ns BIGINT, "
    "retry STRUCT<timestamp_ns BIGINT, msg_partition INT, msg_offset BIGINT, status STRING>, "
    f"{HOUR_COLUMNS}"
)


def match_retries(
    failures: DataFrame, requests: DataFrame, retry_window_ns: int
) -> DataFrame:
    """Add ``retry`` to each failure: the next identical request within the retry window.

    To avoid joining failures to all their candidates, requests are deduplicated per digest and
    timestamp, then split into time buckets as wide as the retry window. Each bucket also includes
    the next bucket's requests, so the retry is the minimum over the later rows in the bucket.
    """
    timestamp_ns = col("timestamp_ns")
    bucket = floor_div(timestamp_ns, retry_window_ns)
    join_keys = ["digest", "slot", "timestamp_ns"]
    failures = failures.drop("retry").withColumn("slot", bucket)
    # Most requests are not near a failure, so prefilter by hash. Collisions only add a little work.
    bucket_hashes = array(xxhash64("digest", bucket), xxhash64("digest", bucket + 1))
    hash_lookup = lookup_table(
        failures.select(explode(bucket_hashes).alias("hash")).distinct()
    )
    candidates = requests.join(
        hash_lookup, xxhash64("digest", bucket) == col("hash"), "left_semi"
    )
    request = struct(timestamp_ns, "msg_partition", "msg_offset", "status").alias(
        "request"
    )
    timeline = (
        candidates.withColumn("slot", explode(array(bucket, bucket - 1)))
        .select(*join_keys, request)
        .unionByName(failures.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.min("request").alias("request"))
    )
    desc_window = Window.partitionBy("digest", "slot").orderBy(timestamp_ns.desc())
    next_request = F.min("request").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    retries = timeline.select(*join_keys, next_request.alias("retry")).where(
        is_within_distance(timestamp_ns, col("retry.timestamp_ns"), retry_window_ns)
    )
    return failures.join(retries, join_keys, "left")


def _get_earliest_retries(failures: DataFrame) -> DataFrame:
    return failures.groupBy(failures.drop("retry").columns).agg(
        F.min("retry").alias("retry")
    )


class FailureRetries:
    """Matches failures with retries across batches, regardless of arrival order.

    Requests are stored by event-time hour. Each batch upserts its own failures, plus any
    previously stored failures for which it contains a retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        retry_window: timedelta = timedelta(seconds=60),
    ):
        if retry_window > timedelta(hours=1):
            raise ValueError(
                "retries are looked for in the failure's hour and the next only"
            )
        self.requests = Table(
            spark, f"{work_dir}/requests", REQUEST_DIGEST_SCHEMA, partition_by="day"
        )
        failures = Table(
            spark, f"{work_dir}/failures", FAILURE_SCHEMA, partition_by="day"
        )
        self.failures = MergeOnReadTable(failures, _get_earliest_retries)
        self.progress_dir = f"{work_dir}/progress/failure-retries"
        self.patience_ns = nanos(retry_window)

    def job(self, raw_source: Source) -> StreamJob:
        lines = accepted(validate_lines(raw_source.subscribe(self.progress_dir)))
        digest = substring(unhex(sha2(concat_ws(" ", *RETRY_MATCH_KEY), 256)), 1, 16)
        event_time = ns_to_timestamp(col("timestamp_ns"))
        events = lines.withColumns({"event_time": event_time, "digest": digest})
        stream = with_hour(events, "event_time").select(
            "topic", "ip", *self.requests.columns
        )
        return StreamJob(
            "failure-retries", stream, self.progress_dir, self._write_batch
        )

    def read(self) -> DataFrame:
        return self.failures.read().selectExpr(
            *COORDINATES,
            "ip",
            "timestamp_ns AS failed_ns",
            "retry.timestamp_ns AS retry_ns",
            "retry.status AS retry_status",
        )

    def _write_batch(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            self.requests.append(batch_df, load_id)
            new_failures = batch_df.where(is_server_error())
            requests = read_matching_hours(
                self.requests, new_failures, _explode_candidate_hours(self.patience_ns)
            )
            changes = match_retries(new_failures, requests, self.patience_ns).drop(
                "status"
            )
            if not self.failures.table.is_empty():
                changes = changes.unionByName(self._retried_by(batch_df))
            self.failures.upsert(changes, load_id)

    def _retried_by(self, batch_df: DataFrame) -> DataFrame:
        stored_failures = read_matching_hours(
            self.failures.table, batch_df, _explode_candidate_hours(-self.patience_ns)
        )
        matching_failures = stored_failures.join(
            lookup_table(batch_df.select("digest").distinct()), "digest", "left_semi"
        )
        current_failures = _get_earliest_retries(matching_failures).withColumnRenamed(
            "retry", "so_far"
        )
        is_earlier = "retry IS NOT NULL AND (so_far IS NULL OR retry < so_far)"
        return (
            match_retries(current_failures, batch_df, self.patience_ns)
            .where(is_earlier)
            .drop("so_far")
        )


def _explode_candidate_hours(offset_ns: int) -> Column:
    """Explode into two rows: the event's hour and the hour of ``timestamp_ns + offset_ns``."""
    shifted_hour = floor_div(
        try_add("timestamp_ns", lit(offset_ns)), nanos(timedelta(hours=1))
    )
    return explode(array("hour_number", shifted_hour))


def failed_request_retries_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each server error on the raw topics to the next identical request within a minute."""
    view = FailureRetries(spark, work_dir or scratch_path(spark, "failure-retries"))
    run(view.job(dataset_topics(spark, data_dir, "raw_messages")))
    return view.read()
