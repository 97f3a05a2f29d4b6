"""Deduplicate broker redeliveries and producer retries so each record is stored once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from logweir.operators.dedupe import SEND_KEY_COLUMNS, with_value_digest
from logweir.operators.merging import cached
from logweir.operators.messages import accepted, validate_records
from logweir.schemas import (
    COORDINATE_COLUMNS,
    COORDINATES,
    POINT_FIELD_COLUMNS,
    POINT_FIELDS,
)
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import lookup_table, scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.hours import HOUR_COLUMNS, read_matching_hours, with_hour
from logweir.streaming.runtime import StreamJob, run

STORED_MESSAGE_SCHEMA = (
    f"{COORDINATE_COLUMNS}, msg_time TIMESTAMP, {POINT_FIELD_COLUMNS}, value_digest BINARY, "
    f"{HOUR_COLUMNS}"
)


class MessageDeduplicator:
    """Appends messages that are not yet in the output table, which is the only state."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.sends = Table(
            spark, f"{work_dir}/sends", STORED_MESSAGE_SCHEMA, partition_by="day"
        )
        self.progress_dir = f"{work_dir}/progress/unique-sends"

    def job(self, encoded_source: Source) -> StreamJob:
        messages = encoded_source.subscribe(self.progress_dir)
        records = with_value_digest(accepted(validate_records(messages)))
        stream = with_hour(records, "msg_time").select(*self.sends.columns)
        return StreamJob("unique-sends", stream, self.progress_dir, self._write_batch)

    def read(self) -> DataFrame:
        return self.sends.read().select(*COORDINATES, "msg_time", *POINT_FIELDS)

    def _write_batch(self, batch_df: DataFrame, load_id: LoadId) -> None:
        dedupe_columns = [
            column for column in batch_df.columns if column != "msg_offset"
        ]
        deduped_df = batch_df.groupBy(*dedupe_columns).agg(
            F.min("msg_offset").alias("msg_offset")
        )
        if self.sends.is_empty():
            self._append(deduped_df, load_id)
            return
        with cached(deduped_df):
            # Prefilter stored messages by key hash on read, so only matches reach the anti join.
            hash_lookup = lookup_table(
                deduped_df.select(xxhash64(*SEND_KEY_COLUMNS).alias("hash"))
            )
            is_hash_match = xxhash64(*SEND_KEY_COLUMNS) == col("hash")
            existing_keys = (
                read_matching_hours(self.sends, deduped_df)
                .join(hash_lookup, is_hash_match, "left_semi")
                .select(*SEND_KEY_COLUMNS)
            )
            self._append(
                deduped_df.join(
                    lookup_table(existing_keys), list(SEND_KEY_COLUMNS), "left_anti"
                ),
                load_id,
            )

    def _append(self, messages: DataFrame, load_id: LoadId) -> None:
        self.sends.append(
            self.sends.balanced(messages).sortWithinPartitions("day", "msg_time"),
            load_id,
        )


def drop_redeliveries_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each valid message from the encoded topics once, keeping one of its offsets."""
    view = MessageDeduplicator(spark, work_dir or scratch_path(spark, "unique-sends"))
    run(view.job(dataset_topics(spark, data_dir, "encoded_messages")))
    return view.read()
