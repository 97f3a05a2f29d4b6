"""Deduplication of redelivered stream messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, shiftright

from logweir.functions.times import HOUR_US, time_bucket_index
from logweir.operators.merging import cached
from logweir.schemas import COORDINATES, TOPIC_PARTITION
from logweir.sources.table import LoadId, Table
from logweir.streaming.hours import HOUR_COLUMNS, read_matching_hours, with_hour

OFFSET_BITMAP_SCHEMA = (
    f"topic STRING, msg_partition INT, word BIGINT, bits BIGINT, {HOUR_COLUMNS}"
)


class ProcessedOffsetTracker:
    """Tracks a job's processed offsets in a bitmap of 64-bit words.

    Duplicates share the original message's timestamp, so a batch is checked only against offsets
    recorded for the hours its messages fall in, no matter how old they are.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, OFFSET_BITMAP_SCHEMA, partition_by="day")

    def handle_once(
        self,
        batch: DataFrame,
        load_id: LoadId,
        transform: Callable[[DataFrame], DataFrame],
        write: Callable[[DataFrame, LoadId], None],
    ) -> None:
        """Drop duplicate and already processed messages, then ``transform`` and ``write`` the rest.

        ``transform`` must preserve ``COORDINATES`` and ``msg_time``. Offsets are recorded last, so
        a batch retried after a crash treats the same messages as new.
        """
        if self.table.holds(load_id):
            return
        with cached(transform(self._unrecorded(batch).distinct())) as new_records:
            write(new_records, load_id)
            self._record(new_records, load_id)

    def _unrecorded(self, messages: DataFrame) -> DataFrame:
        is_processed = expr(
            """new.topic = seen.topic AND new.msg_partition = seen.msg_partition
            AND shiftright(new.msg_offset, 6) = seen.word
            AND getbit(seen.bits, int(new.msg_offset & 63)) = 1"""
        )
        seen = read_matching_hours(
            self.table, messages, time_bucket_index("msg_time", HOUR_US)
        ).alias("seen")
        return messages.alias("new").join(seen, is_processed, "left_anti")

    def _record(self, messages: DataFrame, load_id: LoadId) -> None:
        by_word = with_hour(
            messages.select(*COORDINATES, "msg_time"), "msg_time"
        ).groupBy(
            *TOPIC_PARTITION,
            "hour_number",
            "day",
            shiftright("msg_offset", 6).alias("word"),
        )
        bitmaps = by_word.agg(
            expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS bits")
        )
        self.table.append(self.table.balanced(bitmaps), load_id)
