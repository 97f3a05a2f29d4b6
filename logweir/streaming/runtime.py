"""Start, monitor and stop streaming jobs."""

import zlib
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.sources.scratch import short_lived_steps
from logweir.sources.table import LoadId

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its checkpoint directory and micro-batch handler.

    Progress is committed only after ``write_batch`` returns, so a crash replays the batch. The
    replay has the same ``LoadId``, which tables use to keep writes idempotent.
    """

    name: str
    stream: DataFrame
    progress_dir: str
    write_batch: Callable[[DataFrame, LoadId], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, or process the available data and stop if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self._handle)
            .queryName(f"{self.name}-{zlib.crc32(self.progress_dir.encode()):08x}")
            .option("checkpointLocation", f"{self.progress_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch 0 after a reset is not mistaken for
        # a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_steps():
            self.write_batch(batch_df, LoadId(query_id, batch_id))


def run(
    *jobs: StreamJob, interval: str | None = None, stop: Event | None = None
) -> None:
    """Run jobs concurrently until all finish or ``stop`` is set.

    In-flight batches complete before shutdown. If a job fails, the others are stopped
    immediately and its error is raised.
    """
    with ExitStack() as cleanup:
        active_queries = []
        for job in jobs:
            active_queries.append(job.start(interval))
            cleanup.callback(active_queries[-1].stop)
        while active_queries and not (stop and stop.is_set()):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
        for query in active_queries:
            _await_current_batch(query)


def _await_current_batch(query: StreamingQuery) -> None:
    def get_last_progress_timestamp() -> str | None:
        return (query.lastProgress or {}).get("timestamp")

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
