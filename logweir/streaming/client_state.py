"""Current state per client IP address: running totals and the latest request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from logweir.functions.http import is_server_error
from logweir.operators.messages import accepted, validate_records
from logweir.schemas import COORDINATE_COLUMNS, COORDINATES
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.changes import MergeOnReadTable
from logweir.streaming.deliveries import ProcessedOffsetTracker
from logweir.streaming.runtime import StreamJob, run

# Structs compare field by field, so the maximum of ``latest`` is the most recent request.
CLIENT_STATE_SCHEMA = (
    "ip STRING, requests BIGINT, server_errors BIGINT, first_ns BIGINT, "
    f"latest STRUCT<timestamp_ns BIGINT, {COORDINATE_COLUMNS}, url STRING, status STRING>"
)
_MEASURES = {
    "requests": F.sum,
    "server_errors": F.sum,
    "first_ns": F.min,
    "latest": F.max,
}


def _aggregate_by_ip(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _MEASURES.items())
    )


class ClientState:
    """Upserts per-IP state from each micro-batch, deduplicating redelivered messages.

    Each batch appends one row per IP address without reading the existing client state.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.clients = MergeOnReadTable(
            Table(spark, f"{work_dir}/clients", CLIENT_STATE_SCHEMA), _aggregate_by_ip
        )
        self.progress_dir = f"{work_dir}/progress/client-state"
        self.ledger = ProcessedOffsetTracker(spark, f"{self.progress_dir}/delivered")

    def job(self, source: Source) -> StreamJob:
        stream = source.subscribe(self.progress_dir).select(
            *COORDINATES, "msg_time", "msg_value"
        )
        return StreamJob("client-state", stream, self.progress_dir, self._write_batch)

    def read(self) -> DataFrame:
        return self.clients.read().selectExpr(
            "ip",
            "requests",
            "server_errors",
            "first_ns",
            "latest.timestamp_ns AS last_ns",
            "latest.topic AS last_topic",
            "latest.url AS last_url",
            "latest.status AS last_status",
        )

    def _write_batch(self, batch: DataFrame, load_id: LoadId) -> None:
        self.ledger.handle_once(batch, load_id, self._requests, self._upsert)

    @staticmethod
    def _requests(messages: DataFrame) -> DataFrame:
        records = accepted(validate_records(messages))
        return records.select(
            *COORDINATES, "msg_time", "ip", "timestamp_ns", "url", "status"
        )

    def _upsert(self, requests: DataFrame, load_id: LoadId) -> None:
        delta = requests.groupBy("ip").agg(
            count("*").alias("requests"),
            count_if(is_server_error()).alias("server_errors"),
            F.min("timestamp_ns").alias("first_ns"),
            F.max(struct("timestamp_ns", *COORDINATES, "url", "status")).alias(
                "latest"
            ),
        )
        self.clients.upsert(delta, load_id)


def client_state_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each IP address's totals and latest request from the encoded topics."""
    view = ClientState(spark, work_dir or scratch_path(spark, "client-state"))
    run(view.job(dataset_topics(spark, data_dir, "encoded_messages")))
    return view.read()
