"""The encode stage: converts log lines from the raw topics to Avro records on the encoded topics."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from logweir.operators.merging import cached
from logweir.operators.messages import UNPARSED, encode_lines, with_raw_topic
from logweir.schemas import COORDINATES, TOPIC_PARTITION, TOPIC_ROUTES
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import scratch_path
from logweir.sources.store import quarantine_table
from logweir.sources.table import LoadId
from logweir.sources.topics import FolderTopics, Source, StartingOffsets, Target
from logweir.streaming.runtime import StreamJob, run


class EncodeStage:
    """Encodes each raw topic's lines and publishes them to the topic mapped in ``routes``.

    Unparseable lines are quarantined without blocking the rest. JSON envelopes are also
    quarantined, unless ``unwrap`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        encoded: Target,
        routes: Mapping[str, str] = TOPIC_ROUTES,
        unwrap: bool = False,
    ):
        self.encoded = encoded
        self.quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
        self.progress_dir = f"{work_dir}/progress/encode"
        self.routes = routes
        self.unwrap = unwrap

    def jobs(
        self, source: Source, start: StartingOffsets = StartingOffsets.OLDEST
    ) -> list[StreamJob]:
        """Build one job per raw topic, each with its own checkpoint."""
        jobs = []
        for raw_topic, encoded_topic in self.routes.items():
            progress_dir = f"{self.progress_dir}/{raw_topic}"
            stream = encode_lines(
                source.subscribe(progress_dir, [raw_topic], start), self.unwrap
            )
            write_batch = partial(self._write_batch, encoded_topic)
            jobs.append(
                StreamJob(f"encode-{raw_topic}", stream, progress_dir, write_batch)
            )
        return jobs

    def _write_batch(
        self, encoded_topic: str, batch: DataFrame, load_id: LoadId
    ) -> None:
        records = batch.where("parsed").withColumn("topic", lit(encoded_topic))
        unparsed = batch.where("NOT parsed").withColumn("reason", lit(UNPARSED))
        with cached(batch):
            self.encoded.publish(records, load_id)
            self.quarantine.append(self.quarantine.balanced(unparsed), load_id)


def build_encode_report(
    skipped: DataFrame, published: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Report outcome counts, published bytes and the processed offset range per raw partition."""
    outcomes = {
        "skipped": skipped,
        "published": with_raw_topic(published),
        "quarantined": quarantined,
    }
    tagged_dfs = (
        df.select(*COORDINATES, "msg_value", lit(outcome).alias("fate"))
        for outcome, df in outcomes.items()
    )
    messages = reduce(DataFrame.union, tagged_dfs).selectExpr(
        *TOPIC_PARTITION,
        "fate",
        "if(fate = 'published', length(msg_value), 0) AS size",
        "if(fate = 'skipped', NULL, msg_offset) AS processed_offset",
    )
    return messages.groupBy(*TOPIC_PARTITION).agg(
        *(count_if(col("fate") == outcome).alias(outcome) for outcome in outcomes),
        F.sum("size").alias("published_bytes"),
        F.min("processed_offset").alias("first_offset"),
        F.max("processed_offset").alias("last_offset"),
    )


def encode_topics_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Encode the available raw messages and return the published records in hex."""
    work_dir = work_dir or scratch_path(spark, "encode")
    encoded = FolderTopics(spark, f"{work_dir}/encoded_messages")
    stage = EncodeStage(spark, work_dir, encoded)
    run(*stage.jobs(dataset_topics(spark, data_dir, "raw_messages")))
    return with_raw_topic(encoded.read()).select(
        *COORDINATES, "out_topic", F.hex("msg_value").alias("value_hex")
    )
