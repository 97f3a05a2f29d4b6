"""Enforce retention on a deployment's file-backed topics."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from logweir.functions.numbers import exact_sum
from logweir.plans.upkeep.retention import MESSAGE_RETENTION, trim_live_topics
from logweir.schemas import TOPIC_PARTITION
from logweir.sources.scratch import materialize
from logweir.streaming.deployment import Deployment


def ingest_and_trim(
    deployment: Deployment, now: datetime, retention: timedelta = MESSAGE_RETENTION
) -> None:
    """Process both stages' backlogs before applying retention, so no message expires unread."""
    deployment.ingest()
    for topics in (deployment.raw, deployment.encoded):
        trim_live_topics(topics, now, retention)


def summarize_partitions(deployment: Deployment) -> DataFrame:
    """Summarize the raw and encoded topic files, store and quarantine per raw topic partition."""
    datasets = {
        "raw_kept": deployment.raw.table.read_disk(),
        "encoded_kept": deployment.encoded.table.read_disk(),
        "points": deployment.store.points.read(),
        "quarantined": deployment.store.quarantine.read(),
    }
    tagged_dfs = (
        df.selectExpr(
            *TOPIC_PARTITION, f"'{name}'", "byte_count" if name == "points" else "0L"
        )
        for name, df in datasets.items()
    )
    combined = reduce(DataFrame.union, tagged_dfs).toDF(
        *TOPIC_PARTITION, "place", "byte_count"
    )
    encoded_to_raw = {encoded: raw for raw, encoded in deployment.encode.routes.items()}
    counts = (count_if(col("place") == name).alias(name) for name in datasets)
    by_partition = combined.replace(encoded_to_raw, subset="topic").groupBy(
        *TOPIC_PARTITION
    )
    return materialize(
        by_partition.agg(*counts, exact_sum("byte_count").alias("total_bytes"))
    )
