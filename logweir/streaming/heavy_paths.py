"""Each service's most requested paths (heavy hitters), tracked in a fixed-size sketch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, when

from logweir.functions.http import url_path
from logweir.operators.messages import parse_lines
from logweir.operators.ranking import top_n_per_group
from logweir.sources.datasets import dataset_topics
from logweir.sources.scratch import scratch_path
from logweir.sources.table import LoadId, Table
from logweir.sources.topics import Source
from logweir.streaming.runtime import StreamJob, run

# The row with a null path holds the topic's exact request count.
COUNTER_SCHEMA = "topic STRING, path STRING, requests BIGINT"


class HeavyHitterPaths:
    """Finds every path that receives at least ``1 / one_in`` of a topic's N requests.

    Maintains a mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012) of
    ``4 * one_in`` counters per topic. Counters never overestimate, and underestimate by less than
    N / (4 * one_in). Paths below half the frequency threshold are never reported.
    """

    def __init__(self, spark: SparkSession, work_dir: str, one_in: int = 100):
        self.counters = Table(spark, f"{work_dir}/counters", COUNTER_SCHEMA)
        self.progress_dir = f"{work_dir}/progress/heavy-paths"
        self.one_in = one_in

    def job(self, source: Source) -> StreamJob:
        lines = parse_lines(source.subscribe(self.progress_dir)).where(isnotnull("url"))
        stream = lines.select("topic", url_path().alias("path"))
        return StreamJob("heavy-paths", stream, self.progress_dir, self._write_batch)

    def read(self) -> DataFrame:
        estimates = self.counters.read().select(
            "topic",
            "path",
            F.max("requests").over(Window.partitionBy("topic")).alias("topic_requests"),
            col("requests").alias("estimated_requests"),
        )
        is_heavy_hitter = col("estimated_requests") * 2 * self.one_in >= col(
            "topic_requests"
        )
        return estimates.where(isnotnull("path") & is_heavy_hitter)

    def _write_batch(self, batch: DataFrame, load_id: LoadId) -> None:
        hits = batch.withColumn("requests", lit(1))
        hits = hits.withColumn("path", explode(array("path", lit(None))))
        self.counters.rewrite(
            None, lambda existing: self._trimmed(existing.unionByName(hits)), load_id
        )

    def _trimmed(self, counts: DataFrame) -> DataFrame:
        """Sum the counts, then subtract the largest evicted count from each path's counter."""
        is_total = isnull("path")
        requests = col("requests")
        cutoff_rank = 1 + 4 * self.one_in + 1
        sums = counts.groupBy("topic", "path").agg(F.sum(requests).alias("requests"))
        top_counters = top_n_per_group(
            sums, ["topic"], [requests.desc(), "path"], cutoff_rank
        )
        cutoff_count = F.max(when(col("place") == cutoff_rank, requests).otherwise(0))
        decremented = when(is_total, requests).otherwise(
            requests - cutoff_count.over(Window.partitionBy("topic"))
        )
        return top_counters.withColumn("requests", decremented).where(requests > 0)


def approx_heavy_paths_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate which paths receive at least 1% of a service's requests."""
    view = HeavyHitterPaths(spark, work_dir or scratch_path(spark, "heavy-paths"))
    run(view.job(dataset_topics(spark, data_dir, "raw_messages")))
    return view.read()
