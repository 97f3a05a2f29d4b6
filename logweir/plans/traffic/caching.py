"""Estimate the savings from a cache in front of the services."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from logweir.functions.http import url_route
from logweir.functions.numbers import exact_sum, floor_div
from logweir.functions.times import SECOND_NS
from logweir.operators.dedupe import get_earliest_points
from logweir.schemas import COORDINATES
from logweir.sources.datasets import read_dataset


def cache_hit_potential(
    spark: SparkSession, data_dir: str, ttls_seconds: Sequence[int] = (60, 3600)
) -> DataFrame:
    """Simulate cache hits and bytes saved for successful GETs, per route and TTL.

    The cache key is the full URL. The TTL starts at the second of the miss, and hits do not
    refresh it. Requests are pre-aggregated to one row per URL and second, so the rows to replay per
    URL are bounded by the store's time span in seconds. Negative sizes count as 0.
    """
    is_cacheable = (col("method") == "GET") & (col("status") == "200")
    requests = get_earliest_points(
        read_dataset(spark, data_dir, "access_points"),
        when(is_cacheable, col("url")).alias("url"),
        "timestamp_ns",
        greatest("byte_count", lit(0)).alias("size"),
    )
    second = floor_div(col("timestamp_ns"), SECOND_NS).alias("second")
    by_second = (
        requests.where("url IS NOT NULL")
        .groupBy("topic", "url", second)
        .agg(
            count("*").alias("requests"),
            exact_sum("size").alias("bytes"),
            F.min(struct("timestamp_ns", *COORDINATES, "size"))["size"].alias(
                "first_size"
            ),
        )
    )
    by_url = by_second.groupBy("topic", "url").agg(
        F.sum("requests").alias("requests"),
        exact_sum("bytes").alias("bytes"),
        sort_array(collect_list(struct("second", "first_size"))).alias("timeline"),
    )
    with_ttl = by_url.withColumn("lifetime_seconds", explode(lit(list(ttls_seconds))))
    simulated = with_ttl.withColumn(
        "missed", _compute_cache_misses("timeline", col("lifetime_seconds"))
    )
    hits = F.sum("requests") - F.sum("missed.requests")
    return simulated.groupBy(
        "topic", url_route().alias("route"), "lifetime_seconds"
    ).agg(
        F.sum("requests").alias("requests"),
        hits.alias("hits"),
        (hits / F.sum("requests")).alias("hit_share"),
        (exact_sum("bytes") - exact_sum("missed.bytes")).alias("bytes_saved"),
    )


def _compute_cache_misses(timeline: str, ttl: Column) -> Column:
    """Return the cache misses for one URL as a struct with ``requests`` and ``bytes`` totals."""

    def update_state(state: Column, bucket: Column) -> Column:
        state_after_miss = struct(
            (bucket["second"] + ttl).alias("expires"),
            (state["requests"] + 1).alias("requests"),
            (state["bytes"] + bucket["first_size"]).alias("bytes"),
        )
        return when(bucket["second"] < state["expires"], state).otherwise(
            state_after_miss
        )

    initial_state = "CAST((NULL, 0, 0) AS STRUCT<expires BIGINT, requests BIGINT, bytes DECIMAL(38, 0)>)"
    return aggregate(timeline, expr(initial_state), update_state)
