"""Attack detection: path scanning, password brute-forcing and coordinated scans."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bitwise_not,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from logweir.functions.http import (
    DENIED_STATUSES,
    REFUSED_STATUSES,
    has_status_class,
    url_path,
)
from logweir.functions.numbers import is_within_distance, sum_if
from logweir.functions.times import DAY_NS, epoch_date, nanos
from logweir.operators.dedupe import get_earliest_points
from logweir.operators.graphs import connected_components
from logweir.operators.ordered import lowest, with_preceding_by
from logweir.operators.ranking import most_frequent, top_n_per_group
from logweir.operators.totals import with_group_totals
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import lookup_table, materialize


def path_scanners(spark: SparkSession, data_dir: str, min_paths: int = 8) -> DataFrame:
    """Find IPs refused on many distinct paths and on at least half of their requests in a day.

    Each refused request expands to two rows, one keyed by path and one by topic. Other requests
    keep one row with both keys null. A single aggregation then yields both distinct counts.
    """
    refused_path = when(col("status").isin(*REFUSED_STATUSES), url_path()).alias("path")
    points = read_dataset(spark, data_dir, "access_points")
    stacked = get_earliest_points(points, "ip", "timestamp_ns", refused_path).select(
        "ip",
        epoch_date(col("timestamp_ns"), DAY_NS).alias("event_date"),
        when(isnotnull("path"), col("timestamp_ns")).alias("refused_ns"),
        expr("stack(2, path, NULL, NULL, topic) AS (by_path, by_topic)"),
    )
    hit_counts = (
        stacked.where("refused_ns IS NOT NULL OR by_topic IS NULL")
        .groupBy("ip", "event_date", "by_path", "by_topic")
        .agg(
            count("*").alias("hits"),
            F.min("refused_ns").alias("first_ns"),
            F.max("refused_ns").alias("last_ns"),
        )
    )
    daily_stats = hit_counts.groupBy("ip", "event_date").agg(
        sum_if(isnull("by_topic"), "hits").alias("requests"),
        sum_if(isnotnull("by_path"), "hits").alias("refused"),
        count("by_path").alias("refused_paths"),
        count("by_topic").alias("topics"),
        F.min("first_ns").alias("first_ns"),
        F.max("last_ns").alias("last_ns"),
        most_frequent("by_path", "hits").alias("top_path"),
    )
    return daily_stats.where(
        (col("refused_paths") >= min_paths) & expr("2 * refused >= requests")
    )


def denied_then_granted(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(minutes=10),
    min_denials: int = 5,
) -> DataFrame:
    """Detect likely brute-force logins: a success soon after repeated denials on the same path.

    Requests are scanned newest first to attribute each denial to the next success. Only
    (ip, topic, path) groups with at least ``min_denials`` denials overall are sorted.
    """
    keys = ["ip", "topic", "path"]
    order_cols = ["timestamp_ns", "msg_partition", "msg_offset"]
    is_denial = col("status").isin(*DENIED_STATUSES)
    points = read_dataset(spark, data_dir, "access_points").withColumn(
        "path", url_path()
    )
    denial_counts = points.where(is_denial).groupBy(*keys).count()
    candidate_keys = lookup_table(
        denial_counts.where(col("count") >= min_denials).select(*keys)
    )
    attempts = materialize(
        get_earliest_points(points, "ip", "path", "timestamp_ns", "status")
        .where(is_denial | has_status_class(2))
        .join(candidate_keys, keys, "left_semi")
        .select(*keys, *order_cols, is_denial.alias("denied"))
    )
    descending_order = [bitwise_not(column) for column in order_cols]
    next_success = lowest(when(~col("denied"), struct(*order_cols)))
    is_recent = is_within_distance(
        col("timestamp_ns"), col("success.timestamp_ns"), nanos(lookback)
    )
    return (
        with_preceding_by(attempts, keys, descending_order, success=next_success)
        .where(col("denied") & is_recent)
        .groupBy(
            "topic",
            "success.msg_partition",
            "success.msg_offset",
            "ip",
            "path",
            col("success.timestamp_ns").alias("granted_ns"),
        )
        .agg(
            count("*").alias("denials"), F.min("timestamp_ns").alias("first_denied_ns")
        )
        .where(col("denials") >= min_denials)
    )


def telltale_paths(points: DataFrame, max_addresses: int) -> DataFrame:
    """Return the ``addresses`` of each always-refused path requested by 2 to ``max_addresses`` IPs.

    Keeping ``max_addresses + 1`` IPs per path, non-refused ones first, is enough to exclude a
    path. This avoids collecting every client of a popular path.
    """
    always_refused = every(col("status").isin(*REFUSED_STATUSES)).alias("refused")
    path_clients = points.groupBy(url_path().alias("path"), "ip").agg(always_refused)
    capped_clients = top_n_per_group(
        path_clients, ["path"], ["refused"], max_addresses + 1
    )
    paths = capped_clients.groupBy("path").agg(
        every("refused").alias("refused"), collect_list("ip").alias("addresses")
    )
    is_rare = size("addresses").between(2, max_addresses)
    return paths.where(col("refused") & is_rare).select("addresses")


def scanner_campaigns(
    spark: SparkSession, data_dir: str, max_addresses: int = 5
) -> DataFrame:
    """Find campaigns as connected components of IPs that share rare, always-refused paths."""
    points = read_dataset(spark, data_dir, "access_points")
    paths = materialize(telltale_paths(points, max_addresses))
    edges = paths.select(
        array_min("addresses").alias("src"), explode("addresses").alias("dst")
    )
    path_counts = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("telltale_paths")
    )
    members = materialize(connected_components(edges).join(path_counts, "node"))
    campaigns = with_group_totals(
        members,
        ["component"],
        ["node"],
        campaign=(F.min, "node"),
        campaign_size=(F.sum, lit(1)),
    )
    return campaigns.selectExpr(
        "node AS ip", "campaign", "campaign_size", "telltale_paths"
    )
