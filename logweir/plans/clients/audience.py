"""Audience reports: top clients, retention cohorts and distinct client counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    trunc,
    when,
    xxhash64,
)

from logweir.functions.numbers import exact_sum
from logweir.operators.merging import cached, distinct_values
from logweir.operators.messages import with_point_date
from logweir.operators.ranking import top_n_per_group
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import scratch_path
from logweir.sources.table import Table

# 2 ** 15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
SKETCH_BITS = 15

DAILY_SKETCH_SCHEMA = (
    "topic STRING, point_date DATE, requests BIGINT, sketch BINARY, month DATE"
)


def top_clients_daily(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """List each day's top IPs by request count across all services, with their bandwidth."""
    points = with_point_date(read_dataset(spark, data_dir, "access_points"))
    client_stats = points.groupBy("point_date", "ip").agg(
        count("*").alias("requests"),
        count_distinct("topic").alias("topics"),
        exact_sum("byte_count").alias("total_bytes"),
    )
    top_clients = top_n_per_group(
        client_stats, ["point_date"], [desc("requests"), "ip"], top_n
    )
    running_total = F.sum("requests").over(
        Window.partitionBy("point_date").orderBy("place")
    )
    daily_totals = points.groupBy("point_date").agg(count("*").alias("day_requests"))
    return (
        top_clients.withColumn("so_far", running_total)
        .join(daily_totals, "point_date")
        .selectExpr(
            "point_date",
            "place",
            "ip",
            "requests",
            "topics",
            "total_bytes",
            "requests / day_requests AS request_share",
            "so_far / day_requests AS running_share",
        )
    )


def returning_client_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention per service, with IPs grouped into cohorts by first-seen date."""
    points = with_point_date(read_dataset(spark, data_dir, "access_points"))
    # Each set is bounded by the number of dates in the store, regardless of request volume.
    clients = points.groupBy("ip", "topic").agg(
        collect_set("point_date").alias("dates")
    )
    daily_activity = clients.select(
        "topic",
        array_min("dates").alias("cohort_date"),
        explode("dates").alias("point_date"),
    )
    days_later = datediff("point_date", "cohort_date").alias("days_later")
    cohort_window = Window.partitionBy("topic", "cohort_date")
    return (
        daily_activity.groupBy("topic", "cohort_date", days_later)
        .agg(count("*").alias("active_addresses"))
        .withColumn("cohort_size", F.max("active_addresses").over(cohort_window))
        .withColumn("return_share", col("active_addresses") / col("cohort_size"))
    )


class AudienceSketches:
    """HyperLogLog sketches of client IPs per topic and day, retained after the points expire."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, DAILY_SKETCH_SCHEMA, partition_by="month")

    def update(self, points: DataFrame) -> None:
        """Rebuild and upsert the sketch for each topic and day in ``points``, keeping the rest."""
        merge_keys = ["topic", "point_date"]
        # Hash the IP first, because the sketch ignores empty strings.
        updates = (
            with_point_date(points)
            .groupBy(*merge_keys)
            .agg(
                count("*").alias("requests"),
                hll_sketch_agg(xxhash64("ip"), SKETCH_BITS).alias("sketch"),
                trunc("point_date", "month").alias("month"),
            )
        )
        with cached(updates):
            self.table.rewrite(
                distinct_values(updates, "month"),
                lambda stored: stored.join(
                    updates, merge_keys, "left_anti"
                ).unionByName(updates),
            )
        self.table.sweep()

    def estimates(self) -> DataFrame:
        """Estimate distinct IPs for each day and for the seven-day window ending on that day."""
        is_window_end = col("age") == 0
        rolling_weeks = (
            self.table.read()
            .withColumn("age", explode(sequence(lit(0), lit(6))))
            .groupBy("topic", date_add("point_date", "age").alias("point_date"))
        )
        return rolling_weeks.agg(
            F.max(when(is_window_end, col("requests"))).alias("requests"),
            F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias(
                "day_addresses"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_addresses"),
        ).where("requests IS NOT NULL")


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily and weekly distinct IPs per service."""
    sketches = AudienceSketches(
        spark, f"{work_dir or scratch_path(spark, 'audience')}/sketches"
    )
    sketches.update(read_dataset(spark, data_dir, "access_points"))
    return sketches.estimates()
