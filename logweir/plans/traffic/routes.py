"""Endpoint and query parameter usage. Numeric ids in paths are normalized to a placeholder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    size,
    substr,
    substring_index,
    try_divide,
    when,
)

from logweir.functions.http import (
    is_server_error,
    query_param_names,
    query_params,
    url_query,
    url_route,
)
from logweir.functions.numbers import sum_if
from logweir.operators.messages import with_point_date
from logweir.operators.ranking import most_frequent, top_n_per_group
from logweir.sources.datasets import read_dataset


def top_routes_daily(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """List each service's busiest endpoints per day, with clients, errors and request share."""
    points = with_point_date(read_dataset(spark, data_dir, "access_points"))
    day_keys = ["topic", "point_date"]
    endpoints = points.groupBy(*day_keys, "method", url_route().alias("route")).agg(
        count("*").alias("requests"),
        count_distinct("ip").alias("addresses"),
        count_if(is_server_error()).alias("server_errors"),
    )
    top_endpoints = top_n_per_group(
        endpoints, day_keys, [desc("requests"), "route", "method"], top_n
    )
    totals = points.groupBy(*day_keys).agg(count("*").alias("day_requests"))
    return top_endpoints.join(totals, day_keys).selectExpr(
        *day_keys,
        "place",
        "method",
        "route",
        "requests",
        "addresses",
        "server_errors",
        "requests / day_requests AS request_share",
    )


def route_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's traffic with the previous day, where the store has data for both."""
    points = with_point_date(read_dataset(spark, data_dir, "access_points"))
    daily = points.groupBy("point_date", "topic", url_route().alias("route")).agg(
        count("*").alias("hits"), count_if(is_server_error()).alias("errors")
    )
    # Emit each day's metrics twice: for that day, and as the baseline for the next day.
    day = col("point_date")
    is_previous = col("shift") == 1
    shifted = daily.withColumn("shift", explode(lit([0, 1]))).withColumn(
        "point_date", date_add(day, "shift")
    )
    dates = points.select(day).distinct().agg(collect_list(day)).scalar()
    comparison = (
        shifted.where(array_contains(dates, day) & array_contains(dates, day - 1))
        .groupBy(day, "topic", "route")
        .agg(
            sum_if(~is_previous, "hits").alias("requests"),
            sum_if(is_previous, "hits").alias("previous_requests"),
            sum_if(~is_previous, "errors").alias("server_errors"),
            sum_if(is_previous, "errors").alias("previous_errors"),
        )
    )
    current = col("requests")
    previous = col("previous_requests")
    presence = when(previous == 0, "new").when(current == 0, "gone").otherwise("both")
    growth = try_divide(current - previous, previous)
    return comparison.withColumns({"growth": growth, "presence": presence})


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report query parameter usage and value cardinality per service.

    Each URL is exploded into one row per parameter occurrence, plus one null-valued row per
    distinct name. The latter count requests, so a single aggregation yields both metrics.
    """
    points = read_dataset(spark, data_dir, "access_points").where(
        col("url").contains("?")
    )
    queries = points.select("topic", url_query().alias("query"))
    parsed = queries.withColumn("pieces", query_params(col("query")))
    exploded = parsed.withColumn("piece_count", size("pieces")).select(
        "topic",
        "piece_count",
        posexplode(concat("pieces", query_param_names(col("query")))).alias(
            "index", "item"
        ),
    )
    name = substring_index("item", "=", 1)
    value = when(col("index") < col("piece_count"), substr("item", length(name) + 2))
    frequencies = exploded.groupBy(
        "topic", name.alias("param_name"), value.alias("value")
    ).count()
    occurrences = when(isnotnull("value"), col("count"))
    return frequencies.groupBy("topic", "param_name").agg(
        F.sum(occurrences).alias("occurrences"),
        sum_if(isnull("value"), "count").alias("requests"),
        count("value").alias("distinct_values"),
        most_frequent("value", "count").alias("top_value"),
        F.max(occurrences).alias("top_count"),
    )
