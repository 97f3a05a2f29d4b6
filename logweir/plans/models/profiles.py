"""Aggregate each IP address's requests into numeric model features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, log10, log1p

from logweir.functions.http import DENIED_STATUSES, has_status_class, url_path
from logweir.functions.times import SECOND_NS

_ASSET_PATTERN = r"\.(?:css|js|png|jpe?g|gif|webp|svg|ico|woff2?)\z"


def build_address_profiles(points: DataFrame) -> DataFrame:
    """Return one row per ``ip`` with its ``requests`` count and features.

    No feature is derived from the IP string. Select only the features you need so that Spark can
    prune the unused aggregations.
    """
    share_conditions = {
        "refused_share": has_status_class(4),
        "denied_share": col("status").isin(*DENIED_STATUSES),
        "redirect_share": has_status_class(3),
        "non_get_share": col("method") != "GET",
        "head_share": col("method") == "HEAD",
        "query_share": col("url").contains("?"),
        "asset_share": col("path").rlike(_ASSET_PATTERN),
        "front_page_share": col("path") == "/",
    }
    request_count = count("*")
    epoch_seconds = col("timestamp_ns") / SECOND_NS
    return (
        points.withColumn("path", url_path())
        .groupBy("ip")
        .agg(
            request_count.alias("requests"),
            log10(request_count).alias("log_requests"),
            (count_distinct("path") / request_count).alias("path_variety"),
            log1p((F.max(epoch_seconds) - F.min(epoch_seconds)) / request_count).alias(
                "log_pause"
            ),
            *(
                (count_if(condition) / request_count).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
    )
