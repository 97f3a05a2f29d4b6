"""Error budgets and burn rates for an availability SLO."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date

from logweir.functions.http import is_server_error
from logweir.functions.times import HOUR_US, epoch_date, time_bucket_index
from logweir.sources.datasets import read_dataset


def error_budget_burn(
    spark: SparkSession,
    data_dir: str,
    allowed_error_rate: float = 0.01,
    period_days: int = 7,
) -> DataFrame:
    """Compute the burn rate and remaining error budget per service and day.

    The budget is ``allowed_error_rate`` times the requests in the rolling period ending that day.
    A burn rate of 1 consumes it exactly; ``budget_left`` is negative once it is exceeded.
    """
    points = read_dataset(spark, data_dir, "access_points")
    hourly = points.groupBy(
        "topic", time_bucket_index("point_time", HOUR_US).alias("hour")
    ).agg(
        count("*").alias("requests"), count_if(is_server_error()).alias("server_errors")
    )
    requests = col("requests")
    errors = col("server_errors")
    burn_rate = errors / requests / allowed_error_rate
    daily = hourly.groupBy(
        "topic", epoch_date(col("hour"), 24).alias("point_date")
    ).agg(
        F.sum(requests).alias("requests"),
        F.sum(errors).alias("server_errors"),
        F.max(burn_rate).alias("worst_hour_burn_rate"),
    )
    date_window = Window.partitionBy("topic").orderBy(unix_date("point_date"))
    period = date_window.rangeBetween(1 - period_days, 0)
    budget_used = (
        F.sum(errors).over(period) / F.sum(requests).over(period) / allowed_error_rate
    )
    return daily.select(
        "topic",
        "point_date",
        requests,
        errors,
        burn_rate.alias("burn_rate"),
        "worst_hour_burn_rate",
        (1 - budget_used).alias("budget_left"),
    )
