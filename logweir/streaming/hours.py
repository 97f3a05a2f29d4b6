"""Helpers for state tables that are partitioned by day and queried by hour."""

from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from logweir.functions.times import HOUR_US, date_text, time_bucket_index, utc_date
from logweir.sources.scratch import lookup_table
from logweir.sources.table import Table

HOUR_COLUMNS = "hour_number BIGINT, day DATE"

_BUSIEST_DAYS = 8


def with_hour(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the ``HOUR_COLUMNS`` for a timestamp: hours since the Unix epoch and the UTC date."""
    hour = time_bucket_index(timestamp_col, HOUR_US)
    return df.withColumns({"hour_number": hour, "day": utc_date(timestamp_col)})


def read_matching_hours(
    table: Table, df: DataFrame, hour_col: Column | str = "hour_number"
) -> DataFrame:
    """Read the rows of ``table`` whose hour appears in ``df``.

    Other day partitions are pruned before file listing. For the busiest days, predicate pushdown
    uses Parquet statistics to skip earlier hours.
    """
    if table.is_empty():
        return table.read()
    hours = lookup_table(
        df.select(hour_col).toDF("hour_number").groupBy("hour_number").count()
    )
    by_day = hours.dropna().groupBy(floor(col("hour_number") / 24))
    day_stats = sorted(
        by_day.agg(F.min("hour_number"), F.sum("count")).collect(), key=itemgetter(2)
    )
    state = table.read(date_text(day) for day, *_ in day_stats)
    for day, first_hour, _ in day_stats[-_BUSIEST_DAYS:]:
        state = state.where(
            f"hour_number < {24 * day}L OR hour_number >= {first_hour}L"
        )
    return state.join(hours, "hour_number", "left_semi")
