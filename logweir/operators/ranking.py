"""Top-N rows and most frequent values per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, row_number, struct, when


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank as ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), Spark
    applies the limit in every task before the shuffle, so large groups are not shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).where(col("place") <= n)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = struct((-col(count_col)).alias("rank"), col(value_col).alias("value"))
    return F.min(when(isnotnull(value_col), sort_key))["value"]
