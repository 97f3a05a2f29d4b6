"""Exact percentiles of large groups without a full sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, shiftright, when

from logweir.functions.numbers import floor_div
from logweir.sources.scratch import lookup_table

# A bucket holds at most 2 ** BUCKET_BITS distinct values.
BUCKET_BITS = 20


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the named nearest-rank percentiles of an integer column for each group.

    Percentile p of n rows is the value at rank ceil(p * n / 100). The input is scanned twice: a
    histogram finds the buckets containing those ranks, then only their distinct values are sorted.
    """
    count = col("count")
    count_below = col("below")
    bucketed = rows.withColumn("bucket", shiftright(value, BUCKET_BITS))
    group_window = Window.partitionBy(*keys)
    ranks = [
        floor_div(F.sum(count).over(group_window) * p + 99, 100)
        for p in percentiles.values()
    ]
    histogram = bucketed.groupBy(*keys, "bucket").count()
    cumulative = histogram.withColumns(
        {
            "below": F.sum(count).over(group_window.orderBy("bucket")) - count,
            "wanted": array(*ranks),
        }
    )
    target_buckets = cumulative.where(
        exists(
            "wanted", lambda rank: rank.between(count_below + 1, count_below + count)
        )
    )

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value)
    ranked = (
        bucketed.join(lookup_table(target_buckets.drop("count")), [*keys, "bucket"])
        .groupBy(*keys, "bucket", "below", "wanted", value)
        .count()
        .withColumn("reached", count_below + F.sum(count).over(bucket_window))
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(col("reached") >= col("wanted")[i], col(value))).alias(name)
            for i, name in enumerate(percentiles)
        )
    )
