"""Gaps-and-islands grouping of time spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from logweir.functions.numbers import is_within_distance


def with_island(
    spans: DataFrame, keys: Sequence[str], start: Column, end: Column, gap: int
) -> DataFrame:
    """Add ``island``, a 1-based id in time order that increments after gaps longer than ``gap``.

    Spans may overlap. Callers pre-aggregate events into time buckets no wider than ``gap``, so the
    row count per key is bounded by the number of buckets, regardless of event volume.
    """
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_prior_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumns({"span_start": start, "span_end": end})
        .withColumn("opens", ~is_within_distance(max_prior_end, col("span_start"), gap))
        .withColumn("island", count_if("opens").over(window))
        .drop("span_start", "span_end", "opens")
    )
