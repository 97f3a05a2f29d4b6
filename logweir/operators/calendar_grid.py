"""Gap filling for time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, sequence, zeroifnull

from logweir.functions.numbers import floor_div
from logweir.functions.times import DAY_US, time_bucket_index
from logweir.sources.scratch import materialize


def dense_series(points: DataFrame, width_us: int, **metrics: Column) -> DataFrame:
    """Aggregate points by topic and ingestion time bucket (``slot``), filling gaps with 0.

    Every topic gets every slot of every UTC date on which any topic has a point. The points are
    scanned once; the grid is built from their aggregate, which has only topics x slots rows.
    """
    slots_per_day = DAY_US // width_us
    by_slot = points.groupBy(
        "topic", time_bucket_index("point_time", width_us).alias("slot")
    )
    aggregated = materialize(
        by_slot.agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    dimensions = aggregated.agg(
        collect_set("topic").alias("topics"),
        collect_set(floor_div(col("slot"), slots_per_day) * slots_per_day).alias(
            "midnights"
        ),
    )
    day_start = col("midnight")
    grid = (
        dimensions.select("topics", explode("midnights").alias("midnight"))
        .repartition(day_start)
        .select(day_start, explode("topics").alias("topic"))
        .select(
            "topic",
            explode(sequence(day_start, day_start + (slots_per_day - 1))).alias("slot"),
        )
    )
    zero_filled = {name: zeroifnull(name) for name in metrics}
    return grid.join(aggregated, ["topic", "slot"], "left").withColumns(zero_filled)
