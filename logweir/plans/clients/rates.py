"""Request rates per IP, for choosing and validating a rate limit."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from logweir.functions.numbers import floor_div, sum_if
from logweir.functions.times import nanos
from logweir.operators.dedupe import get_earliest_points
from logweir.sources.datasets import read_dataset

WINDOWS_PER_SLOT = 4


def count_sliding_window_requests(requests: DataFrame, window_ns: int) -> DataFrame:
    """Count requests per IP at each timestamp (``arrivals``) and in its trailing window (``load``).

    To avoid sending all of an IP's rows to one task, time is bucketed into short slots, each of
    which also includes the last window of the previous slot. The load is the difference of two
    running sums, because a sliding frame would be recomputed for every row.
    """
    slot_ns = WINDOWS_PER_SLOT * window_ns
    timestamp_ns = col("timestamp_ns")
    slots_ahead = col("ahead")
    offset_ns = pmod(timestamp_ns, lit(slot_ns))
    overlaps_next_slot = (offset_ns >= slot_ns - window_ns).cast("int")
    request_counts = (
        requests.groupBy("ip", timestamp_ns)
        .agg(count("*").alias("arrivals"))
        .withColumn("ahead", explode(sequence(lit(0), overlaps_next_slot)))
    )
    slot = floor_div(timestamp_ns, slot_ns) + slots_ahead
    slot_window = Window.partitionBy("ip", slot).orderBy(
        offset_ns - slots_ahead * slot_ns
    )
    running_total, expired_total = (
        F.sum("arrivals").over(
            slot_window.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, -window_ns)
    )
    load = (running_total - zeroifnull(expired_total)).alias("load")
    return (
        request_counts.select("ip", timestamp_ns, "arrivals", slots_ahead, load)
        .where(slots_ahead == 0)
        .drop(slots_ahead)
    )


def peak_request_rates(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = timedelta(seconds=60),
    limit: int = 20,
) -> DataFrame:
    """Find each IP's peak sliding-window load and count its requests over the rate limit."""
    requests = get_earliest_points(
        read_dataset(spark, data_dir, "access_points"), "ip", "timestamp_ns"
    )
    load = col("load")
    return (
        count_sliding_window_requests(requests, nanos(window))
        .groupBy("ip")
        .agg(
            F.sum("arrivals").alias("requests"),
            F.max(load).alias("peak_load"),
            min_by("timestamp_ns", struct(-load, "timestamp_ns")).alias("peak_ns"),
            sum_if(load > limit, "arrivals").alias("over_limit"),
        )
    )
