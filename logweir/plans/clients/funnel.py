"""Funnel analysis: client drop-off across a sequence of endpoints."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    getbit,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
)

from logweir.functions.http import has_status_class, url_route
from logweir.functions.numbers import floor_div
from logweir.functions.times import DAY_NS, epoch_date, nanos
from logweir.operators.dedupe import get_earliest_points
from logweir.sources.datasets import read_dataset


class FunnelStep(NamedTuple):
    topic: str
    method: str
    route: str


SIGN_IN_TO_SENT_MAIL = (
    FunnelStep("user_avro", "POST", "/session/open"),
    FunnelStep("mail_avro", "GET", "/folder/:id"),
    FunnelStep("mail_avro", "GET", "/compose"),
    FunnelStep("mail_avro", "POST", "/dispatch"),
)


def route_funnel(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[FunnelStep] = SIGN_IN_TO_SENT_MAIL,
    conversion_window: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count IPs per day that reach each step in order, within ``conversion_window`` of the first.

    Only successful requests count, and each step must be strictly later than the previous one.
    Funnel starts are bucketed into slots of length ``conversion_window``, and each slot also
    includes the next slot's requests. Of all sequences that reach a step, only the one with the
    latest start needs to be tracked.
    """
    window_ns = nanos(conversion_window)
    if not 0 < len(steps) < 63 or window_ns <= 0 or DAY_NS % window_ns:
        raise ValueError("a funnel has 1 to 62 steps, within a time that divides a day")
    events = _get_step_bitmasks(
        read_dataset(spark, data_dir, "access_points"), steps, window_ns
    )
    slot_window = Window.partitionBy("ip", "slot").orderBy("at")
    preceding_rows = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    progress = events.withColumn(
        "start_1", expr(f"if(steps & 1 = 1 AND at < {window_ns}, at, NULL)")
    )
    for step_number in range(2, len(steps) + 1):
        latest_start = F.max(f"start_{step_number - 1}").over(preceding_rows)
        is_next_step = (getbit("steps", lit(step_number - 1)) == 1) & (
            col("at") - latest_start <= window_ns
        )
        progress = progress.withColumn(
            f"start_{step_number}", when(is_next_step, latest_start)
        )

    step_numbers = range(1, len(steps) + 1)
    step_reached = coalesce(
        *(when(isnotnull(f"start_{n}"), n) for n in reversed(step_numbers))
    )
    start_date = epoch_date(col("slot"), DAY_NS // window_ns).alias("start_date")
    furthest_steps = (
        progress.groupBy(start_date, "ip")
        .agg(F.max(step_reached).alias("furthest"))
        .dropna()
    )
    step_counts = array(*(count_if(col("furthest") >= n) for n in step_numbers)).alias(
        "counts"
    )
    daily_counts = furthest_steps.groupBy("start_date").agg(step_counts)
    return daily_counts.select(
        "*", posexplode("counts").alias("place", "addresses")
    ).selectExpr(
        "start_date",
        "place + 1 AS step_number",
        "addresses",
        "try_divide(addresses, get(counts, place - 1)) AS step_share",
    )


def _get_step_bitmasks(
    points: DataFrame, steps: Sequence[FunnelStep], slot_ns: int
) -> DataFrame:
    """Return a bitmask of matched ``steps`` per ``ip``, ``slot`` and nanosecond offset ``at``."""
    route = url_route()
    bitmask = sum(
        when(
            (col("topic") == topic) & (col("method") == method) & (route == step_route),
            2**bit,
        )
        .otherwise(0)
        .cast("bigint")
        for bit, (topic, method, step_route) in enumerate(steps)
    )
    funnel_points = points.where(
        col("topic").isin(sorted({topic for topic, *_ in steps}))
    )
    completed_steps = when(has_status_class(2), bitmask).alias("steps")
    requests = get_earliest_points(
        funnel_points, "ip", "timestamp_ns", completed_steps
    ).where("steps > 0")
    timestamp_ns = col("timestamp_ns")
    slots_back = col("back")
    slot = (floor_div(timestamp_ns, slot_ns) - slots_back).alias("slot")
    offset_ns = (pmod(timestamp_ns, lit(slot_ns)) + slots_back * slot_ns).alias("at")
    replicated = requests.withColumn("back", explode(lit([0, 1])))
    return replicated.groupBy("ip", slot, offset_ns).agg(bit_or("steps").alias("steps"))
