"""Infer variable path segments, as in ``/tag/:name`` and ``/media/:token.webp``.

Numeric segments are known to be ids, but names and tokens look like static segments and must be
detected statistically. A *slot* is a position in a service's paths with a given parent segment and
file extension; it is variable if its served requests are distributed over many values.
Refused requests are ignored, so scanner traffic cannot create templates.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat,
    exp,
    lag,
    lit,
    ln,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from logweir.functions.http import REFUSED_STATUSES, has_status_class, url_route
from logweir.functions.numbers import sum_if
from logweir.operators.ranking import most_frequent
from logweir.operators.skew import salted_join
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import lookup_table, materialize

# Effective cardinality is perplexity: the size of a uniform distribution with the same entropy.
# A slot is variable if it reaches the lower threshold and enough of its values occur only once
# (a sign that new values keep appearing), or if it reaches the higher threshold.
MIN_CARDINALITY = 8
MIN_NOVEL_SHARE = 0.3
ALWAYS_VARIABLE_CARDINALITY = 100

# A value with this share of a variable slot's requests stays literal, like ``me`` in ``/user/me``.
LITERAL_SHARE = 0.3

VARIABLE_SLOT_SCHEMA = (
    "topic STRING, position INT, parent STRING, extension STRING, placeholder STRING, "
    "literal STRING, step INT"
)

_SLOT_KEY = ["topic", "position", "parent", "extension"]


def _with_slot(segments: DataFrame) -> DataFrame:
    parent = lag("piece", default="").over(
        Window.partitionBy("route_id").orderBy("position")
    )
    extension = regexp_extract("piece", r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,4}\z", 0)
    return segments.withColumns({"parent": parent, "extension": extension})


def _find_variable_slots(segments: DataFrame) -> DataFrame:
    """Return the variable slots with their ``placeholder`` and any ``literal`` to preserve."""
    served = col("served")
    value_counts = (
        segments.where(served > 0)
        .groupBy(*_SLOT_KEY, "piece")
        .agg(F.sum(served).alias("served"))
    )
    has_digits = avg(col("piece").rlike("[0-9]").cast("int")) >= 0.5
    has_dominant_value = F.max(served) >= LITERAL_SHARE * F.sum(served)
    slots = value_counts.groupBy(*_SLOT_KEY).agg(
        exp(ln(F.sum(served)) - F.sum(served * ln(served)) / F.sum(served)).alias(
            "spread"
        ),
        avg((served == 1).cast("int")).alias("novel_share"),
        concat(when(has_digits, ":token").otherwise(":name"), "extension").alias(
            "placeholder"
        ),
        when(has_dominant_value, most_frequent("piece", "served")).alias("literal"),
    )
    perplexity = col("spread")
    is_open_ended = (perplexity >= MIN_CARDINALITY) & (
        col("novel_share") >= MIN_NOVEL_SHARE
    )
    variable_slots = slots.where(
        is_open_ended | (perplexity >= ALWAYS_VARIABLE_CARDINALITY)
    )
    return variable_slots.select(*_SLOT_KEY, "placeholder", "literal")


def _with_template(
    routes: DataFrame, get_slots: Callable[[int, DataFrame], DataFrame]
) -> DataFrame:
    """Add ``template`` by substituting placeholders until ``get_slots`` returns no more slots."""
    routes = materialize(routes.withColumn("route_id", monotonically_increasing_id()))
    route_columns = [
        column for column in ("route_id", "topic", "served") if column in routes.columns
    ]
    segments = routes.select(
        *route_columns, posexplode(split("route", "/")).alias("position", "piece")
    )
    substitution_expr = (
        "if(placeholder IS NULL OR piece IN ('', literal), piece, placeholder) AS piece"
    )
    for step in count():
        segments = materialize(_with_slot(segments))
        variable_slots = get_slots(step, segments)
        if variable_slots.isEmpty():
            break
        joined = salted_join(segments, variable_slots, _SLOT_KEY, ["route_id"], "left")
        segments = joined.selectExpr(*route_columns, "position", substitution_expr)

    ordered_segments = sort_array(collect_list(struct("position", "piece")))["piece"]
    templates = segments.groupBy("route_id").agg(
        array_join(ordered_segments, "/").alias("template")
    )
    return routes.join(templates, "route_id").drop("route_id")


def learn_templates(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the routes with their ``template``, and the variable slots found at each step.

    Expects one row per topic and ``route`` with its ``served`` count. Replacing a slot with a
    placeholder gives the following segments a common parent, which can reveal another variable
    slot, so the search repeats until it finds none. Routes never served do not affect learning.
    """
    slots_by_step = []

    def discover_slots(step: int, segments: DataFrame) -> DataFrame:
        slots_by_step.append(
            lookup_table(_find_variable_slots(segments).withColumn("step", lit(step)))
        )
        return slots_by_step[-1]

    return _with_template(routes, discover_slots), reduce(
        DataFrame.union, slots_by_step
    )


def apply_templates(routes: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``template`` to the routes using previously learned slots."""
    return _with_template(routes, lambda step, _: slots.where(col("step") == step))


def aggregate_route_usage(requests: DataFrame) -> DataFrame:
    """Count total ``requests`` and ``served`` requests per topic and route.

    A route refused at least as often as it succeeds counts as never served. Each input row has a
    status and represents ``seen`` requests.
    """
    successes = sum_if(has_status_class(2) | has_status_class(3), "seen")
    refusals = sum_if(col("status").isin(*REFUSED_STATUSES), "seen")
    return requests.groupBy("topic", "route").agg(
        F.sum("seen").alias("requests"),
        when(successes > refusals, successes).otherwise(0).alias("served"),
    )


def learn_route_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's endpoints as learned templates, with their traffic and busiest route."""
    points = read_dataset(spark, data_dir, "access_points")
    requests = points.withColumns({"route": url_route(), "seen": lit(1)})
    routes, _ = learn_templates(aggregate_route_usage(requests))
    variable_count = regexp_count("template", lit("(?<![^/]):(?:id|name|token)"))
    return routes.groupBy("topic", "template").agg(
        variable_count.alias("variables"),
        F.sum("requests").alias("requests"),
        F.count("*").alias("routes"),
        (F.sum("served") > 0).alias("is_served"),
        most_frequent("route", "requests").alias("top_route"),
    )
