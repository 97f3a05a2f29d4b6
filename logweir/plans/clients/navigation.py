"""Navigation analysis: route transitions, PageRank and click depth."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from logweir.functions.http import url_path, url_route
from logweir.functions.numbers import is_within_distance, floor_div
from logweir.functions.times import nanos
from logweir.operators.dedupe import get_earliest_points
from logweir.operators.graphs import page_rank, shortest_distances
from logweir.operators.merging import distinct_values
from logweir.operators.ordered import max_fold, with_preceding_by
from logweir.operators.skew import salted_join
from logweir.operators.totals import with_group_totals
from logweir.plans.clients.sessions import SESSION_GAP
from logweir.schemas import COORDINATES
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import materialize

FRONT_PATH = "/"

_SOURCE_COLUMNS = ["from_topic", "from_place"]
_TARGET_COLUMNS = ["to_topic", "to_place"]


def get_client_transitions(points: DataFrame, page_col: Column) -> DataFrame:
    """Return each message's ``ip``, ``to_topic`` and ``to_place``, along with the previous page.

    ``from_topic`` and ``from_place`` come from the IP's previous request and are null at the
    start of a session.
    """
    requests = get_earliest_points(
        points, "ip", "timestamp_ns", page_col.alias("place")
    ).drop("point_time")
    order_cols = ["timestamp_ns", *COORDINATES]
    previous = max_fold(struct(*order_cols, "place"))
    is_same_session = is_within_distance(
        col("last.timestamp_ns"), col("timestamp_ns"), nanos(SESSION_GAP)
    )
    return with_preceding_by(
        requests, ["ip"], order_cols, like=points, last=previous
    ).select(
        "ip",
        when(is_same_session, col("last.topic")).alias("from_topic"),
        when(is_same_session, col("last.place")).alias("from_place"),
        col("topic").alias("to_topic"),
        col("place").alias("to_place"),
    )


def route_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between routes, with their share of the source route's outgoing total."""
    transitions = get_client_transitions(
        read_dataset(spark, data_dir, "access_points"), url_route()
    )
    transition_counts = materialize(
        transitions.where("from_topic IS NOT NULL")
        .groupBy(*_SOURCE_COLUMNS, *_TARGET_COLUMNS)
        .agg(count("*").alias("moves"), count_distinct("ip").alias("addresses"))
    )
    return with_group_totals(
        transition_counts, _SOURCE_COLUMNS, _TARGET_COLUMNS, leaving=(F.sum, "moves")
    ).selectExpr(
        "from_topic",
        "from_place AS from_route",
        "to_topic",
        "to_place AS to_route",
        "moves",
        "addresses",
        "moves / leaving AS move_share",
    )


def build_page_graph(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the requested pages as nodes and the transitions between different pages as edges.

    Pages have a ``node`` ID, topic, path, ``moves_in`` and ``moves_out``. Edges have ``src`` and
    ``dst`` IDs and the transition count as ``weight``, so iterations avoid shuffling path strings.
    """
    transition_counts = materialize(
        get_client_transitions(points, url_path())
        .groupBy(*_SOURCE_COLUMNS, *_TARGET_COLUMNS)
        .count()
    )
    is_page_change = "from_topic <> to_topic OR from_place <> to_place"
    edges = transition_counts.where(is_page_change)
    incoming = transition_counts.selectExpr(
        *_TARGET_COLUMNS, f"if({is_page_change}, count, 0)", "0L"
    )
    outgoing = edges.selectExpr(*_SOURCE_COLUMNS, "0L", "count")
    pages = materialize(
        incoming.union(outgoing)
        .toDF("topic", "path", "arrivals", "departures")
        .groupBy("topic", "path")
        .agg(
            F.sum("arrivals").alias("moves_in"), F.sum("departures").alias("moves_out")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    join_specs = [
        (_SOURCE_COLUMNS, "src", "moves_out"),
        (_TARGET_COLUMNS, "dst", "moves_in"),
    ]
    for join_keys, id_col, count_col in join_specs:
        node_ids = pages.select("topic", "path", "node", count_col).toDF(
            *join_keys, id_col, "count"
        )
        edges = salted_join(
            edges,
            node_ids.drop("count"),
            join_keys,
            [*_SOURCE_COLUMNS, *_TARGET_COLUMNS],
            sizes=node_ids,
        )
    return pages, edges.selectExpr("src", "dst", "count AS weight")


def page_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank all pages by PageRank, weighting edges by the number of client transitions."""
    pages, edges = build_page_graph(read_dataset(spark, data_dir, "access_points"))
    nodes = pages.selectExpr("node", "moves_out AS weight_out")
    ranks = page_rank(nodes, materialize(edges), iterations, damping)
    return pages.join(ranks, "node").selectExpr(
        "topic", "path", "moves_in", "moves_out", "rank AS importance"
    )


def page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's nearest front page and its click depth from there; null if unreachable.

    With K front pages, each edge has length K and the i-th front page in topic order starts at
    distance i. A single shortest-path search then yields both the depth (distance // K) and the
    starting page (distance % K), with ties broken by topic.
    """
    pages, edges = build_page_graph(read_dataset(spark, data_dir, "access_points"))
    is_front_page = col("path") == FRONT_PATH
    front_page_topics = sorted(distinct_values(pages.where(is_front_page), "topic"))
    topics = lit(front_page_topics).cast("array<string>")
    edge_length = max(len(front_page_topics), 1)

    initial_distance = array_position(topics, col("topic")) - 1
    source_nodes = pages.where(is_front_page).select(
        "node", initial_distance.alias("distance")
    )
    scaled_edges = edges.select(
        "src", "dst", lit(edge_length).cast("bigint").alias("length")
    )
    distances = shortest_distances(source_nodes, scaled_edges, pages.count())
    distance = col("distance")
    return pages.join(distances, "node", "left").select(
        "topic",
        "path",
        floor_div(distance, edge_length).cast("int").alias("depth"),
        get(topics, (distance % edge_length).cast("int")).alias("start_topic"),
    )
