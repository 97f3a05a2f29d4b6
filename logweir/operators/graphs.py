"""Graph algorithms implemented as iterative joins and aggregations over ``src`` -> ``dst`` edges.

Several iterations run in one job and share a single shuffle of the edges. The state is then
checkpointed to shared storage.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from logweir.operators.skew import salted_join
from logweir.sources.scratch import lookup_table, materialize

STEPS_PER_JOB = 5

# Maximum node count for broadcasting the state, which is only a few numbers per node.
BROADCAST_NODES = 1_000_000

# In larger graphs, a hub's outgoing edges are salted into buckets of about this size.
EDGES_PER_LANE = 100_000

# Start shortcutting chains if the shortest-path search has not converged after this many steps.
_STEPS_BEFORE_SHORTCUTTING = 15

_MERGES_BY_ID = 3

_POOL = -1


def _make_message_sender(
    edges: DataFrame, node_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each edge to its source's state, for aggregation by ``dst``.

    Small state is broadcast to edges already partitioned by ``dst``, so a step needs no shuffle.
    Large state is shuffled, with each hub's state replicated across its salt buckets. A hub's
    incoming edges are then partially aggregated before the next shuffle.
    """
    if node_count <= BROADCAST_NODES:
        edges_by_dst = edges.repartition("dst")
        return lambda state: edges_by_dst.join(broadcast(state), expr("src = node"))

    num_buckets = ceil(count("*") / EDGES_PER_LANE).alias("lanes")
    hubs = lookup_table(edges.groupBy("src").agg(num_buckets).where("lanes > 1"))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(hubs, "src", "left").fillna({"lanes": 1})
        return joined.withColumn("lane", expr(salt_expr)).drop("lanes")

    def send_messages(state: DataFrame) -> DataFrame:
        replicas = with_salt(
            state.withColumnRenamed("node", "src"), "explode(sequence(1, lanes))"
        )
        return with_salt(edges, "1 + pmod(xxhash64(dst), lanes)").join(
            replicas, ["src", "lane"]
        )

    return send_messages


def _join_on_endpoint(
    edges: DataFrame, nodes: DataFrame, end: str, how: str = "inner"
) -> DataFrame:
    """Join edges to nodes on one endpoint, salting to avoid skew from high-degree nodes."""
    return salted_join(edges, nodes, [end], ["src", "dst"], how)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return weighted PageRank (``node``, ``rank``) after a fixed number of iterations from 1/N.

    ``nodes`` has a non-negative ``node`` id and ``weight_out``, the total ``weight`` of its
    outgoing edges. Dangling nodes distribute their rank evenly to all nodes through a virtual pool
    node, which receives the same contributions they do and so always holds their total rank.
    Each iteration is therefore a single join and aggregation, with no global sum.
    """
    is_dangling = col("weight_out") == 0
    node_count, dangling_count = nodes.agg(count("*"), count_if(is_dangling)).first()
    uniform_rank = 1 / max(node_count, 1)
    pool = lit(_POOL).cast("bigint")

    pool_rank = nodes.sparkSession.range(1).select(
        pool, lit(dangling_count * uniform_rank)
    )
    initial_ranks = nodes.select("node", lit(uniform_rank).alias("rank")).union(
        pool_rank
    )
    links = _join_on_endpoint(
        edges, nodes.selectExpr("node AS src", "weight_out"), "src"
    ).selectExpr("src", "dst", "weight / weight_out AS share")
    to_pool = (
        _join_on_endpoint(
            links,
            nodes.where(is_dangling).selectExpr("node AS dst"),
            "dst",
            "left_semi",
        )
        .groupBy("src")
        .agg(pool.alias("dst"), F.sum("share").alias("share"))
    )
    from_pool = initial_ranks.select(pool, "node", "rank").toDF("src", "dst", "share")
    transitions = materialize(links.unionByName(to_pool).unionByName(from_pool))

    teleport = when(col("dst") == pool, dangling_count).otherwise(1) * (
        (1 - damping) * uniform_rank
    )
    next_rank = (teleport + damping * F.sum(col("rank") * col("share"))).alias("rank")
    send_messages = _make_message_sender(transitions, node_count)
    ranks = initial_ranks
    for iteration in range(1, iterations + 1):
        ranks = (
            send_messages(ranks)
            .groupBy("dst")
            .agg(next_rank)
            .withColumnRenamed("dst", "node")
        )
        if iteration % STEPS_PER_JOB == 0:
            ranks = materialize(ranks)
    return ranks.where(col("node") != pool)


def shortest_distances(
    starts: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Return each reachable ``node`` and its shortest ``distance``; ``length`` must be positive.

    ``starts`` also has ``node`` and ``distance``. Uses Bellman-Ford, relaxing only the edges from
    nodes whose distance improved. Settled nodes are pruned from the graph after each job, so the
    long tail of a search processes little data.
    """
    distances = starts.withColumn("improved", lit(True))
    settled = []
    while True:
        edges = materialize(edges)
        distances = materialize(_relax_edges(distances, edges, node_count))
        min_frontier_distance = (
            distances.where("improved").agg(F.min("distance")).first()[0]
        )
        if min_frontier_distance is None:
            return reduce(DataFrame.union, settled, distances).drop("improved")
        is_settled = ~col("improved") & (col("distance") <= min_frontier_distance)
        settled.append(distances.where(is_settled))
        distances = distances.where(~is_settled)
        for end in ("dst", "src"):
            edges = _join_on_endpoint(
                edges, settled[-1].select(col("node").alias(end)), end, "left_anti"
            )
        if len(settled) * STEPS_PER_JOB >= _STEPS_BEFORE_SHORTCUTTING:
            edges = _shortcut_chains(_shortcut_chains(edges, distances), distances)


def _relax_edges(distances: DataFrame, edges: DataFrame, node_count: int) -> DataFrame:
    """Run ``STEPS_PER_JOB`` relaxation steps. Zero-length self-loops preserve known distances."""
    nodes = edges.select("dst").union(distances.select("node")).distinct()
    self_loops = nodes.selectExpr("dst AS src", "dst", "0L AS length")
    send_messages = _make_message_sender(edges.unionByName(self_loops), node_count)
    new_distance = expr("min(distance + length) AS distance")
    old_distance = expr("min(if(length = 0, distance, NULL)) AS before")
    for _ in range(STEPS_PER_JOB):
        relaxed = (
            send_messages(distances)
            .where("improved OR length = 0")
            .groupBy("dst")
            .agg(new_distance, old_distance)
        )
        distances = relaxed.selectExpr(
            "dst AS node", "distance", "NOT distance <=> before AS improved"
        )
    return distances


def _shortcut_chains(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Rewire the outgoing edges of each unreached node with in-degree 1 to its predecessor.

    This preserves distances and halves the hop count of chains, such as a crawler's path.
    """
    edges = materialize(edges)
    unreached = _join_on_endpoint(
        edges, distances.selectExpr("node AS dst"), "dst", "left_anti"
    )
    incoming = unreached.groupBy("dst").agg(
        count("*").alias("ways"),
        F.min("src").alias("before"),
        F.min("length").alias("extra"),
    )
    chain_nodes = materialize(
        incoming.where("ways = 1").selectExpr("dst AS src", "before", "extra")
    )
    rewired = _join_on_endpoint(edges, chain_nodes, "src", "left").selectExpr(
        "coalesce(before, src) AS src",
        "dst",
        "try_add(length, coalesce(extra, 0)) AS length",
    )
    valid_edges = rewired.where("src <> dst AND length IS NOT NULL")
    return valid_edges.groupBy("src", "dst").agg(F.min("length").alias("length"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, an arbitrary member's id.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into its
    lowest-hash neighbour. The graph shrinks by a constant factor per round, whatever its diameter.
    """
    mappings = []
    edges = edges.where("src <> dst")
    while not mappings or not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (node, neighbour)"
        )
        representative = F.min(
            least(*(_merge_priority(end, len(mappings)) for end in adjacency.columns))
        )["id"]
        degree = count("*").alias("count")
        mapping = materialize(
            adjacency.groupBy("node").agg(representative.alias("component"), degree)
        )
        mappings.append(mapping.drop("count"))
        for end, other_end in (("src", "dst"), ("dst", "src")):
            lookup = mapping.withColumnRenamed("node", end)
            edges = salted_join(
                edges, lookup.drop("count"), [end], [other_end], sizes=lookup
            )
            edges = edges.select(col("component").alias(end), other_end)
        pairs = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        edges = materialize(pairs.where("src <> dst").distinct())

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        joined = salted_join(mapping, final_labels, ["component"], ["node"], "left")
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _merge_priority(node: str, iteration: int) -> Column:
    """Return a node's merge priority. Early rounds use ids, so a star on its min id merges at once."""
    by_id = iteration < _MERGES_BY_ID
    node_hash = lit(0) if by_id else xxhash64(lit(iteration), node)
    return struct(node_hash.alias("lot"), col(node).alias("id"))
