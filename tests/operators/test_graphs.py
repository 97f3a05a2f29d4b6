from collections import Counter
from random import Random

import pytest

from logweir.operators import graphs
from logweir.operators.graphs import connected_components, page_rank, shortest_distances
from logweir.session import temporary_settings
from tests.compare import frame, tuples


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run with broadcast joins, and with the shuffle joins used when node state is too large."""
    if request.param == "shuffle":
        monkeypatch.setattr(graphs, "BROADCAST_NODES", 0)
        monkeypatch.setattr(graphs, "EDGES_PER_LANE", 2)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def random_edges(num_nodes: int, num_edges: int) -> dict[tuple[int, int], int]:
    rng = Random(1)
    return {
        tuple(rng.sample(range(num_nodes), 2)): rng.randrange(1, 6)
        for _ in range(num_edges)
    }


def test_page_rank_matches_power_iteration(spark, either_join):
    num_nodes = 30
    weights = random_edges(27, 45)
    weight_out = Counter()
    for (src, _), weight in weights.items():
        weight_out[src] += weight
    ranks = dict.fromkeys(range(num_nodes), 1 / num_nodes)
    for _ in range(7):
        dangling_share = (
            sum(rank for node, rank in ranks.items() if not weight_out[node])
            / num_nodes
        )
        contribs = dict.fromkeys(ranks, dangling_share)
        for (src, dst), weight in weights.items():
            contribs[dst] += ranks[src] * weight / weight_out[src]
        ranks = {
            node: 0.15 / num_nodes + 0.85 * contrib
            for node, contrib in contribs.items()
        }

    nodes = frame(
        spark, [(n, weight_out[n]) for n in ranks], "node BIGINT, weight_out BIGINT"
    )
    edge_rows = [(*pair, weight) for pair, weight in weights.items()]
    edges = frame(spark, edge_rows, "src BIGINT, dst BIGINT, weight BIGINT")
    assert dict(tuples(page_rank(nodes, edges, 7, 0.85))) == pytest.approx(
        ranks, rel=1e-12
    )


def test_shortest_distances_converge_on_long_chain(spark, either_join):
    chain = {(node, node + 1): 1 for node in range(19, 400)}
    lengths = (
        random_edges(20, 40)
        | chain
        | {(0, 19): 9, (3, 90): 60, (300, 5): 1, (500, 501): 1}
    )
    source_distances = {0: 0, 1: 2}
    edge_rows = [(src, dst, length) for (src, dst), length in lengths.items()]
    expected = dict(source_distances)
    for _ in edge_rows:
        for src, dst, length in edge_rows:
            if src in expected:
                expected[dst] = min(expected[src] + length, expected.get(dst, 10**9))

    sources = frame(spark, source_distances.items(), "node BIGINT, distance BIGINT")
    edges = frame(spark, edge_rows, "src BIGINT, dst BIGINT, length BIGINT")
    assert dict(tuples(shortest_distances(sources, edges, node_count=502))) == expected


def test_connected_components_converge_on_long_chain(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(node, 1000) for node in range(1001, 1050)]
    edges = frame(
        spark, chain + star + [(2000, 2001), (3000, 3000)], "src BIGINT, dst BIGINT"
    )
    nodes_by_component = {}
    for node, component in tuples(connected_components(edges)):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(301)), list(range(1000, 1050)), [2000, 2001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
