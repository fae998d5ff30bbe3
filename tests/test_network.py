"""Test graph algorithms against reference implementations on the shop's product graph and edge-case topologies."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tillwise.kernels.modularity import find_best_partition
from tillwise.network import groups, links, walks
from tillwise.plans import network
from tillwise.plans.network_sql import WITH_LINKS
from tillwise.sources.tables import inline_table

CHAIN_EDGES = [
    (a, b, 3, 0.9, 2.0) for a, b in pairwise(f"p{number:02}" for number in range(40))
]
HUB_WEIGHTS = {
    ("a", "b"): 19,
    ("a", "c"): 5,
    ("a", "d"): 20,
    ("b", "e"): 14,
    ("d", "f"): 6,
}
CYCLIC_EDGES = [
    (a, b, 3, 0.3 + n % 8 / 10, 1.5 + n)
    for n, (a, b) in enumerate("ab ac ba cd de ec bc ef".split())
]


def make_edges_df(spark, edges):
    return inline_table(
        spark,
        "src string, dst string, shared bigint, confidence double, lift double",
        edges,
    )


def read_edges(data_dir):
    return collect_rows(run_sql(data_dir, f"{WITH_LINKS} SELECT * FROM links"))


def floyd_warshall(edges):
    """Return the minimum hop count and maximum path strength for each reachable product pair (Floyd-Warshall)."""
    paths = {(src, dst): (1, confidence) for src, dst, _, confidence, _ in edges}
    for via, src, dst in product(
        {node for edge in edges for node in edge[:2]}, repeat=3
    ):
        if src != dst and (src, via) in paths and (via, dst) in paths:
            first = paths[src, via]
            second = paths[via, dst]
            current = paths.get((src, dst), (999, 0.0))
            paths[src, dst] = min(current[0], first[0] + second[0]), max(
                current[1], first[1] * second[1]
            )
    return [(*endpoints, *path) for endpoints, path in paths.items()]


def modularity(weights, community):
    volume = 2 * sum(weights.values())
    degrees = Counter()
    for edge, weight in weights.items():
        for node in edge:
            degrees[community[node]] += weight
    internal_weight = sum(
        2 * weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    return internal_weight / volume - sum(
        (degree / volume) ** 2 for degree in degrees.values()
    )


def enumerate_partitions(nodes):
    if not nodes:
        yield {}
        return
    for partition in enumerate_partitions(nodes[1:]):
        yield from (
            {**partition, nodes[0]: label} for label in {*partition.values(), nodes[0]}
        )


def test_cross_sell_reach_matches_floyd_warshall(spark, shop_dir):
    assert_same_rows(
        network.cross_sell_reach(spark, shop_dir), floyd_warshall(read_edges(shop_dir))
    )


def test_reach_traverses_long_chain(spark):
    assert_same_rows(
        walks.reach(make_edges_df(spark, CHAIN_EDGES)), floyd_warshall(CHAIN_EDGES)
    )


def test_walks_fall_back_to_single_hops_when_path_doubling_is_too_expensive(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "SMALL_JOIN_ROWS", 0)
    monkeypatch.setattr(links, "MAX_PATHS_PER_LINK", 1.5)
    assert_same_rows(
        walks.reach(make_edges_df(spark, CYCLIC_EDGES)), floyd_warshall(CYCLIC_EDGES)
    )

    nodes, lifts = "abcdef", np.zeros((6, 6))
    for src, dst, _, _, lift in CYCLIC_EDGES:
        lifts[nodes.index(src), nodes.index(dst)] = lift
    lifts[nodes.index("f")] = 1
    transition_matrix = 0.3 * lifts / lifts.sum(axis=1, keepdims=True) + 0.7 / 6
    expected = np.linalg.matrix_power(transition_matrix, 100)[0].tolist()
    scores_df = walks.pagerank(make_edges_df(spark, CYCLIC_EDGES), damping=0.3).select(
        "product_name", "score"
    )
    assert_same_rows(scores_df, zip(nodes, expected, strict=True))


def test_long_shuffled_chain_is_one_connected_component(spark):
    nodes = random.Random(0).sample([f"p{number:03}" for number in range(100)], 100)
    edges_df = inline_table(
        spark,
        "src string, dst string",
        [*pairwise(nodes), ("y", "x"), ("x", "z"), ("z", "y")],
    )
    expected = [(node, "p000") for node in nodes] + [(node, "x") for node in "xyz"]
    assert_same_rows(groups.connected_components(edges_df), expected)


@pytest.mark.parametrize("piece_nodes", [groups.PIECE_NODES, 3])
def test_communities_are_connected_and_merging_does_not_improve_modularity(
    spark, shop_dir, monkeypatch, piece_nodes
):
    monkeypatch.setattr(groups, "PIECE_NODES", piece_nodes)
    edges = read_edges(shop_dir)
    weights = {tuple(sorted(edge[:2])): edge[2] for edge in edges}
    rows = collect_rows(network.placement_communities(spark, shop_dir))
    community = {node: label for node, _, label in rows}
    assert community.keys() == {node for edge in weights for node in edge}
    assert all(
        degree == sum(w for edge, w in weights.items() if node in edge)
        for node, degree, _ in rows
    )

    intra_edges = [edge for edge in edges if community[edge[0]] == community[edge[1]]]
    connected = {
        path[:2]
        for path in floyd_warshall(
            intra_edges + [(dst, src, *rest) for src, dst, *rest in intra_edges]
        )
    }
    assert all(
        label == node or (label < node and (label, node) in connected)
        for node, label in community.items()
    )
    for target_label, source_label in combinations(set(community.values()), 2):
        merged = {
            node: target_label if label == source_label else label
            for node, label in community.items()
        }
        assert modularity(weights, merged) <= modularity(weights, community) + 0.001


def seeded_network(seed):
    """Generate edge weights for a random tree, hub-and-spoke tree or cyclic graph with five to eight nodes."""
    rng = random.Random(seed)
    nodes = "abcdefgh"[: rng.randint(5, 8)]
    edges = [
        (rng.choice(nodes[: min(n, 2) if seed % 3 == 1 else n]), nodes[n])
        for n in range(1, len(nodes))
    ]
    edges += rng.sample(list(combinations(nodes, 2)), 6 * (seed % 3 == 2))
    return {edge: rng.randint(3, 30) for edge in edges}


def collect_communities(spark, weights):
    result_df = groups.communities(
        make_edges_df(
            spark, [(*edge, weight, 0.5, 2.0) for edge, weight in weights.items()]
        )
    )
    return dict(result_df.select("product_name", "community").collect())


def shortfall(weights, community):
    return max(
        modularity(weights, partition)
        for partition in enumerate_partitions(list(community))
    ) - modularity(weights, community)


def test_communities_have_near_optimal_modularity(spark):
    graphs = [HUB_WEIGHTS, *map(seeded_network, range(24))]
    with ThreadPoolExecutor(4) as pool:
        assignments = pool.map(
            lambda weights: collect_communities(spark, weights), graphs
        )
        assert max(map(shortfall, graphs, assignments)) <= 0.01


def test_find_best_partition_is_near_optimal_on_random_graphs():
    for weights in map(seeded_network, range(24, 300)):
        nodes = sorted({node for edge in weights for node in edge})
        adjacency = np.array(
            [[weights.get((min(a, b), max(a, b)), 0) for a in nodes] for b in nodes]
        )
        assert (
            shortfall(
                weights,
                dict(
                    zip(
                        nodes,
                        find_best_partition(adjacency, adjacency.sum()),
                        strict=True,
                    )
                ),
            )
            <= 0.01
        )


def test_hub_merges_neighbors_only_while_modularity_improves(spark, monkeypatch):
    monkeypatch.setattr(groups, "PIECE_NODES", 1)
    assert shortfall(HUB_WEIGHTS, collect_communities(spark, HUB_WEIGHTS)) <= 0.05


def test_communities_converge_quickly_on_chain_with_increasing_weights(
    spark, monkeypatch
):
    moves_spy = Mock(wraps=groups._moves)
    monkeypatch.setattr(groups, "_moves", moves_spy)
    monkeypatch.setattr(groups, "PIECE_NODES", 1)
    weights = {
        edge: 3 + n
        for n, edge in enumerate(pairwise(f"p{number:03}" for number in range(200)))
    }
    uniform_partition = {node: int(node[1:]) // 14 for edge in weights for node in edge}
    assert (
        modularity(weights, collect_communities(spark, weights))
        >= modularity(weights, uniform_partition) - 0.05
    )
    assert moves_spy.call_count < 15


@pytest.mark.parametrize(
    "analysis", [groups.families, groups.communities, walks.pagerank, walks.reach]
)
def test_empty_graph_returns_no_rows(spark, analysis):
    assert analysis(make_edges_df(spark, [])).isEmpty()
