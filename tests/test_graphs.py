"""Compare the graph algorithms with pure Python references on a star, a path, a clique and random subgraphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from legwork.operators import graphs
from legwork.plans.network import companion_communities
from tests.support import query_duckdb, create_df, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

SCHEMA = "first bigint, second bigint, weight bigint"


def generate_weighted_edges():
    rng = random.Random(0)
    pairs = {(50, spoke) for spoke in range(51, 70)} | set(
        combinations(range(66, 73), 2)
    )
    pairs |= {tuple(sorted(rng.sample(range(-5, 45), 2))) for _ in range(90)}
    pairs |= set(pairwise(range(100, 108))) | {(200, 2**62)}
    return [(src, dst, rng.randint(1, 5)) for src, dst in sorted(pairs)]


def build_adjacency(edges):
    adjacency = defaultdict(dict)
    for src, dst, weight in edges:
        adjacency[src][dst] = adjacency[dst][src] = weight
    return adjacency


def compute_shortest_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, {}).keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def create_bidirectional_edges(spark, edges):
    return graphs.symmetrize_edges(create_df(spark, SCHEMA, edges))


EDGES = generate_weighted_edges()
ADJACENCY = build_adjacency(EDGES)


def test_connected_components(spark):
    reachable = {
        node: compute_shortest_distances(node, ADJACENCY) for node in ADJACENCY
    }
    expected = sorted(
        (node, min(reachable[node]), len(reachable[node])) for node in ADJACENCY
    )
    assert (
        collect_sorted_rows(
            graphs.connected_components(create_bidirectional_edges(spark, EDGES))
        )
        == expected
    )


def test_connected_components_converges_quickly_on_long_path(spark):
    path_edges = [(src, dst, 1) for src, dst in pairwise(range(2000))]
    assert collect_sorted_rows(
        graphs.connected_components(create_bidirectional_edges(spark, path_edges))
    ) == [(node, 0, 2000) for node in range(2000)]


def test_hop_distances(spark):
    sources = [3, 20, 60, 102, 106, 999, 3]
    nearest_by_node = {}
    for source in sources:
        for node, hops in compute_shortest_distances(source, ADJACENCY).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    distances_df = graphs.compute_hop_distances(
        create_bidirectional_edges(spark, EDGES),
        create_df(spark, "id bigint", zip(sources)),
    )
    assert collect_sorted_rows(distances_df) == sorted(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )


def test_core_numbers(spark):
    remaining = set(ADJACENCY)
    core_number = 0
    expected = []
    while remaining:
        degree, node = min(
            (len(remaining & ADJACENCY[node].keys()), node) for node in remaining
        )
        core_number = max(core_number, degree)
        expected.append((node, len(ADJACENCY[node]), core_number))
        remaining.remove(node)
    assert collect_sorted_rows(
        graphs.core_numbers(create_bidirectional_edges(spark, EDGES))
    ) == sorted(expected)


def test_triangle_counts(spark):
    expected = [
        (
            node,
            len(neighbours),
            sum(dst in ADJACENCY[src] for src, dst in combinations(neighbours, 2)),
        )
        for node, neighbours in ADJACENCY.items()
    ]
    assert collect_sorted_rows(
        graphs.count_triangles(create_bidirectional_edges(spark, EDGES))
    ) == sorted(expected)


def test_weighted_pagerank(spark):
    scores = dict.fromkeys(ADJACENCY, 1.0)
    for _ in range(7):
        score_per_weight = {
            node: scores[node] / sum(ADJACENCY[node].values()) for node in scores
        }
        scores = {
            node: 0.2
            + 0.8
            * sum(
                weight * score_per_weight[neighbour]
                for neighbour, weight in ADJACENCY[node].items()
            )
            for node in scores
        }
    pagerank_df = graphs.compute_weighted_pagerank(
        create_bidirectional_edges(spark, EDGES), n_passes=7, damping=0.8
    )
    assert dict(pagerank_df.select("node", "score").collect()) == pytest.approx(scores)


def test_communities_are_connected_and_no_merge_exceeds_min_gain(spark, small_tables):
    edges = query_duckdb(small_tables, "SELECT * FROM companion_pairs")
    adjacency = build_adjacency(edges)
    total_weight = sum(weight for _, _, weight in edges)

    def compute_modularity_terms(labels):
        """Return the modularity contribution of the edges between each pair of communities and within each one."""
        edge_fraction, strength = Counter(), Counter()
        for node, neighbours in adjacency.items():
            for neighbour, weight in neighbours.items():
                edge_fraction[labels[node], labels[neighbour]] += weight / (
                    2 * total_weight
                )
                strength[labels[node]] += weight / (2 * total_weight)
        return {
            (a, b): edge_fraction[a, b] - strength[a] * strength[b]
            for a in strength
            for b in strength
        }

    def compute_modularity(labels):
        return sum(
            gain for (a, b), gain in compute_modularity_terms(labels).items() if a == b
        )

    result = collect_sorted_rows(companion_communities(spark, small_tables))
    labels = {node: label for node, label, _ in result}
    internal_adjacency = build_adjacency(
        edge for edge in edges if labels[edge[0]] == labels[edge[1]]
    )
    reachable = {
        node: compute_shortest_distances(node, internal_adjacency) for node in adjacency
    }
    assert result == sorted(
        (node, min(reachable[node]), len(reachable[node])) for node in adjacency
    )

    heaviest_edges = [
        (
            node,
            min(neighbours, key=lambda neighbour: (-neighbours[neighbour], neighbour)),
            1,
        )
        for node, neighbours in adjacency.items()
    ]
    baseline_adjacency = build_adjacency(heaviest_edges)
    assert (
        compute_modularity(labels)
        >= compute_modularity(
            {
                node: min(compute_shortest_distances(node, baseline_adjacency))
                for node in adjacency
            }
        )
        - 1e-12
    )
    assert all(
        2 * gain <= 0.001
        for (a, b), gain in compute_modularity_terms(labels).items()
        if a != b
    )


def test_communities_recover_small_cliques_in_large_graph_with_hub(spark):
    clique_edges = [(0, 1, 9), (2, 3, 9), (0, 2, 4), (0, 3, 4), (1, 2, 4), (1, 3, 4)]
    edges = [
        (offset + a, offset + b, weight)
        for offset in range(0, 4000, 4)
        for a, b, weight in clique_edges
    ]
    hub_edges = [(9999, offset, 4) for offset in range(0, 4000, 4)]
    communities_df = graphs.communities(
        create_bidirectional_edges(spark, edges + hub_edges), min_gain=0.001
    ).filter("node BETWEEN 4 AND 3999")
    assert collect_sorted_rows(communities_df) == [
        (node, node - node % 4, 4) for node in range(4, 4000)
    ]


@pytest.mark.parametrize(
    "algorithm",
    [
        graphs.connected_components,
        graphs.core_numbers,
        lambda edges: graphs.communities(edges, 0.001),
    ],
    ids=["components", "cores", "communities"],
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert collect_sorted_rows(algorithm(create_bidirectional_edges(spark, []))) == []
