"""Test graph algorithms against brute-force results on edge-case graphs and the artist network."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pytest

from linernotes.operators import graphs
from linernotes.queries import QUERIES
from tests.support import collect_dicts, query_sql_term, collect_sorted_values


def build_edge_case_graph():
    """Build a long path, star, cycle, random subgraph and isolated nodes, with random node IDs."""
    rng = random.Random(5)
    node_ids = rng.sample(range(1000), 260)
    edges = [(n, n + 1) for n in range(69)] + [(70, n) for n in range(71, 170)]
    edges += [(170 + n, 170 + (n + 1) % 10) for n in range(10)]
    edges += rng.sample(list(combinations(range(180, 250), 2)), 80)
    return node_ids, {
        (node_ids[a], node_ids[b]): rng.choice([1, 1, 2, 50]) for a, b in edges
    }


def build_artist_graph(data_dir):
    artists_by_album = defaultdict(list)
    for credit in query_sql_term(data_dir, "album_credits"):
        artists_by_album[credit["album_uri"]].append(credit["artist_uri"])
    pairs = (
        pair
        for artists in artists_by_album.values()
        for pair in combinations(sorted(artists), 2)
    )
    return sorted(set().union(*artists_by_album.values())), Counter(pairs)


def create_graph_dataframes(spark, nodes, edges):
    weighted_edges = [(*edge, weight) for edge, weight in edges.items()]
    return (
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        spark.createDataFrame(weighted_edges, "src long, dst long, weight long"),
    )


def compute_shortest_distances(edges, source, directed=False):
    distances, queue = {source: 0}, [source]
    directed_edges = [*edges] if directed else [*edges, *((b, a) for a, b in edges)]
    for node in queue:
        for neighbour in {b for a, b in directed_edges if a == node} - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def find_connected_components(nodes, edges):
    components = {}
    for node in nodes:
        if node not in components:
            members = compute_shortest_distances(edges, node)
            components |= dict.fromkeys(members, (min(members), len(members)))
    return components


def compute_exact_pagerank(nodes, edges):
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edges.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def compute_degrees(edges):
    return Counter(node for edge in edges for node in edge)


def compute_modularity(edges, communities):
    volumes = Counter(communities[node] for edge in edges for node in edge)
    n_internal_edges = sum(communities[a] == communities[b] for a, b in edges)
    return n_internal_edges / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def test_connected_components(spark):
    nodes, edges = build_edge_case_graph()
    components_df = graphs.connected_components(
        *create_graph_dataframes(spark, nodes, edges | {(nodes[-1], nodes[-1]): 1})
    )
    expected = [
        (node, *component)
        for node, component in find_connected_components(nodes, edges).items()
    ]
    assert collect_sorted_values(components_df, "node", "group", "size") == sorted(
        expected
    )


def test_star_graph_converges_in_same_iterations_as_single_edge(spark):
    def count_stage_calls(n_leaves):
        star = create_graph_dataframes(
            spark, range(n_leaves + 1), {(0, leaf + 1): 1 for leaf in range(n_leaves)}
        )
        with mock.patch.object(graphs, "stage", wraps=graphs.stage) as stage_spy:
            assert set(
                collect_sorted_values(graphs.connected_components(*star), "group")
            ) == {0}
        return stage_spy.call_count

    assert count_stage_calls(5000) == count_stage_calls(1)


def test_nearest_seed_follows_direction_and_breaks_ties_by_seed(spark):
    nodes, edges = build_edge_case_graph()
    seeds = [nodes[n] for n in (40, 60, 71, 170, 180, 181, 182, 259)]
    edges |= {(seeds[0], nodes[255]): 1, (seeds[1], nodes[255]): 1}
    expected = defaultdict(list)
    for seed in seeds:
        for node, hops in compute_shortest_distances(
            edges, seed, directed=True
        ).items():
            expected[node].append((node, hops, seed))

    seeds_df = spark.createDataFrame(
        [(seed, seed) for seed in seeds * 2], ["node", "seed"]
    )
    nearest_df = graphs.find_nearest_seeds(
        create_graph_dataframes(spark, nodes, edges)[1], seeds_df
    )
    assert collect_sorted_values(nearest_df, "node", "hops", "seed") == sorted(
        map(min, expected.values())
    )


def test_long_path_converges_quickly_and_shortcuts_preserve_shortest_distances(spark):
    # Add a shorter path to the main path's midpoint, with branches that prevent shortcutting it.
    alternate_path = [0, *range(1001, 1014), 500]
    edges = [*pairwise(range(1001)), *pairwise(alternate_path)]
    edges += [
        (node, node + offset)
        for node in alternate_path[1:-1]
        for offset in (1000, 2000)
    ]
    edges_df = graphs.symmetrize_edges(
        create_graph_dataframes(spark, [], dict.fromkeys(edges, 1))[1]
    )
    with mock.patch.object(graphs, "stage", wraps=graphs.stage) as stage_spy:
        reachable_df = graphs.find_reachable_nodes(
            edges_df, spark.range(1).toDF("node")
        )
    assert dict(
        collect_sorted_values(reachable_df, "node", "hops")
    ) == compute_shortest_distances(edges, 0)
    assert stage_spy.call_count < 30


def test_pagerank_is_within_tolerance(spark):
    nodes, edges = build_edge_case_graph()
    nodes_df, edges_df = create_graph_dataframes(spark, nodes, edges)
    cliques_df = edges_df.selectExpr("array(src, dst) AS members", "weight")
    ranked_df = graphs.pagerank(nodes_df, cliques_df, tolerance=1e-3)
    scores = collect_sorted_values(ranked_df, "node", "score")
    assert dict(scores) == pytest.approx(compute_exact_pagerank(nodes, edges), rel=1e-3)


def test_detects_communities_in_ring_of_cliques(spark):
    edges = {
        (6 * k + a, 6 * k + b): 1
        for k in range(8)
        for a, b in combinations(range(6), 2)
    }
    edges |= {(6 * k, (6 * k + 7) % 48): 1 for k in range(8)}
    communities_df = graphs.detect_communities(
        *create_graph_dataframes(spark, range(49), edges)
    )
    assert collect_sorted_values(communities_df, "node", "group") == [
        (node, node - node % 6) for node in range(49)
    ]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_artist_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    artists, edges = build_artist_graph(data_dir)
    ranked_df = QUERIES["artist_pagerank"](spark, data_dir)
    degrees = compute_degrees(edges)
    expected = [(artist, degrees[artist]) for artist in artists]
    assert collect_sorted_values(ranked_df, "artist_uri", "n_neighbours") == expected
    scores = dict(collect_sorted_values(ranked_df, "artist_uri", "score"))
    assert scores == pytest.approx(compute_exact_pagerank(artists, edges), rel=0.01)


@pytest.mark.parametrize(
    "data, least_modularity", [("medium_data", 0.65), ("awkward_data", 0.2)]
)
def test_artist_communities(spark, settings, request, data, least_modularity):
    data_dir = request.getfixturevalue(data)
    artists, edges = build_artist_graph(data_dir)
    rows = collect_dicts(QUERIES["artist_communities"](spark, data_dir))
    communities = {row["artist_uri"]: row["community"] for row in rows}
    components = find_connected_components(artists, edges)
    degrees = compute_degrees(edges)

    assert sorted(row["artist_uri"] for row in rows) == artists
    assert all(row["n_neighbours"] == degrees[row["artist_uri"]] for row in rows)
    for artist, label in communities.items():
        assert communities[label] == label <= artist
        assert components[artist] == components[label]
    assert compute_modularity(edges, communities) >= least_modularity

    settings({"spark.sql.shuffle.partitions": "3"})
    rerun_df = QUERIES["artist_communities"](spark, data_dir)
    assert (
        dict(collect_sorted_values(rerun_df, "artist_uri", "community")) == communities
    )
