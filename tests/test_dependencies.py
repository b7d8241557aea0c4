"""Compare the graph algorithms with brute-force reference implementations."""

import random
from collections import Counter

import pytest

from catalogsift.operators import dependencies, propagation


def compute_distances(links, start):
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {dst for src, dst in links if src in frontier} - set(distances)
        distances |= dict.fromkeys(frontier, hops)
    return distances


def compute_reachability(links):
    return {node: compute_distances(links, node) for link in links for node in link}


def expected_dependents(links, seeds):
    nearest_seeds = {seed: (0, seed) for seed in seeds}
    for node, distances in compute_reachability(links).items():
        if candidates := [
            (distances[seed], seed) for seed in seeds if seed in distances
        ]:
            nearest_seeds[node] = min(candidates)
    return nearest_seeds


def expected_waves(links, _seeds):
    deps_by_node = {
        node: [dst for src, dst in links if src == node]
        for node in compute_reachability(links)
    }
    levels = {}
    for _ in deps_by_node:
        for node, deps in deps_by_node.items():
            if all(dep in levels for dep in deps):
                levels[node] = max((levels[dep] + 1 for dep in deps), default=0)
    return {node: (levels.get(node), len(deps)) for node, deps in deps_by_node.items()}


def expected_importance(links, objects):
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*links))
    rank = dict.fromkeys([*out_degree, *in_degree, *objects], 1.0)
    for _ in range(20):
        contributions = Counter()
        for src, dst in links:
            contributions[dst] += rank[src] / out_degree[src]
        rank = {node: 0.15 + 0.85 * contributions[node] for node in rank}
    return {node: (pytest.approx(rank[node]), in_degree[node]) for node in objects}


def expected_groups(links, _seeds):
    undirected_links = {*links, *((dst, src) for src, dst in links)}
    return {
        node: (min(component), len(component))
        for node, component in compute_reachability(undirected_links).items()
    }


def expected_rings(links, _seeds):
    reachable = compute_reachability(links)
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return {
        node: (min(scc), len(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    }


ANALYSES = {
    "dependents": (dependencies.dependents, expected_dependents),
    "importance": (dependencies.importance, expected_importance),
    "waves": (lambda links, _: dependencies.waves(links), expected_waves),
    "groups": (
        lambda links, _: dependencies.connected_components(links),
        expected_groups,
    ),
    "rings": (lambda links, _: dependencies.rings(links), expected_rings),
}


def build_sample_graphs():
    rng = random.Random(3)
    chain = rng.sample(range(100, 200), 42)
    return {
        "tangle": {tuple(rng.sample(range(-5, 25), 2)) for _ in range(40)},
        "chain": {*zip(chain, chain[1:]), (chain[-1], 2)},
        "hubs": {*((2**40, n) for n in range(3, 15)), *((n, 2) for n in range(3, 15))},
        "linked rings": {
            (1, 2),
            (2, 1),
            (2, 3),
            (3, 4),
            (4, 5),
            (5, 6),
            (6, 4),
            (7, 1),
            (6, 8),
        },
        "small": {(1, 2), (2, 1), (3, 1), (4, 9)},
        "long ring": {(node, node % 13 + 2) for node in range(2, 15)},
        **{
            f"random {i}": {
                tuple(rng.sample(range(-3, 13), 2)) for _ in range(1 + i % 25)
            }
            for i in range(200)
        },
    }


@pytest.mark.parametrize("name", ANALYSES)
def test_matches_brute_force_across_many_databases(spark, monkeypatch, together, name):
    monkeypatch.setattr(propagation, "LANE_SIZE", 3)
    seeds = [2, 9, 999]
    links = [
        (db, *link) for db, graph in build_sample_graphs().items() for link in graph
    ]
    links_df = spark.createDataFrame(
        links, "db string, from_id bigint, to_id bigint"
    ).coalesce(2)
    objects = [(db, seed) for db in build_sample_graphs() for seed in seeds]
    seeds_df = spark.createDataFrame(objects, "db string, object_id bigint").coalesce(1)

    rows = together(lambda name: ANALYSES[name][0](links_df, seeds_df).collect())
    expected = [
        (db, node, *values)
        for db, graph in build_sample_graphs().items()
        for node, values in ANALYSES[name][1](graph, seeds).items()
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_long_chain_and_large_hub_form_one_connected_component(spark):
    num_nodes = 20_000
    to_id_expr = f"IF(id < {num_nodes // 3}, 0, id - 1) AS to_id"
    links_df = spark.range(1, num_nodes).selectExpr(
        "'shop' AS db", "id AS from_id", to_id_expr
    )
    components_df = (
        dependencies.connected_components(links_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert list(map(tuple, components_df.collect())) == [(0, num_nodes, num_nodes)]
