"""Test the graph algorithms against plain Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.network import (
    communities,
    components,
    pagerank,
    paths,
    queries,
    takeovers,
)
from skyledger.preparation.cleaning import load_clean
from skyledger.schema import (
    AIRLINE,
    AIRPORT_CODE,
    PASSENGERS,
    REGION,
    ROUTE,
    SUCCESSOR,
    YEAR,
)
from tests.invented import make_df, make_stage
from tests.plain_csv import select_columns
from tests.support import (
    assert_same_rows,
    read_commercial_stages,
    rows,
    read_table_records,
)


def make_flights(pairs, **overrides):
    return [
        make_stage(origin=origin, destination=destination, **overrides)
        for origin, destination in pairs
    ]


def make_chain_edges(prefix, num_nodes, seed=1):
    nodes = [f"{prefix}{i:03}" for i in range(num_nodes)]
    random.Random(seed).shuffle(nodes)
    return list(itertools.pairwise(nodes))


def make_mixed_network():
    """Build a two-year network with a hub (over 64 spokes), chain, diamond, isolated pair, self-loop and null endpoints."""
    spokes = [("HUB", f"S{i}") for i in range(70)] + [
        (f"S{i}", "HUB") for i in range(0, 70, 3)
    ]
    chain = make_chain_edges("C", 5)
    diamond = [("S0", "D"), ("S1", "D"), ("S2", "D"), ("D", chain[0][0])]
    edge_cases = [
        ("I", "J"),
        ("J", "I"),
        ("ALONE", "ALONE"),
        (None, "HUB"),
        ("HUB", None),
        ("", "𝐀"),
        ("𝐀", "Ｚ"),
    ]
    return (
        make_flights(spokes + chain + diamond + edge_cases)
        + make_flights(diamond * 3, year=2020)
        + make_flights([("Q", "I")], year=None)
    )


def extract_routes(stages):
    return [
        route
        for route in select_columns(stages, ROUTE)
        if None not in route and route[0] != route[1]
    ]


def build_adjacency(edges, both_ways):
    neighbours = defaultdict(set)
    for origin, destination in edges:
        neighbours[origin].add(destination)
        if both_ways:
            neighbours[destination].add(origin)
    return dict(neighbours)


def search(neighbours, source):
    """Run a breadth-first search and return the distance and shortest-path count for each reachable airport."""
    distances = {source: 0}
    path_counts = Counter([source])
    queue = [source]
    for node in queue:
        for neighbour in neighbours.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distances, path_counts


def group_by_year(stages):
    stages_by_year = defaultdict(list)
    for row in stages:
        stages_by_year[row[YEAR]].append(row)
    return [(year, group) for year, group in stages_by_year.items() if year is not None]


def reference_components(stages):
    for year, group in group_by_year(stages):
        neighbours = build_adjacency(
            [route for route in select_columns(group, ROUTE) if None not in route],
            both_ways=True,
        )
        unvisited = set(neighbours)
        while unvisited:
            members = set(search(neighbours, unvisited.pop())[0])
            unvisited -= members
            yield from (
                (year, airport, min(members), len(members)) for airport in members
            )


def reference_reachability(stages):
    for year, group in group_by_year(stages):
        neighbours = build_adjacency(extract_routes(group), both_ways=False)
        for airport in neighbours:
            distances = [
                hops for hops in search(neighbours, airport)[0].values() if hops
            ]
            yield year, airport, distances.count(1), len(distances), sum(
                distances
            ) / len(distances), max(distances)


def reference_betweenness(stages):
    """Compute betweenness centrality by brute force: v is on a shortest s-t path if d(s, v) + d(v, t) = d(s, t)."""
    neighbours = build_adjacency(extract_routes(stages), both_ways=True)
    airports = list(neighbours)
    bfs_results = [search(neighbours, airport) for airport in airports]
    distances = np.array(
        [[hops.get(airport, np.nan) for airport in airports] for hops, _ in bfs_results]
    )
    path_counts = np.array(
        [[counts[airport] for airport in airports] for _, counts in bfs_results], float
    )
    for index, airport in enumerate(airports):
        is_candidate_pair = np.outer(distances[index], distances[index]) > 0
        on_path = is_candidate_pair & (
            distances[:, [index]] + distances[[index], :] == distances
        )
        yield airport, len(neighbours[airport]), (
            np.outer(path_counts[index], path_counts[index])[on_path]
            / path_counts[on_path]
        ).sum() / 2


def assert_pagerank(result, stages):
    flows = Counter()
    for origin, destination, passengers in select_columns(stages, [*ROUTE, PASSENGERS]):
        if None not in (origin, destination) and origin != destination:
            flows[origin, destination] += passengers or 0
    airports = sorted({endpoint for route in +flows for endpoint in route})
    scores = dict(rows(result))
    assert sorted(scores) == airports
    if airports:
        weights = np.array(
            [
                [max(flows[origin, destination], 0) for origin in airports]
                for destination in airports
            ],
            float,
        )
        weights[:, weights.sum(0) == 0] = 1
        teleport = np.full(len(airports), 0.15 / len(airports))
        expected = np.linalg.solve(
            np.eye(len(airports)) - 0.85 * weights / weights.sum(0), teleport
        )
        assert [scores[airport] for airport in airports] == pytest.approx(
            expected, rel=1e-4
        )
        assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def modularity(routes, get_community):
    volumes = Counter(get_community(endpoint) for route in routes for endpoint in route)
    internal_edges = sum(
        get_community(origin) == get_community(destination)
        for origin, destination in routes
    )
    return internal_edges / len(routes) - sum(
        (volume / (2 * len(routes))) ** 2 for volume in volumes.values()
    )


def assert_communities(result, stages, airports):
    routes = extract_routes(stages)
    assert {airport: count for airport, count, _ in result} == Counter(
        endpoint for route in routes for endpoint in route
    )
    community = {airport: label for airport, _, label in result}
    internal_neighbours = build_adjacency(
        [route for route in routes if community[route[0]] == community[route[1]]],
        both_ways=True,
    )
    for label in set(community.values()):
        members = {airport for airport in community if community[airport] == label}
        assert (
            label == min(members)
            and set(search(internal_neighbours, label)[0]) == members
        )
    if routes:
        regions = dict(select_columns(airports, [AIRPORT_CODE, REGION]))
        assert (
            modularity(routes, community.get) >= modularity(routes, regions.get) - 1e-12
        )


def test_components_match_reference(spark, data_dir):
    assert_same_rows(
        rows(queries.network_components(spark, data_dir)),
        reference_components(read_commercial_stages(data_dir)),
    )


def test_components_of_long_chains(spark, like_a_cluster):
    sorted_chain = [(f"O{i:03}", f"O{i + 1:03}") for i in range(200)]
    stages = make_mixed_network() + make_flights(
        make_chain_edges("L", 200) + sorted_chain
    )
    assert_same_rows(
        rows(components.compute_yearly_components(make_df(spark, stages))),
        reference_components(stages),
    )


def test_reachability_matches_reference(spark, data_dir):
    assert_same_rows(
        rows(queries.airport_reach(spark, data_dir)),
        reference_reachability(read_commercial_stages(data_dir)),
    )


def test_betweenness_matches_reference(spark, data_dir):
    assert_same_rows(
        rows(queries.airport_betweenness(spark, data_dir)),
        reference_betweenness(read_commercial_stages(data_dir)),
    )


@pytest.mark.parametrize(
    "stages",
    [make_mixed_network(), make_flights([("A", "B")]), []],
    ids=["tangle", "pair", "nothing"],
)
def test_batched_searches_match_reference(spark, stages, either_size):
    reachability = paths.compute_reachability(make_df(spark, stages), 70)
    betweenness = paths.compute_betweenness(make_df(spark, stages), 70)
    assert [dtype for _, dtype in reachability.dtypes] == [
        "int",
        "string",
        "bigint",
        "bigint",
        "double",
        "int",
    ]
    assert_same_rows(rows(reachability), reference_reachability(stages))
    assert_same_rows(rows(betweenness), reference_betweenness(stages))


def test_searches_have_no_depth_limit(spark):
    stages = make_flights(make_chain_edges("L", 300))
    assert_same_rows(
        rows(paths.compute_reachability(make_df(spark, stages))),
        reference_reachability(stages),
    )
    assert_same_rows(
        rows(paths.compute_betweenness(make_df(spark, stages))),
        reference_betweenness(stages),
    )


def test_pagerank_matches_reference(spark, data_dir):
    assert_pagerank(
        queries.airport_pagerank(spark, data_dir), read_commercial_stages(data_dir)
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [("A", "B")],
        [("A", "B"), ("B", "A")],
        [(f"S{n}", "R0") for n in range(300)]
        + [(f"R{n}", f"R{(n + 1) % 30}") for n in range(30)],
    ],
    ids=["dead end", "island", "one-way ring"],
)
def test_pagerank_handles_dangling_nodes_and_cycles(spark, pairs):
    stages = (
        make_flights(pairs)
        + make_flights([("A", "NOBODY")], passengers=0)
        + make_flights([("A", "REFUNDED")], passengers=-5)
    )
    assert_pagerank(pagerank.pagerank(make_df(spark, stages)), stages)


def test_communities_are_connected_and_meet_region_baseline(spark, data_dir):
    result = rows(queries.airport_communities(spark, data_dir))
    assert_communities(
        result,
        read_commercial_stages(data_dir),
        read_table_records(data_dir, "airports"),
    )


def test_community_detection_recovers_cliques_and_is_independent_of_partitioning(
    spark, awkward_dir
):
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "ABCD"]
    bridges = [(left[5], right[0]) for left, right in itertools.pairwise(cliques)]
    stages = make_flights(
        [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
        + bridges
    )
    empty_airports = make_df(spark, [], "airports")
    result = communities.detect_communities(make_df(spark, stages), empty_airports)
    expected = {airport: clique[0] for clique in cliques for airport in clique}
    assert dict(rows(result, "aeroporto", "community")) == expected

    edge_case_stages = load_clean(spark, awkward_dir)
    assert_same_rows(
        *(
            rows(communities.detect_communities(df, empty_airports))
            for df in (edge_case_stages, edge_case_stages.repartition(5))
        )
    )


def test_modularity_meets_region_baseline_with_early_stopping(spark):
    ring = [(f"R{i:02}", f"R{(i + 1) % 36:02}") for i in range(36)]
    airports = [{AIRPORT_CODE: f"R{i:02}", REGION: str(i // 6)} for i in range(36)]
    result = communities.detect_communities(
        make_df(spark, make_flights(ring)),
        make_df(spark, airports, "airports"),
        min_gain=1,
    )
    assert_communities(rows(result), make_flights(ring), airports)


@pytest.mark.parametrize("length", [1, 2, 4, 5, 17, 150])
def test_resolves_takeover_chains_and_cycles_of_any_length(spark, length):
    edges = make_chain_edges("T", length + 1)
    last_node = edges[-1][1]
    cycle_start = edges[length // 2][0]
    for back_edges, final_owner in [
        ([], last_node),
        (
            [(last_node, cycle_start)],
            min(code for edge in edges[length // 2 :] for code in edge),
        ),
    ]:
        airlines = make_df(
            spark,
            [
                {AIRLINE: code, SUCCESSOR: successor}
                for code, successor in edges + back_edges
            ],
            "airlines",
        )
        assert_same_rows(
            rows(takeovers.resolve_final_owners(airlines)),
            [(code, final_owner) for code, _ in edges + back_edges],
        )
