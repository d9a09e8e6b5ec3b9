"""Compare graph algorithms with brute force on small graphs with hubs, self-loops and isolated vertices."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from ledgersift.graph import (
    communities,
    components,
    cycles,
    links,
    patterns,
    queries,
    rank,
    reach,
)
from ledgersift.graph.network import Network
from ledgersift.operators.frames import literal_frame
from tests.bank import customer, frame, make_two_hub_edges
from tests.support import collect_as_map, spy, tuples, values


def random_graph(seed, size=40, ordinary=45):
    """Return account IDs and edges of a sparse graph with three overlapping hubs, a self-loop and isolated accounts."""
    rng = random.Random(seed)
    account_ids = [f"a{n:02d}" for n in range(size)]
    linked_ids = rng.sample(account_ids, size - 3)
    edges = {(rng.choice(linked_ids), rng.choice(linked_ids)) for _ in range(ordinary)}
    for hub in linked_ids[:3]:
        edges |= {(hub, dst) for dst in rng.sample(linked_ids, 7)}
        edges |= {(src, hub) for src in rng.sample(linked_ids, 7)}
    return account_ids, sorted(
        edges | {(linked_ids[0], linked_ids[1]), (linked_ids[5], linked_ids[5])}
    )


def amount(edge):
    return 1 + sum(map(ord, "".join(edge))) % 50 + 0.25


def transfers(spark, edges, flagged_edges=()):
    rows = [(*edge, amount(edge), 2, int(edge in flagged_edges)) for edge in edges]
    schema = "src string, dst string, total_amount double, txn_count long, has_flagged_txn int"
    return literal_frame(spark, rows, schema)


def star_graph(spark, spokes):
    """Build edges between hub "0" and accounts "1" to `spokes`: inbound from odd IDs, outbound to even IDs."""
    edges = spark.range(1, spokes + 1).selectExpr(
        "string(id * (id % 2)) AS src", "string(id * (1 - id % 2)) AS dst"
    )
    return edges.selectExpr(
        "*", "1D AS total_amount", "1L AS txn_count", "0 AS has_flagged_txn"
    )


def accounts(spark, account_ids):
    return literal_frame(
        spark, [(account_id,) for account_id in account_ids], "account_id string"
    )


def network(spark, account_ids, edges, flagged_edges=()):
    return Network.of(
        accounts(spark, account_ids), transfers(spark, edges, flagged_edges)
    )


def successors(edges, both_ways=False):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            if both_ways:
                adjacency[dst].add(src)
    return adjacency


def shortest_paths(adjacency, source, max_edges=1000):
    """Return all shortest paths from `source`, keyed by destination account."""
    paths_by_dst, frontier = {}, {source: [(source,)]}
    while frontier and max_edges >= 0:
        paths_by_dst |= frontier
        next_frontier = defaultdict(list)
        for path in itertools.chain(*frontier.values()):
            for neighbour in adjacency[path[-1]] - paths_by_dst.keys():
                next_frontier[neighbour].append((*path, neighbour))
        frontier, max_edges = next_frontier, max_edges - 1
    return paths_by_dst


def brute_force_betweenness(vertices, edges, max_edges):
    scores = dict.fromkeys(vertices, 0.0)
    adjacency = successors(edges)
    for source in vertices:
        for paths in shortest_paths(adjacency, source, max_edges).values():
            for intermediate in itertools.chain(*(path[1:-1] for path in paths)):
                scores[intermediate] += 1 / len(paths)
    return scores


def modularity(edges, community):
    neighbours = successors(edges, both_ways=True)
    pairs = [(community[a], community[b]) for a in neighbours for b in neighbours[a]]
    volumes = Counter(a for a, _ in pairs)
    return sum(a == b for a, b in pairs) / len(pairs) - sum(
        (volume / len(pairs)) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_match_brute_force(spark, seed):
    vertices, edges = random_graph(seed)
    adjacency, paths, expected = (
        successors(edges),
        [(vertex,) for vertex in vertices],
        [],
    )
    for _ in range(5):
        paths = [
            (*p, dst)
            for p in paths
            for dst in adjacency[p[-1]]
            if dst > p[0] and dst not in p
        ]
        for ring in (p for p in paths if len(p) > 2 and p[0] in adjacency[p[-1]]):
            total = sum(map(amount, itertools.pairwise((*ring, ring[0]))))
            expected.append((">".join(ring), len(ring), total, 2 * len(ring)))
    assert {length for _, length, *_ in expected} == {3, 4, 5, 6}
    assert tuples(cycles.find_rings(transfers(spark, edges), max_length=6)) == sorted(
        expected
    )


def test_ring_variants_differ_on_direction_and_self_loops(spark):
    edges = transfers(spark, ["12", "23", "31", "46", "65", "54", "78", "87", "77"])
    assert tuples(
        cycles.find_ascending_rings(edges, 3), "node_1", "node_2", "node_3"
    ) == [("1", "2", "3")]
    rotations = [
        "".join(path) for path in tuples(cycles.find_three_hop_rotations(edges))
    ]
    assert rotations == ["123", "231", "312", "465", "546", "654", "787"]


def test_ring_search_does_not_cross_join_hub_senders_and_recipients(spark):
    edges = star_graph(spark, 60_000).union(transfers(spark, [("2", "1")]))
    assert values(cycles.find_rings(edges), "ring") == ["0>2>1"]


def test_ring_search_between_two_hubs_is_linear(spark, monkeypatch):
    edges = make_two_hub_edges(1000)
    searches = spy(monkeypatch, cycles, "descending_steps")
    assert cycles.find_rings(transfers(spark, edges)).count() == 0
    assert sum(step.count() for steps in searches for step in steps.values()) <= len(
        edges
    )


def test_intermediary_requires_minimum_in_and_out_degree(spark):
    edges = transfers(
        spark, ["ah", "bh", "hh", "hx", "hy", "ag", "bg", "cg", "gx", "gy"]
    )
    assert tuples(patterns.find_intermediary_hubs(edges)) == [("h", 3, 3)]


@pytest.mark.parametrize(("seed", "hub_degree"), [(1, 1000), (1, 10), (2, 4)])
def test_neighbourhood_sizes_match_brute_force(spark, seed, hub_degree):
    vertices, edges = random_graph(seed, size=70, ordinary=50)
    expected = {}
    for source in vertices:
        trails, reachable = [(source, ())], set()
        for _ in range(3):
            trails = [
                (e[e[0] == v], (*used, e))
                for v, used in trails
                for e in edges
                if v in e and e not in used
            ]
            reachable |= {end for end, _ in trails}
        expected[source] = len(reachable)
    graph = network(spark, vertices, edges)
    sizes = reach.compute_neighbourhood_sizes(graph, hub_degree)
    assert collect_as_map(graph.named(sizes), "account_id", "size") == expected


def test_weighted_pagerank_matches_brute_force_on_partitioned_edges(
    spark, without_broadcast
):
    vertices, edges = random_graph(4)
    adjacency, scores = successors(edges), dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(4):
        contributions = Counter()
        for src in vertices:
            weights = {
                dst: amount((src, dst)) for dst in adjacency[src]
            } or dict.fromkeys(vertices, 1)
            contributions.update(
                {
                    dst: scores[src] * weight / sum(weights.values())
                    for dst, weight in weights.items()
                }
            )
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * contributions[vertex]
            for vertex in vertices
        }
    assert dict(
        tuples(
            rank.compute_weighted_pagerank(
                network(spark, vertices, edges), iterations=4
            )
        )
    ) == pytest.approx(scores)


def test_exposure_matches_brute_force_on_partitioned_edges(spark, without_broadcast):
    vertices, edges = random_graph(5)
    flagged_edges, nearest = edges[::40], {}
    for source in itertools.chain(*flagged_edges):
        for vertex, paths in shortest_paths(successors(edges), source).items():
            nearest[vertex] = min(
                nearest.get(vertex, (len(vertices), "")), (len(paths[0]) - 1, source)
            )
    exposure = components.compute_flagged_exposure(
        network(spark, vertices, edges, flagged_edges)
    )
    assert tuples(exposure) == sorted(
        (vertex, *hops_and_source) for vertex, hops_and_source in nearest.items()
    )


def test_connected_components_merge_long_chains_across_partitions(spark):
    chain = [f"n{n:03d}" for n in random.Random(6).sample(range(300), 300)]
    edges = [
        *itertools.pairwise(chain[:200]),
        *itertools.pairwise(chain[200:]),
        ("loop", "loop"),
    ]
    vertices_by_label = defaultdict(set)
    for vertex, label in tuples(
        components.connected_components(transfers(spark, edges), chunk_edges=40)
    ):
        vertices_by_label[label].add(vertex)
    assert sorted(vertices_by_label.values(), key=len) == [
        set(chain[200:]),
        set(chain[:200]),
    ]


def test_connected_components_raise_when_not_converged(spark):
    chain = transfers(spark, list(itertools.pairwise(map(str, range(200)))))
    with pytest.raises(RuntimeError):
        components.connected_components(chain, chunk_edges=4, max_steps=1)


def test_community_detection_recovers_loosely_connected_cliques(spark):
    cliques = [[f"{group}{n}" for n in range(6)] for group in "abcd"]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [("a5", "b5"), ("b4", "c4"), ("c3", "d3"), ("loner", "loner")]
    actual = communities.detect_communities(
        network(spark, [*itertools.chain(*cliques), "loner"], edges)
    )
    assert tuples(actual) == [
        (v, clique[0], 6) for clique in cliques for v in clique
    ] + [("loner", "loner", 1)]


def test_sample_data_communities_have_high_modularity(spark, small):
    edges = tuples(queries.graph_transfer_edges(spark, small), "src", "dst")
    assert (
        modularity(
            edges,
            collect_as_map(
                queries.transfer_communities(spark, small), "account_id", "community_id"
            ),
        )
        > 0.7
    )


def test_estimated_neighbourhood_sizes_are_within_tolerance(spark, small):
    neighbours = successors(
        tuples(queries.graph_transfer_edges(spark, small), "src", "dst"), both_ways=True
    )
    for account_id, degree, estimate in tuples(
        queries.approx_neighbourhood_sizes(spark, small)
    ):
        assert degree == len(neighbours[account_id]) <= estimate
        assert estimate == pytest.approx(
            len(shortest_paths(neighbours, account_id, 3)) - 1, rel=0.1
        )


@pytest.mark.parametrize(("min_shared", "wide"), [(1, 1), (3, 1), (3, 6)])
def test_merchant_overlap_matches_brute_force(spark, min_shared, wide):
    rng = random.Random(7)
    payers = {
        f"m{n:02d}": {f"a{rng.randrange(25)}" for _ in range(n % 9)} | {"pooled"}
        for n in range(30)
    }
    rows = [(m, payer) for m in payers for payer in payers[m]] * 2 + [
        (None, "a1"),
        ("unknown", "pooled"),
    ]
    expected = [
        (
            a,
            b,
            len(payers[a] & payers[b]),
            len(payers[a]),
            len(payers[b]),
            len(payers[a] & payers[b]) / len(union),
        )
        for a, b in itertools.combinations(payers, 2)
        if len(payers[a] & payers[b]) >= min_shared and (union := payers[a] | payers[b])
    ]
    txns = literal_frame(spark, rows, "merchant_id string, from_account_id string")
    merchants = literal_frame(spark, [(m,) for m in payers], "merchant_id string")
    assert tuples(links.merchant_overlap(txns, merchants, min_shared, wide)) == expected


def test_shared_attribute_edges_exclude_high_frequency_values(spark):
    customers = [customer(f"ten{n}", email=f"{n}@ten.example") for n in range(10)]
    customers += [
        customer(f"eleven{n}", email=f"{n}@eleven.example", phone="n/a")
        for n in range(11)
    ]
    customers.append(customer("x", email="x@Both.example ", phone="+44 (1) 2"))
    customers.append(customer("y", email="y@both.example", phone="4412"))
    edges = links.shared_attribute_edges(frame(spark, "dim_customer", customers))
    assert Counter(values(edges, "shared_value")) == {
        "ten.example": 45,
        "both.example": 1,
        "4412": 1,
    }
