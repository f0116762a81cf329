"""Test the graph algorithms against a reference breadth-first search."""

from collections import defaultdict, deque
from itertools import pairwise
from random import Random

import pytest

from firmlake.graph.components import connected_components
from firmlake.graph.cycles import find_cycles
from firmlake.graph.roots import compute_root_distances
from firmlake.storage.scratch import Scratch
from tests.compare import assert_rows_equal
from tests.tables import make_df


def chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{i:04d}" for i in range(length)))


def cycle_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return [
        *chain_edges(prefix, length),
        (f"{prefix}{length - 1:04d}", f"{prefix}0000"),
    ]


def mixed_graph_edges() -> list[tuple[str, str]]:
    rng = Random(5)
    edges = [(str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(75)]
    bridged_cycles = [
        *cycle_edges("a", 3),
        ("a0001", "bridge"),
        ("bridge", "b0000"),
        *cycle_edges("b", 2),
    ]
    shortcut = [
        *chain_edges("c", 9),
        ("c0000", "c0006"),
        ("é", "c0003"),
        ("é", "c0003"),
    ]
    hub = [("hub", f"leaf{i}") for i in range(50)]
    return [*edges, *bridged_cycles, *shortcut, *hub, ("self", "self")]


GRAPHS = {
    "empty": [],
    "tangled": mixed_graph_edges(),
    "long": [*chain_edges("c", 300), *cycle_edges("r", 200)],
}


def shortest_distances(edges) -> dict[str, dict[str, int]]:
    """Return the shortest distance from each node to every node reachable from it."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    result = {node: {node: 0} for edge in edges if edge[0] != edge[1] for node in edge}
    for start, distances in result.items():
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for target in adjacency[node]:
                if target not in distances:
                    distances[target] = distances[node] + 1
                    queue.append(target)
    return result


@pytest.fixture(params=GRAPHS)
def edges(request, monkeypatch):
    """Yield each graph, and fail the test if it needs one iteration per edge of a long chain."""
    store_calls, original_store = [], Scratch.store
    monkeypatch.setattr(
        Scratch, "store", lambda *args: store_calls.append(1) or original_store(*args)
    )
    yield GRAPHS[request.param]
    assert len(store_calls) < 50


def edges_to_df(spark, edges):
    return make_df(spark, "source STRING, target STRING", edges)


def test_connected_components(spark, edges):
    distances = shortest_distances(
        [*edges, *((target, source) for source, target in edges)]
    )
    expected = [
        (node, min(members), len(members)) for node, members in distances.items()
    ]
    assert_rows_equal(connected_components(edges_to_df(spark, edges)), expected)


def test_cycles(spark, edges):
    distances = shortest_distances(edges)
    components = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in distances
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert_rows_equal(find_cycles(edges_to_df(spark, edges)), expected)


def test_root_distances(spark, edges):
    distances = shortest_distances(edges)
    roots = distances.keys() - {target for source, target in edges if source != target}
    expected = [
        (node, root, hops)
        for root in roots
        for node, hops in distances[root].items()
        if hops
    ]
    assert_rows_equal(compute_root_distances(edges_to_df(spark, edges)), expected)
