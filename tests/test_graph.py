"""Test graph algorithms against breadth-first search on topologies that break naive iteration."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import cache

import pytest

from rulefold.operators import graph
from rulefold.operators.graph import shortest_paths
from rulefold.session import materialize
from tests.support import make_df, collect_row_counts

_rng = random.Random(7)
_shuffled_nodes = _rng.sample(range(200), 200)


def make_chain_edges(nodes):
    return list(zip(nodes, nodes[1:]))


EDGE_LISTS = {
    "tangle": [(_rng.randrange(70), _rng.randrange(70)) for _ in range(95)],
    "long chain": make_chain_edges([0, *range(199, 0, -1)])
    + [(n, 500) for n in range(0, 200, 3)],
    "long loop with tails": make_chain_edges(
        [*_shuffled_nodes[:150], _shuffled_nodes[40]]
    )
    + make_chain_edges(_shuffled_nodes[149:]),
    "loops in a row": make_chain_edges(_shuffled_nodes[:40])
    + [(_shuffled_nodes[n + 2], _shuffled_nodes[n]) for n in range(0, 36, 5)],
}
GRAPHS = {
    name: {(f"{a:03}", f"{b:03}") for a, b in edges}
    for name, edges in EDGE_LISTS.items()
}
TARGETS = ["001", "030"]

# Traversing one of the long chains one edge at a time would exceed this limit.
MAX_STEPS = 100

pytestmark = pytest.mark.parametrize("shape", GRAPHS)


def paths_to_targets(edges_df):
    return graph.shortest_paths_to(
        edges_df, make_df(edges_df.sparkSession, "target", *zip(TARGETS))
    )


@pytest.fixture(scope="module")
def found(spark):
    """Run all algorithms concurrently and yield a lookup of result rows by algorithm and shape."""
    materialize_calls = ContextVar("steps")

    def materialize_and_count(df):
        materialize_calls.get().append(1)
        return materialize(df)

    def run_algorithm(algorithm, shape):
        materialize_calls.set([])
        row_counts = collect_row_counts(
            algorithm(make_df(spark, "source target", *GRAPHS[shape]))
        )
        assert len(materialize_calls.get()) < MAX_STEPS and set(
            row_counts.values()
        ) <= {1}
        return set(row_counts)

    algorithms = [graph.loops, paths_to_targets, shortest_paths]
    algorithms += [graph.connected_components, graph.heights]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(graph, "materialize", materialize_and_count)
        # No other algorithm may fall back to all-pairs shortest paths, regardless of graph depth.
        patch.delattr(graph, "shortest_paths")
        futures = {
            (algo, shape): pool.submit(run_algorithm, algo, shape)
            for algo in algorithms
            for shape in GRAPHS
        }
        yield lambda algorithm, shape: futures[algorithm, shape].result()


def reference_depths(edges):
    adjacency = {}
    for a, b in edges:
        adjacency.setdefault(a, set()).add(b)
    depths = {}
    for start, frontier in adjacency.items():
        depth = 1
        while frontier:
            depths |= {(start, node): depth for node in frontier}
            frontier = {
                n
                for node in frontier
                for n in adjacency.get(node, ())
                if (start, n) not in depths
            }
            depth += 1
    return depths


def min_neighbor_pairs(pairs):
    return set(dict(sorted(pairs, reverse=True)).items())


def test_shortest_paths(found, shape):
    expected_paths = {
        (*pair, depth) for pair, depth in reference_depths(GRAPHS[shape]).items()
    }
    assert found(shortest_paths, shape) == expected_paths
    assert found(paths_to_targets, shape) == {
        path for path in expected_paths if path[1] in TARGETS
    }


def test_cycle_detection(found, shape):
    depths = reference_depths(GRAPHS[shape])
    mutually_reachable = [(a, b) for a, b in depths if (b, a) in depths]
    assert found(graph.loops, shape) == min_neighbor_pairs(mutually_reachable)


def test_connected_components(found, shape):
    undirected_edges = {
        pair for a, b in GRAPHS[shape] if a != b for pair in ((a, b), (b, a))
    }
    assert found(graph.connected_components, shape) == min_neighbor_pairs(
        reference_depths(undirected_edges)
    )


def test_heights(found, shape):
    edges = GRAPHS[shape]
    depths = reference_depths(edges)
    nodes_reaching_cycle = {a for a, b in depths if (b, b) in depths}

    @cache
    def compute_height(node):
        return max((1 + compute_height(b) for a, b in edges if a == node), default=0)

    expected = {
        (a, None if a in nodes_reaching_cycle else compute_height(a)) for a, _ in edges
    }
    assert found(graph.heights, shape) == expected
