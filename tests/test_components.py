"""Check that large components are contracted early and partial contraction gives the same result."""

import itertools
import random

import pytest

from tallyloom.operators import components
from tallyloom.sources.tables import from_rows
from tests.brute_force import find_reachable_nodes
from tests.comparing import assert_same_rows

EDGE_SCHEMA = "src string, dst string"


def reference_components(edges):
    nodes = {node for edge in edges for node in edge} - {None}
    adjacency = {
        node: [v for u, v in edges if u == node and v is not None] for node in nodes
    }
    undirected = {
        u: [*adjacency[u], *(v for v in nodes if u in adjacency[v])] for u in nodes
    }
    reachable = {node: find_reachable_nodes(adjacency, node) for node in nodes}
    rows = []
    for node in nodes:
        wcc = find_reachable_nodes(undirected, node)
        scc = {other for other in reachable[node] if node in reachable[other]}
        is_spider_trap = bool(adjacency[node]) and scc == reachable[node]
        rows.append((node, min(wcc), len(wcc), min(scc), len(scc), is_spider_trap))
    return rows


def test_iterations_exclude_edges_within_large_components(spark, monkeypatch):
    edge_counts = []

    def record_edge_counts(find_roots):
        def wrapper(edges_df):
            edge_counts.append(edges_df.count())
            return find_roots(edges_df)

        return wrapper

    for name in ("strong_roots", "component_roots"):
        monkeypatch.setattr(
            components, name, record_edge_counts(getattr(components, name))
        )
    size = 2_000
    edges = [("a0", "b0")] + [
        (f"{component}{n}", f"{component}{(8 * n + offset) % size}")
        for component in "ab"
        for n in range(size)
        for offset in range(8)
    ]
    edges += [
        (f"{component}{n}", f"{component}7")
        for component in "ab"
        for n in range(0, size, 10)
    ]
    expected = [
        (f"{component}{n}", "a0", 2 * size, f"{component}0", size, component == "b")
        for component in "ab"
        for n in range(size)
    ]
    assert_same_rows(
        components.connected_components(from_rows(spark, edges, EDGE_SCHEMA)), expected
    )
    assert sum(edge_counts) < len(edges) / 20


def test_cycle_with_branches_does_not_need_one_iteration_per_edge(spark, monkeypatch):
    original_stage = components.stage
    call_counter = itertools.count(1)
    size = 100

    def stage_with_call_limit(df):
        assert next(call_counter) < size / 2
        return original_stage(df)

    monkeypatch.setattr(components, "stage", stage_with_call_limit)
    cycle_nodes = random.Random(2).sample(range(size, 2 * size), size)
    cycle_edges = list(zip(cycle_nodes, [*cycle_nodes[1:], cycle_nodes[0]]))
    branch_edges = [(n, size + n) for n in range(size)]
    roots_df = components.strong_roots(
        from_rows(spark, cycle_edges + branch_edges, "src long, dst long")
    )
    assert_same_rows(
        roots_df.filter("node != root"), [(size + n, size) for n in range(1, size)]
    )


@pytest.mark.parametrize("hops", [2, 24])
def test_components_are_independent_of_pivot_hop_limit(
    spark, as_if_large, monkeypatch, hops
):
    monkeypatch.setattr(components, "NODES_PER_PIVOT", 8)
    monkeypatch.setattr(components, "MAX_PIVOT_HOPS", hops)
    rng = random.Random(5)
    edges = [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(100)]
    clique = [(f"c{u}", f"c{v}") for u in range(5) for v in range(5) if u != v]
    edges += [
        *clique,
        *clique,
        ("3", "c0"),
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
        ("alone", None),
    ]
    result_df = components.connected_components(from_rows(spark, edges, EDGE_SCHEMA))
    assert_same_rows(result_df, reference_components(edges))


@pytest.mark.parametrize("edges", [[], [("9", "10"), ("8", "10"), ("alone", None)]])
def test_handles_graph_without_pivots(spark, edges):
    result_df = components.connected_components(from_rows(spark, edges, EDGE_SCHEMA))
    assert_same_rows(result_df, reference_components(edges))
