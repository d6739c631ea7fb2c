"""Tests for graph jobs that cannot be expressed in SQL, and for graph file I/O."""

import random

import pytest

from tallyloom import Inputs
from tallyloom.operators import pagerank as ranking
from tallyloom.operators.graph import prepared
from tallyloom.operators.paths import find_roots_and_depths
from tallyloom.plans import graph
from tallyloom.sources.batch_table import BatchTable
from tallyloom.sources.tables import from_rows
from tallyloom.streaming.backfill_sql import LINK_DEGREES_SQL
from tests import brute_force, odd_tables
from tests.building import read_part_lines, make_numbered_rows, read_run_report
from tests.comparing import assert_matches_sql, assert_same_rows


def test_pagerank_single_iteration_from_text_file(spark, tmp_path):
    (tmp_path / "graph.txt").write_text("a b c\nb c\nc a d\nd\n")
    source = Inputs(adjacency=str(tmp_path / "graph.txt"))
    graph.pagerank(
        spark, source, output=str(tmp_path / "out"), iterations=1, dangling="all"
    )
    header, *rows = (line.split(",") for line in read_part_lines(tmp_path / "out"))
    assert header == ["node_id", "pagerank_score"]
    assert [node for node, _ in rows] == ["c", "a", "b", "d"]
    assert [float(score) for _, score in rows] == pytest.approx(
        [0.409375] + [0.196875] * 3
    )


@pytest.mark.parametrize("targets_per_line", [None, 3])
def test_adjacency_list_round_trip_preserves_edges(
    spark, odd, as_if_large, tmp_path, targets_per_line
):
    options = {"output": str(tmp_path), "targets_per_line": targets_per_line}
    returned_lines = [
        row.line
        for row in graph.edge_list_to_adjacency(spark, odd, **options).collect()
    ]
    if targets_per_line:
        assert max(len(line.split()) for line in read_part_lines(tmp_path)) == 4
    else:
        assert sorted(read_part_lines(tmp_path)) == sorted(returned_lines)
    degrees_df = graph.graph_degrees(spark, Inputs(adjacency=str(tmp_path)))
    assert_matches_sql(degrees_df.drop("listed", "dead_end"), LINK_DEGREES_SQL, odd)


def test_high_degree_node_is_written_as_single_line(spark, tables, tmp_path):
    data_dir = tables(peer_edges=[("hub", str(n), None) for n in range(100_001)])
    graph.edge_list_to_adjacency(spark, data_dir, output=str(tmp_path))
    assert len(read_part_lines(tmp_path)) == 100_002


def test_unknown_sources_and_empty_sets_are_reported(spark, odd, tmp_path, caplog):
    graph.personalized_pagerank_sets(spark, odd, output=str(tmp_path), iterations=0)
    assert "3 sources are not in the graph" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/_report/unknown_sources").count() == 3
    assert_same_rows(spark.read.parquet(f"{tmp_path}/_report/empty_sets"), [("gone",)])


def test_graph_ranking_run_writes_adjacency_list_and_counts(spark, tables, tmp_path):
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("", "c")]
    data_dir = tables(peer_edges=[(*edge, None) for edge in edges])
    graph.graph_ranking_run(spark, data_dir, output=str(tmp_path), iterations=1)
    assert read_part_lines(tmp_path / "adjacency") == ["a b c"]
    assert read_run_report(tmp_path) == {"nodes": 3, "links": 2, "skipped_rows": 1}


def test_components_match_brute_force_traversal(spark, tables):
    rng = random.Random(3)
    lines = [f"{rng.randrange(60)} {rng.randrange(60)}" for _ in range(75)]
    cycle_lines = [f"r{n} r{(n + 1) % 40}" for n in range(40)]
    data_dir = tables(
        peer_adjacency=make_numbered_rows(
            [*lines, *cycle_lines, "7 r0", "self self", "alone", None]
        )
    )
    adjacency = brute_force.read_out_links(data_dir)
    undirected = {
        u: [*adjacency[u], *(v for v in adjacency if u in adjacency[v])]
        for u in adjacency
    }
    reachable = {
        node: brute_force.find_reachable_nodes(adjacency, node) for node in adjacency
    }
    expected = []
    for node in adjacency:
        wcc = brute_force.find_reachable_nodes(undirected, node)
        scc = {other for other in reachable[node] if node in reachable[other]}
        is_spider_trap = bool(adjacency[node]) and scc == reachable[node]
        expected.append((node, min(wcc), len(wcc), min(scc), len(scc), is_spider_trap))
    assert_same_rows(graph.graph_components(spark, data_dir), expected)


def test_forward_push_stays_local_to_sources(spark):
    # The source has 200,000 edges, all self-loops except one that leads to a 100,000-node tree.
    source_edges_df = spark.range(200_000).selectExpr(
        "'source' as src", "if(id = 0, '0', 'source') as dst"
    )
    tree_edges_df = spark.range(1, 100_000).selectExpr(
        "string((id - 1) div 10)", "string(id)"
    )
    with prepared(source_edges_df.union(tree_edges_df)) as large_graph:
        scores_df = ranking.forward_push(
            large_graph,
            ranking.build_personalized_restart(large_graph, ["source"]),
            0.001,
            0.5,
        )
        assert scores_df.count() < large_graph.n_nodes / 1_000
    assert dict(scores_df.collect())["source"] == pytest.approx(1, abs=0.001)


def assert_converged(result_df, data_dir):
    adjacency = brute_force.read_out_links(data_dir)
    exact_ranks = brute_force.stationary_ranks(adjacency, list(adjacency))
    assert dict(result_df.collect()) == pytest.approx(exact_ranks, rel=0.001)


def test_pagerank_converges_to_stationary_distribution(spark, small):
    assert_converged(graph.pagerank_converged(spark, small), small)


def test_interrupted_pagerank_resumes_from_checkpoint(
    spark, odd, tmp_path, monkeypatch
):
    attempted_batches = []
    original_write = BatchTable.write

    def fail_on_third_write(table, rows, batch):
        attempted_batches.append(batch)
        if len(attempted_batches) == 3:
            raise InterruptedError
        original_write(table, rows, batch)

    monkeypatch.setattr(BatchTable, "write", fail_on_third_write)
    with pytest.raises(InterruptedError):
        graph.pagerank_converged(spark, odd, progress=str(tmp_path))
    assert_converged(graph.pagerank_converged(spark, odd, progress=str(tmp_path)), odd)
    assert attempted_batches[:4] == [0, 1, 2, 2]


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_approx_personalized_pagerank_is_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_ranks = brute_force.stationary_ranks(
        brute_force.read_out_links(folder), graph.DEFAULT_SOURCES
    )
    approx_ranks = dict(graph.approx_personalized_pagerank(spark, folder).collect())
    assert approx_ranks.keys() >= {
        node for node, score in exact_ranks.items() if score >= 0.001
    }
    assert min(exact_ranks[node] for node in approx_ranks) >= 0.0002
    assert approx_ranks == pytest.approx(
        {node: exact_ranks[node] for node in approx_ranks}, abs=0.0004
    )


def test_rejects_invalid_pagerank_options(spark, odd):
    with pytest.raises(ValueError, match="dangling"):
        graph.pagerank(spark, odd, dangling="some")
    with pytest.raises(ValueError, match="at least one source"):
        ranking.build_personalized_restart(None, [])


def test_shortest_distances_match_bellman_ford(spark, tables, as_if_large):
    extra_lines = [
        "20 t0",
        *(f"t{n} t{n + 1} t0" for n in range(9)),
        "0 tie",
        "2054 tie",
    ]
    data_dir = tables(
        peer_adjacency=make_numbered_rows(odd_tables.ADJACENCY + extra_lines)
    )
    adjacency = brute_force.read_out_links(data_dir)
    nearest_source = {
        node: (0, node) for node in graph.DEFAULT_SOURCES if node in adjacency
    }
    for _ in adjacency:
        for node, (hops, source) in list(nearest_source.items()):
            for target in adjacency[node]:
                nearest_source[target] = min(
                    nearest_source.get(target, (hops + 1, source)), (hops + 1, source)
                )
    expected = [(node, *nearest_source.get(node, (None, None))) for node in adjacency]
    assert_same_rows(graph.source_reach(spark, data_dir), expected)


def test_finds_depths_in_long_chain_and_wide_tree(spark):
    forest_df = spark.range(6_000).selectExpr(
        "id as node",
        "case when id >= 5000 then 17 when id > 0 then id - 1 end as parent",
    )
    expected = [(node, 0, node if node < 5_000 else 18) for node in range(6_000)]
    assert_same_rows(find_roots_and_depths(forest_df), expected)


def test_rejects_cyclic_parent_pointers(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_roots_and_depths(
            from_rows(spark, [(1, 2), (2, 1)], "node int, parent int")
        )
