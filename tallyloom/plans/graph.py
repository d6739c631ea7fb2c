"""Analyze, merge and rank a directed graph.

The graph is read from adjacency lines ``u v1 v2 ...``. Node IDs are strings, lines for the same
node are merged, and duplicate edges and self-loops are kept. A later crawl is read as an edge list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, row_number

from tallyloom.concurrency import map_concurrently
from tallyloom.operators import pagerank as ranking
from tallyloom.operators.components import connected_components
from tallyloom.operators.graph import (
    Graph,
    adjacency_lines,
    degrees,
    prepared,
    merge_adjacency_parts,
)
from tallyloom.operators.ordering import top_per_group
from tallyloom.operators.pagerank import DAMPING, ITERATIONS
from tallyloom.operators.paths import find_nearest_sources
from tallyloom.operators.skew import with_group_total
from tallyloom.operators.upserts import LinkTable
from tallyloom.sources.adjacency import parse_adjacency, filter_valid_edges
from tallyloom.sources.inputs import Inputs, Source, load, repartition_if_small
from tallyloom.sources.reports import RunReport, write_report
from tallyloom.sources.text_files import write_lines
from tallyloom.workspace import new_staging_path, scratch, stage

__all__ = [
    "graph_degrees",
    "edge_list_to_adjacency",
    "graph_merge_crawl",
    "pagerank",
    "personalized_pagerank",
    "pagerank_all_nodes",
    "pagerank_mass_trace",
    "pagerank_converged",
    "pagerank_crawl_shift",
    "personalized_pagerank_sets",
    "approx_personalized_pagerank",
    "source_reach",
    "graph_components",
    "graph_ranking_run",
]

# Default source nodes for personalized PageRank.
DEFAULT_SOURCES = ("0", "24", "135", "2054", "1029")


def _load_edges(spark: SparkSession, source: Source) -> DataFrame:
    return parse_adjacency(repartition_if_small(load(spark, source, "peer_adjacency")))


def _load_crawl_edges(spark: SparkSession, source: Source) -> DataFrame:
    return filter_valid_edges(load(spark, source, "peer_edges"))


def graph_degrees(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each node's in-degree and out-degree, and flag dangling nodes (no outgoing edges)."""
    return degrees(_load_edges(spark, source))


def edge_list_to_adjacency(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    targets_per_line: int | None = None,
) -> DataFrame:
    """Write a crawl's distinct edges in the adjacency list format that the ranking jobs read.

    Each node gets one line. If a high-degree node would exceed the text reader's 2 GB line limit,
    set ``targets_per_line`` to split its targets across several lines in the output files.
    """
    parts = stage(adjacency_lines(_load_crawl_edges(spark, source), targets_per_line))
    lines = merge_adjacency_parts(parts)
    output_lines = (
        parts.selectExpr("node_id || targets as line") if targets_per_line else lines
    )
    write_lines(output_lines, "line", output or new_staging_path(spark, "adjacency"))
    return lines


def graph_merge_crawl(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert a later crawl into the link table, marking each edge as old, new or confirmed.

    The initial load from the adjacency lines is skipped if it has already been applied.
    """
    link_table = LinkTable(spark, output or new_staging_path(spark, "links"))
    link_table.apply_first(_load_edges(spark, source))
    link_table.apply(_load_crawl_edges(spark, source))
    return link_table.read()


def _write_top_ranks(ranks: DataFrame, top: int, name: str, output: str) -> DataFrame:
    top_nodes = ranks.orderBy(*ranking.rank_sort_keys()).limit(top)
    return write_report(top_nodes.withColumnRenamed("score", name), output)


@scratch()
def pagerank(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    top: int = 20,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    dangling: str = "unlisted",
) -> DataFrame:
    """Report the top nodes by PageRank.

    With ``dangling="unlisted"``, dangling mass is redistributed only from nodes without their own
    adjacency line, so scores may sum to less than 1. With ``dangling="all"``, it is redistributed
    from every node without outgoing edges.
    """
    with prepared(_load_edges(spark, source)) as graph:
        ranks = ranking.rank(
            graph, ranking.build_uniform_restart(graph), iterations, damping, dangling
        )
    output = output or new_staging_path(spark, "pagerank")
    top_nodes = _write_top_ranks(ranks, top, "pagerank_score", output)
    RunReport(spark, output).facts(nodes=graph.n_nodes)
    return top_nodes


@scratch()
def personalized_pagerank(
    spark: SparkSession,
    source: Source,
    *,
    sources: Sequence[str] = DEFAULT_SOURCES,
    output: str | None = None,
    top: int = 20,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    dangling: str = "unlisted",
) -> DataFrame:
    """Report the top nodes by personalized PageRank for the given source nodes."""
    with prepared(_load_edges(spark, source)) as graph:
        restart = ranking.build_personalized_restart(graph, sources)
        sparse_ranks = ranking.rank(graph, restart, iterations, damping, dangling)
    ranks = ranking.fill_unreached_nodes(graph, sparse_ranks)
    return _write_top_ranks(
        ranks, top, "ppr_score", output or new_staging_path(spark, "personalized")
    )


def _compute_full_pagerank(
    edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    with prepared(edges) as graph:
        return ranking.rank(
            graph, ranking.build_uniform_restart(graph), iterations, damping
        )


def pagerank_all_nodes(
    spark: SparkSession,
    source: Source,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute PageRank for every node, redistributing the mass of all dangling nodes."""
    ranks = _compute_full_pagerank(_load_edges(spark, source), iterations, damping)
    return ranks.withColumnRenamed("score", "pagerank_score")


def pagerank_mass_trace(
    spark: SparkSession,
    source: Source,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Trace rank mass loss and convergence per iteration for each dangling-node strategy."""
    with prepared(_load_edges(spark, source)) as graph:

        def trace_strategy(strategy: str) -> DataFrame:
            trace = ranking.trace_convergence(graph, iterations, damping, strategy)
            return trace.select(lit(strategy).alias("dangling"), "*")

        all_trace, unlisted_trace = map_concurrently(
            spark, trace_strategy, ["all", "unlisted"]
        )
    return all_trace.unionByName(unlisted_trace)


@scratch()
def pagerank_converged(
    spark: SparkSession,
    source: Source,
    *,
    progress: str | None = None,
    tolerance: float = 0.001,
    damping: float = DAMPING,
) -> DataFrame:
    """Iterate PageRank until every score is within a relative ``tolerance`` of its limit.

    An interrupted run resumes when given the same ``progress`` checkpoint directory. Checkpoints
    from a different graph or damping factor are ignored.
    """
    with prepared(_load_edges(spark, source)) as graph:
        checkpoint_path = f"{progress or new_staging_path(spark, 'progress')}/graph{graph.fingerprint()}-{damping}"
        ranks = ranking.solve(
            graph,
            ranking.build_uniform_restart(graph),
            tolerance,
            checkpoint_path,
            damping,
        )
    return ranks.withColumnRenamed("score", "pagerank_score")


def pagerank_crawl_shift(
    spark: SparkSession,
    source: Source,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute PageRank on deduplicated edges before and after adding a later crawl."""
    old_edges = _load_edges(spark, source)
    merged_edges = old_edges.unionByName(
        _load_crawl_edges(spark, source).select("src", "dst")
    )
    old_ranks, new_ranks = map_concurrently(
        spark,
        lambda edges: _compute_full_pagerank(
            stage(edges.distinct()), iterations, damping
        ),
        [old_edges, merged_edges],
    )
    joined = new_ranks.toDF("node_id", "new_score").join(
        old_ranks.toDF("node_id", "old_score"), "node_id", "left"
    )
    return joined.select("node_id", "old_score", "new_score")


def _build_source_set_restarts(
    graph: Graph, members: DataFrame, report: RunReport
) -> DataFrame:
    """Build each source set's restart distribution over its members that exist in the graph."""
    nodes = graph.nodes.select("node_id", lit(True).alias("known"))
    flagged_members = stage(members.distinct().join(nodes, "node_id", "left"))
    unknown_sources = flagged_members.filter("known is null").drop("known")
    report.problems("unknown_sources", unknown_sources, "sources are not in the graph")
    set_sizes = flagged_members.groupBy("set_name").agg(count("known").alias("n_known"))
    empty_sets = set_sizes.filter("n_known = 0").select("set_name")
    report.problems("empty_sets", empty_sets, "sets are left without a source")
    valid_members = with_group_total(
        flagged_members.filter("known"), ["set_name"], "n_known", count("*")
    )
    return stage(
        valid_members.selectExpr("set_name", "node_id", "1 / n_known as score")
    )


def personalized_pagerank_sets(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    top: int = 20,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return the top nodes by personalized PageRank for each source set in ``rank_sources``.

    All sets are ranked in one batch. The run report in ``output`` lists sources missing from the
    graph and sets with no valid source.
    """
    report = RunReport(spark, output or new_staging_path(spark, "source_sets"))
    with prepared(_load_edges(spark, source)) as graph:
        restarts = _build_source_set_restarts(
            graph, load(spark, source, "rank_sources"), report
        )
        ranks = ranking.rank_source_sets(graph, restarts, iterations, damping)
    top_nodes = top_per_group(
        ranks.filter("score > 0"), ["set_name"], ranking.rank_sort_keys(), top
    )
    return top_nodes.selectExpr("set_name", "rank", "node_id", "score as ppr_score")


def approx_personalized_pagerank(
    spark: SparkSession,
    source: Source,
    *,
    sources: Sequence[str] = DEFAULT_SOURCES,
    min_score: float = 0.001,
    tolerance: float = 0.0004,
    damping: float = DAMPING,
) -> DataFrame:
    """Find all nodes whose converged personalized PageRank is at least ``min_score``.

    Forward push runs only until every score's error is guaranteed to be within ``tolerance``.
    Nodes up to ``2 * tolerance`` below ``min_score`` may also be returned.
    """
    with prepared(_load_edges(spark, source)) as graph:
        restart = ranking.build_personalized_restart(graph, sources)
        ranks = ranking.forward_push(graph, restart, tolerance, damping)
    candidates = ranks.filter(col("score") >= min_score - tolerance)
    return candidates.withColumnRenamed("score", "ppr_score")


def source_reach(
    spark: SparkSession, source: Source, *, sources: Sequence[str] = DEFAULT_SOURCES
) -> DataFrame:
    """Compute each node's distance from the nearest source and identify unreachable nodes."""
    with prepared(_load_edges(spark, source)) as graph:
        return find_nearest_sources(graph, sources)


def graph_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the weakly and strongly connected components and flag rank sinks."""
    return connected_components(_load_edges(spark, source))


@scratch()
def graph_ranking_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    sources: Sequence[str] = DEFAULT_SOURCES,
    top: int = 20,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run the end-to-end pipeline from a crawled edge list to global and personalized PageRank.

    Writes ``adjacency/``, computes ``pagerank/`` and ``personalized/`` from those files, and
    reports node, edge and skipped row counts. Existing output is overwritten.
    """
    output = output or new_staging_path(spark, "graph_study")
    crawl_edges = _load_crawl_edges(spark, source)
    adjacency_path = f"{output}/adjacency"
    parts = stage(adjacency_lines(crawl_edges))
    write_lines(
        merge_adjacency_parts(parts.filter("n_targets > 0")), "line", adjacency_path
    )

    with prepared(_load_edges(spark, Inputs(adjacency=adjacency_path))) as graph:
        restarts = {
            "pagerank": ranking.build_uniform_restart(graph),
            "personalized": ranking.build_personalized_restart(graph, sources),
        }

        def run_ranking(name: str) -> DataFrame:
            sparse_ranks = ranking.rank(graph, restarts[name], iterations, damping)
            top_nodes = (
                ranking.fill_unreached_nodes(graph, sparse_ranks)
                .orderBy(*ranking.rank_sort_keys())
                .limit(top)
            )
            rank = (
                row_number()
                .over(Window.orderBy(*ranking.rank_sort_keys()))
                .alias("rank")
            )
            report_df = write_report(
                top_nodes.select(rank, "node_id", "score"), f"{output}/{name}"
            )
            return report_df.select(lit(name).alias("ranking"), "*")

        global_ranks, personalized_ranks = map_concurrently(
            spark, run_ranking, list(restarts)
        )
    RunReport(spark, output).facts(
        nodes=graph.n_nodes,
        links=parts.selectExpr("coalesce(sum(n_targets), 0)").first()[0],
        skipped_rows=load(spark, source, "peer_edges").count() - crawl_edges.count(),
    )
    return global_ranks.unionByName(personalized_ranks)
