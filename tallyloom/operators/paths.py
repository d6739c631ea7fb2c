"""Distances in graphs and forests, with no limit on path length."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, element_at, expr, lit

from tallyloom.operators.graph import Graph
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import checkpoint, stage

# Compact visited nodes into one table after this many hops. This keeps query plans short and resets
# the size estimates, which checkpoints preserve and every join multiplies.
HOPS_PER_MERGE = 8
# Pointer jumps between staged states. Each round multiplies the distance covered by this plus one.
JUMPS_PER_STATE = 3


def find_nearest_sources(graph: Graph, sources: Sequence[str]) -> DataFrame:
    """Return ``node_id, hops, nearest_source`` for every node, with nulls if it is unreachable.

    Runs a multi-source breadth-first search in which only the frontier sends messages. Visited
    nodes are cached, partitioned and sorted by the join key, so each hop shuffles only the nodes
    it reaches. Ties between sources are broken in lexicographic order.
    """
    source_ids = lit(sorted(set(sources))).cast("array<string>")
    origin = array_position(source_ids, col("node_id")).cast("int").alias("origin")
    frontier = graph.nodes.select("node_id", lit(0).alias("hops"), origin).filter(
        "origin > 0"
    )
    agg_exprs = [expr("min(hops) + 1 as hops"), expr("min(origin) as origin")]
    layers, hops = [], 0
    with ExitStack() as cache_stack:
        cached_layers = []
        while n_frontier := frontier.count():
            layers.append(frontier)
            if len(layers) > HOPS_PER_MERGE:
                cache_stack.close()
                layers, cached_layers = [stage(reduce(DataFrame.union, layers))], []
                frontier = layers[0].filter(col("hops") == hops)
            visited_ids = layers[-1].select("node_id").repartition("node_id")
            cached_layers.append(visited_ids.sortWithinPartitions("node_id").persist())
            cache_stack.callback(cached_layers[-1].unpersist)

            out_edges = graph.follow_counted(frontier, n_frontier).filter(
                "dst is not null"
            )
            next_frontier = out_edges.groupBy(expr("dst as node_id")).agg(*agg_exprs)
            for layer in cached_layers:
                next_frontier = next_frontier.join(
                    layer.hint("merge"), "node_id", "left_anti"
                )
            frontier, hops = checkpoint(next_frontier), hops + 1
    visited = reduce(DataFrame.union, layers, frontier)
    return graph.nodes.join(visited, "node_id", "left").select(
        "node_id", "hops", element_at(source_ids, col("origin")).alias("nearest_source")
    )


def find_roots_and_depths(forest: DataFrame) -> DataFrame:
    """Compute ``node, root, depth`` from ``node, parent``, where a parent is another node or null.

    Uses pointer jumping: each node adopts its ancestor's pointer, so the number of joins is
    logarithmic in the chain length. Nodes with a resolved root are skipped in later rounds.
    """
    state = forest.selectExpr(
        "node",
        "coalesce(parent, node) as ancestor",
        "bigint(parent is not null) as depth",
        "parent is null as rooted",
    )
    n_unresolved = None
    while n_unresolved != 0:
        pointers = state.toDF("ancestor", "next_ancestor", "next_depth", "next_rooted")
        unresolved = state.filter("not rooted")
        for _ in range(JUMPS_PER_STATE):
            unresolved = skew_join(
                unresolved, pointers, ["ancestor"], "inner"
            ).selectExpr(
                "node",
                "next_ancestor as ancestor",
                "depth + next_depth as depth",
                "next_rooted as rooted",
            )
        state = stage(state.filter("rooted").union(unresolved))
        prev_n_unresolved = n_unresolved
        n_unresolved = state.filter("not rooted").count()
        if n_unresolved == prev_n_unresolved:
            raise ValueError(
                f"{n_unresolved} nodes have no root: their parents form a cycle"
            )
    return state.selectExpr("node", "ancestor as root", "depth")


def compute_chain_order(blocks: DataFrame) -> DataFrame:
    """Return each distinct block's root, height, child count and seconds since its parent."""
    headers = stage(
        blocks.select("block_hash", "prev_block_hash", "block_timestamp").distinct()
    )
    parents = headers.selectExpr(
        "block_hash as prev_block_hash",
        "block_hash as parent",
        "block_timestamp as parent_time",
    )
    forest = stage(
        skew_join(headers, parents, ["prev_block_hash"]).selectExpr(
            "block_hash as node",
            "parent",
            "block_timestamp - parent_time as seconds_after_parent",
        )
    )
    child_counts = forest.groupBy(col("parent").alias("node")).count()
    return (
        forest.join(find_roots_and_depths(forest), "node")
        .join(child_counts, "node", "left")
        .selectExpr(
            "node as block_hash",
            "root as root_hash",
            "depth as height",
            "coalesce(count, 0) as n_children",
            "seconds_after_parent",
        )
    )
