"""Connected components and strongly connected components (SCCs), with no limit on path length."""

import math
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from tallyloom.operators.graph import Graph, degrees, laid_out
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.skew import select_hot_keys, skew_join
from tallyloom.workspace import stage

# Pivot count and hop limits for the large-SCC search, which starts from the highest-degree nodes.
# These only affect performance: ``strong_roots`` handles any nodes the search leaves unresolved.
NODES_PER_PIVOT = 1_000
MAX_PIVOTS = 1_000
MAX_PIVOT_HOPS = 24


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for each linked non-root node; a root is its component's minimum node.

    ``links`` has ``node`` and a smaller ``parent``. Each iteration attaches every node to the
    minimum parent of its minimum parent, and moves the node's other links to its minimum parent.
    This preserves connectivity, never adds links, and converges to one star per component in a
    number of iterations logarithmic in the component size. A star's centre is a hot key only in a
    plain equi-join, where adaptive query execution splits the skewed partitions.
    """
    links = stage(links.select("node", "parent").distinct())
    while True:
        min_parents = stage(links.groupBy("node").agg(F.min("parent").alias("least")))
        joined = links.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        is_tree_link = col("parent") == col("least")
        new_src = when(is_tree_link, col("node")).otherwise(col("least"))
        endpoints = [new_src, coalesce("above", "parent")]
        links = stage(
            joined.groupBy(
                greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
            )
            .agg(bool_or(~is_tree_link | col("above").isNotNull()).alias("moved"))
            .filter("node != parent")
        )
        if links.filter("moved").isEmpty():
            return links.selectExpr("node", "parent as root")


def _bidirectional_graph(
    nodes: DataFrame, links: DataFrame
) -> AbstractContextManager[Graph]:
    """Build a graph with two copies of each node: even ids for forward links, odd for reversed."""
    nodes_expr = "stack(2, 2 * node_id, out_degree, 2 * node_id + 1, in_degree)"
    links_expr = "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1)"
    return laid_out(
        nodes.selectExpr(f"{nodes_expr} as (node_id, out_degree)"),
        links.selectExpr(f"{links_expr} as (node_id, dst)"),
    )


def _init_labels(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("node_id", "node_id as label", "true as changed")


def _update_min_labels(current: DataFrame, messages: DataFrame) -> DataFrame:
    """Take each node's minimum current or incoming label, flagging changes from ``before``."""
    candidates = current.union(messages.selectExpr("dst", "label", "null"))
    changed = expr("min(label) is distinct from min(before) as changed")
    return stage(
        candidates.groupBy("node_id").agg(expr("min(label) as label"), changed)
    )


def _labels_by_direction(labels: DataFrame) -> DataFrame:
    return labels.groupBy(expr("node_id div 2 as node")).agg(
        expr("min(if(node_id % 2 = 0, label div 2, null)) as ancestor"),
        expr("min(if(node_id % 2 = 1, label div 2, null)) as descendant"),
    )


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum ``ancestor`` and ``descendant``, itself included.

    Labels propagate in both directions at once. Each node also adopts its label's label (pointer
    jumping), which speeds up convergence on long paths.
    """
    with _bidirectional_graph(stage(degrees(links)), links) as graph:
        labels, n_changed = _init_labels(graph.nodes), graph.n_nodes
        while n_changed:
            messages = graph.follow_counted(labels.filter("changed"), n_changed)
            jumped = labels.join(
                labels.selectExpr("node_id as label", "label as next"), "label"
            )
            current = jumped.selectExpr("node_id", "next as label", "label as before")
            labels = _update_min_labels(current, messages)
            n_changed = labels.filter("changed").count()
    return _labels_by_direction(labels)


def _pivot_roots(nodes: DataFrame, links: DataFrame, n_pivots: int) -> DataFrame:
    """Return ``node, root`` for nodes found in the SCC of a pivot (a node id below ``n_pivots``).

    Only the pivots start with a label, so each link is traversed just a few times regardless of
    graph size. The search stops once the frontier is small and no longer growing, so it may find
    only part of an SCC.
    """
    with _bidirectional_graph(nodes, links) as graph:
        n_changed = 2 * n_pivots
        labels = _init_labels(graph.nodes.filter(col("node_id") < n_changed))
        stop_threshold = max(n_changed, graph.n_nodes // 100)
        for _ in range(MAX_PIVOT_HOPS):
            messages = graph.follow_counted(labels.filter("changed"), n_changed)
            labels = _update_min_labels(
                labels.selectExpr("node_id", "label", "label as before"), messages
            )
            prev_n_changed, n_changed = n_changed, labels.filter("changed").count()
            if n_changed <= min(prev_n_changed, stop_threshold):
                break
    on_cycle = _labels_by_direction(labels).filter("ancestor = descendant")
    return on_cycle.selectExpr("node", "ancestor as root")


def _find_hubs(nodes: DataFrame) -> DataFrame:
    """Find the hot keys for a join on either link endpoint, given the output of ``degrees``."""
    max_degrees = nodes.selectExpr(
        "node_id", "greatest(out_degree, in_degree) as degree"
    )
    return stage(select_hot_keys(max_degrees, ["node_id"], "degree"))


def _join_endpoint_values(
    links: DataFrame,
    values: DataFrame,
    how: str = "inner",
    hubs: DataFrame | None = None,
) -> DataFrame:
    """Join ``(node, value)`` rows to both link endpoints as ``of_src`` and ``of_dst``."""
    for endpoint in ("src", "dst"):
        lookup = values.toDF("node_id", f"of_{endpoint}")
        links = skew_join(
            links.withColumn("node_id", col(endpoint)), lookup, ["node_id"], how, hubs
        )
    return links.drop("node_id")


def _contract_links(
    links: DataFrame, roots: DataFrame, hubs: DataFrame | None = None
) -> DataFrame:
    """Replace each endpoint with its root, if any, and deduplicate links, keeping self-loops."""
    joined = _join_endpoint_values(links, roots, "left", hubs)
    contracted = joined.selectExpr(
        "coalesce(of_src, src) as src", "coalesce(of_dst, dst) as dst"
    )
    return stage(contracted.distinct())


def _find_large_components(
    nodes: DataFrame, n_nodes: int, links: DataFrame
) -> DataFrame:
    """Run ``_pivot_roots`` on the remaining nodes until a round finds or leaves at most 10% of all.

    Several rounds may be needed because a pivot's label masks the pivots of upstream and
    downstream SCCs.
    """
    n_pivots = min(math.ceil(n_nodes / NODES_PER_PIVOT), MAX_PIVOTS)
    root_dfs, n_remaining = [], n_nodes
    while True:
        root_dfs.append(stage(_pivot_roots(nodes, links, n_pivots)))
        n_found = root_dfs[-1].count()
        n_remaining -= n_found
        if min(n_found, n_remaining) <= n_nodes / 10:
            return reduce(DataFrame.union, root_dfs)
        nodes = stage(nodes.join(root_dfs[-1], "node", "left_anti"))
        joined = _join_endpoint_values(
            links, nodes.select("node_id", "node"), "left_semi"
        )
        links = stage(joined.select("src", "dst"))


def _trim_acyclic_nodes(links: DataFrame) -> DataFrame:
    """Iteratively remove source and sink nodes, which cannot be on a cycle.

    Labels from these nodes would advance along a cycle by only one link per iteration. Trimming
    stops once an iteration removes more than half as many links as the previous one, to avoid
    processing a long chain one link at a time.
    """
    n_links, prev_n_removed = links.count(), math.inf
    while n_links:
        inner_nodes = degrees(links).filter("out_degree > 0 and in_degree > 0")
        joined = _join_endpoint_values(
            links, stage(inner_nodes.select("node_id", "listed")), "left_semi"
        )
        links = stage(joined.select("src", "dst"))
        n_removed = n_links - links.count()
        if not 0 < n_removed <= prev_n_removed / 2:
            break
        n_links = n_links - n_removed
        prev_n_removed = n_removed
    return links


def strong_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` with each SCC's minimum node as root. Singleton SCCs may be omitted.

    Nodes must be numbered from 0 in an order uncorrelated with the paths. A node whose minimum
    ancestor is also its minimum descendant belongs to that node's SCC. Nodes that differ in either
    label cannot share an SCC, so links between them are removed and the search repeats on the rest.
    """
    root_dfs = [links.toDF("node", "root").limit(0)]
    while not (links := _trim_acyclic_nodes(links)).isEmpty():
        labels = stage(_propagate_min_labels(links))
        root_dfs.append(
            labels.filter("ancestor = descendant").select("node", "ancestor")
        )
        unresolved = labels.filter("ancestor != descendant")
        joined = _join_endpoint_values(
            links, unresolved.select("node", struct("ancestor", "descendant"))
        )
        links = stage(joined.filter("of_src = of_dst").select("src", "dst"))
    return reduce(DataFrame.union, root_dfs)


def _condense_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return SCC membership as ``node_id, group``, and the links of the condensed graph.

    Nodes found in a pivot's SCC are contracted into the pivot first. This preserves the SCCs and
    keeps the internal links of large ones out of the many iterations of ``strong_roots``.
    """
    # Source and sink nodes cannot be on a cycle. Their tier is null, so they sort last.
    tiered = degrees(edges).withColumn(
        "tier", expr("floor(log2(in_degree) + log2(out_degree))")
    )
    order = [desc("tier"), xxhash64("node_id"), "node_id"]
    indexed_nodes = stage(number_rows(tiered, order, name="node"))
    id_mapping = indexed_nodes.select("node_id", "node")
    indexed_edges = _join_endpoint_values(
        edges.filter("dst is not null"), id_mapping, hubs=_find_hubs(indexed_nodes)
    )
    links = stage(indexed_edges.selectExpr("of_src as src", "of_dst as dst"))

    nodes = indexed_nodes.withColumn("node_id", col("node"))
    inner_nodes = nodes.filter("tier is not null")
    n_inner = inner_nodes.count()
    is_inner_link = (col("src") != col("dst")) & (greatest("src", "dst") < n_inner)
    pivot_roots = _find_large_components(
        inner_nodes, n_inner, links.filter(is_inner_link)
    )
    links = _contract_links(links, pivot_roots, _find_hubs(nodes))
    roots = stage(strong_roots(links.filter(is_inner_link)))

    merged = id_mapping.join(pivot_roots, "node", "left").withColumn(
        "node", coalesce("root", "node")
    )
    with_roots = skew_join(merged.drop("root"), roots, ["node"])
    members = stage(
        with_roots.select("node_id", coalesce("root", "node").alias("group"))
    )
    return members, _contract_links(links, roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node with the minimum id and size of its weak (island) and strong (group) component.

    ``rank_trap`` flags SCCs with an internal link and no outgoing links. Weakly connected
    components and rank traps are computed on the condensed graph, which has far fewer links.
    """
    members, links = _condense_graph(edges)
    cross_links = links.filter("src != dst")
    undirected = cross_links.selectExpr(
        "greatest(src, dst) as node", "least(src, dst) as parent"
    )
    traps = links.groupBy(col("src").alias("group")).agg(
        expr("every(src = dst) as rank_trap")
    )
    sccs = stage(
        members.groupBy("group")
        .agg(F.min("node_id").alias("group_id"), count("*").alias("group_size"))
        .join(traps, "group", "left")
        .join(component_roots(undirected).toDF("group", "island"), "group", "left")
        .withColumn("island", coalesce("island", "group"))
        .fillna(False)
    )
    wccs = sccs.groupBy("island").agg(
        F.min("group_id").alias("island_id"), F.sum("group_size").alias("island_size")
    )
    return skew_join(members, skew_join(sccs, wccs, ["island"]), ["group"]).select(
        "node_id", "island_id", "island_size", "group_id", "group_size", "rank_trap"
    )
