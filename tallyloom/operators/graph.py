"""Directed graphs as ``src, dst`` edge lists. A null ``dst`` declares a node without an edge."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
)

from tallyloom.operators import skew
from tallyloom.operators.ordering import split_large_groups
from tallyloom.workspace import stage

# Targets of a high-degree node are sorted and concatenated in parallel, in parts of this size.
TARGETS_PER_PART = 100_000
# A frontier of up to this many nodes is broadcast.
MAX_BROADCAST_NODES = 100_000


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``node_id, out_degree, in_degree, listed, dead_end`` for each node.

    ``listed`` is true for nodes that appear as a ``src``.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, int(dst is not null), 0, true, dst, 0, 1, false)"
        " as (node_id, leaving, arriving, listed)"
    )
    return (
        endpoints.filter("node_id is not null")
        .groupBy("node_id")
        .agg(
            F.sum("leaving").alias("out_degree"),
            F.sum("arriving").alias("in_degree"),
            F.max("listed").alias("listed"),
        )
        .withColumn("dead_end", col("out_degree") == 0)
    )


def adjacency_lines(edges: DataFrame, targets_per_part: int | None = None) -> DataFrame:
    """Build adjacency lists as ``node_id, part, n_targets, targets``.

    ``targets`` holds the node's distinct targets in lexicographic order, each prefixed by a space.
    A high-degree node is split into numbered parts so that no single task sorts all of its edges.
    For other nodes, ``part`` is null.
    """
    with_sinks = edges.selectExpr("stack(2, src, dst, dst, null) as (node_id, dst)")
    part_size = targets_per_part or TARGETS_PER_PART
    links = split_large_groups(
        stage(with_sinks.distinct()), ["dst"], ["node_id"], part_size
    )
    sorted_targets = sort_array(collect_list(concat(lit(" "), "dst")))
    return links.groupBy("node_id", "part").agg(
        count("dst").alias("n_targets"), array_join(sorted_targets, "").alias("targets")
    )


def merge_adjacency_parts(parts: DataFrame) -> DataFrame:
    """Merge ``adjacency_lines`` output into one ``node_id, out_degree, line`` row per node."""
    sorted_parts = sort_array(collect_list(struct("part", "targets")))["targets"]
    hubs = (
        parts.filter("part is not null")
        .groupBy("node_id")
        .agg(
            F.sum("n_targets").alias("n_targets"),
            array_join(sorted_parts, "").alias("targets"),
        )
    )
    nodes = parts.filter("part is null").drop("part").unionByName(hubs)
    return nodes.selectExpr(
        "node_id", "n_targets as out_degree", "node_id || targets as line"
    )


@dataclass(frozen=True)
class Graph:
    """A graph partitioned and cached for iterative algorithms. Created by ``prepared``.

    Attributes:
        nodes: the output of ``degrees``.
        n_nodes: the number of nodes.
        links: ``node_id, dst, share, listed``, partitioned and sorted by the join keys of
            ``follow``, then cached. ``share`` is the fraction of the node's outgoing edges that
            point to ``dst``. A dangling node has a single row with a null ``dst``.
        hubs: high-degree nodes whose edges are salted across partitions, or None if there are none.
    """

    nodes: DataFrame
    n_nodes: int
    links: DataFrame
    hubs: DataFrame | None

    def fingerprint(self) -> int:
        """Return a hash of the edges, used to match saved progress to this graph."""
        return (
            self.links.selectExpr("bit_xor(xxhash64(node_id, dst, share))").first()[0]
            or 0
        )

    def follow_counted(self, state: DataFrame, n_rows: int) -> DataFrame:
        """Like ``follow``, but broadcast ``state`` to avoid a shuffle when ``n_rows`` is small."""
        if n_rows > MAX_BROADCAST_NODES:
            return self.follow(state)
        return self.links.join(broadcast(state), "node_id")

    def follow(self, state: DataFrame) -> DataFrame:
        """Join ``state`` to the outgoing edges on ``node_id``. Only ``state`` is shuffled."""
        if self.hubs is None:
            return self.links.join(state.hint("merge"), "node_id")
        salted_state = skew.replicate_hot_keys(state, self.hubs, ["node_id"])
        return self.links.join(
            salted_state.hint("merge"), ["node_id", skew.SALT_COLUMN]
        )


@contextmanager
def prepared(edges: DataFrame) -> Iterator[Graph]:
    """Yield a ``Graph`` whose edges stay partitioned and cached until the context exits."""
    nodes = stage(degrees(edges))
    counts = (
        edges.filter("dst is not null")
        .groupBy(col("src").alias("node_id"), "dst")
        .count()
    )
    links = (
        skew.with_group_total(counts, ["node_id"], "out_degree", F.sum("count"))
        .selectExpr("node_id", "dst", "count / out_degree as share", "true as listed")
        .union(nodes.filter("dead_end").selectExpr("node_id", "null", "1D", "listed"))
    )
    with laid_out(nodes, links) as graph:
        yield graph


@contextmanager
def laid_out(nodes: DataFrame, links: DataFrame) -> Iterator[Graph]:
    """Like ``prepared``, but use precomputed nodes and links without deriving missing columns.

    ``nodes`` requires ``node_id, out_degree``, and ``links`` requires ``node_id, dst``.
    """
    n_nodes, max_out_degree = nodes.selectExpr(
        "count(*)", "coalesce(max(out_degree), 0)"
    ).first()
    hubs, join_keys = None, ["node_id"]
    if max_out_degree > skew.ROWS_PER_SALT:
        hubs = stage(skew.select_hot_keys(nodes, join_keys, "out_degree"))
        links = skew.salt_hot_keys(links, hubs, join_keys)
        join_keys = [*join_keys, skew.SALT_COLUMN]
    links = links.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    try:
        # Materialize the cache; the planner only sees its partitioning once it is populated.
        links.count()
        yield Graph(nodes, n_nodes, links, hubs)
    finally:
        links.unpersist()
