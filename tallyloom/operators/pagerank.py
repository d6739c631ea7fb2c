"""PageRank and personalized PageRank.

Every variant is a random walk that follows an edge with probability ``damping`` and otherwise
restarts. The restart distribution is a DataFrame of ``node_id, score``. Nodes that the walk has
not reached have no row, so personalized runs stay sparse.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, try_divide, when

from tallyloom.operators.graph import Graph
from tallyloom.operators.ordering import SortKeys
from tallyloom.sources.batch_table import BatchTable
from tallyloom.workspace import checkpoint

log = logging.getLogger(__name__)

# Default damping factor (the probability of following an edge) and number of iterations.
DAMPING = 0.85
ITERATIONS = 10

# Scores are compared at this precision, so that summation order cannot break a tie.
TIE_DECIMALS = 10

# Filters that select which dangling nodes redistribute their rank to the restart nodes. Under
# "unlisted", a dangling node that appears as a ``src`` loses its rank instead.
DANGLING_RULES = {"all": "true", "unlisted": "dst is not null or not listed"}

# Number of random walk steps between the states that ``solve`` saves.
STEPS_PER_SAVE = 6
PROGRESS_SCHEMA = (
    "node_id string, first double, total double, previous double, gain double"
)


class Iteration(NamedTuple):
    """The result of one iteration: partial ranks (up to two rows per node) and dangling mass."""

    parts: DataFrame
    dangling_mass: float


def build_uniform_restart(graph: Graph) -> DataFrame:
    """Build a restart distribution that is uniform over all nodes."""
    return graph.nodes.select("node_id", lit(1 / max(graph.n_nodes, 1)).alias("score"))


def build_personalized_restart(graph: Graph, sources: Sequence[str]) -> DataFrame:
    """Build a restart distribution that is uniform over ``sources``.

    The probability mass of sources missing from the graph is dropped.
    """
    if not sources:
        raise ValueError("Personalized ranking needs at least one source")
    source_nodes = graph.nodes.filter(col("node_id").isin(*sources))
    return source_nodes.select("node_id", lit(1 / len(set(sources))).alias("score"))


def rank_sort_keys() -> SortKeys:
    """Return the sort keys for reporting ranks: rounded score descending, then node id."""
    return [F.round("score", TIE_DECIMALS).desc(), "node_id"]


def fill_unreached_nodes(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Return ranks for every node, filling in 0 for nodes that the walk never reached."""
    return graph.nodes.select("node_id").join(ranks, "node_id", "left").fillna(0.0)


def _scale_scores(scores: DataFrame, factor: float) -> DataFrame:
    return scores.withColumn("score", expr(f"score * {factor}D"))


def _sum_scores(scores: DataFrame, *keys: str) -> DataFrame:
    return scores.groupBy(*keys, "node_id").agg(expr("sum(score) as score"))


def _compute_contributions(scored_edges: DataFrame, *keys: str) -> DataFrame:
    """Compute each edge's rank contribution. Dangling mass is assigned to a null ``node_id``."""
    return scored_edges.selectExpr(*keys, "dst as node_id", "score * share as score")


def iterate(
    graph: Graph, restart: DataFrame, damping: float = DAMPING, dangling: str = "all"
) -> Iterator[Iteration]:
    """Yield power iterations indefinitely, starting from the restart distribution.

    Ranks are a weighted sum of incoming contributions and the restart distribution. The restart
    distribution's own contributions never change, so they are computed once, in the first
    iteration, and reused.
    """
    if dangling not in DANGLING_RULES:
        raise ValueError(
            f"dangling must be one of {list(DANGLING_RULES)}, not {dangling!r}"
        )
    edge_filter = DANGLING_RULES[dangling]
    incoming = restart_contribs = checkpoint(
        _sum_scores(_compute_contributions(graph.follow(restart).filter(edge_filter)))
    )
    while True:
        dangling_rows = incoming.filter("node_id is null").collect()
        dangling_mass = dangling_rows[0].score if dangling_rows else 0.0
        restart_weight = 1 - damping + damping * dangling_mass
        damped = _scale_scores(incoming.filter("node_id is not null"), damping)
        yield Iteration(
            damped.union(_scale_scores(restart, restart_weight)), dangling_mass
        )
        contribs = _compute_contributions(graph.follow(damped).filter(edge_filter))
        incoming = checkpoint(
            _sum_scores(contribs.union(_scale_scores(restart_contribs, restart_weight)))
        )


def rank(
    graph: Graph,
    restart: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    dangling: str = "all",
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return ``node_id, score``."""
    partial_ranks = restart
    for iteration in islice(iterate(graph, restart, damping, dangling), iterations):
        partial_ranks = iteration.parts
    return _sum_scores(partial_ranks)


def trace_convergence(
    graph: Graph, iterations: int, damping: float, dangling: str
) -> DataFrame:
    """Return ``iteration, dangling_mass, total_mass, l1_change`` for a uniform-restart run."""
    restart = build_uniform_restart(graph)
    steps = [
        Iteration(restart, 0.0),
        *islice(iterate(graph, restart, damping, dangling), iterations),
    ]
    step_ranks = (step.parts.withColumn("n", lit(i)) for i, step in enumerate(steps))
    # Add each score to its own iteration and subtract it from the next to get per-node deltas.
    stack_expr = (
        "stack(2, n, score, score, n + 1, 0D, -score) as (iteration, score, change)"
    )
    dangling_mass = get(lit([step.dangling_mass for step in steps]), "iteration")
    return (
        reduce(DataFrame.union, step_ranks)
        .selectExpr("node_id", stack_expr)
        .filter(col("iteration").between(1, iterations))
        .groupBy("iteration", "node_id")
        .agg(F.sum("score").alias("score"), F.abs(F.sum("change")).alias("change"))
        .groupBy("iteration", dangling_mass.alias("dangling_mass"))
        .agg(F.sum("score").alias("total_mass"), F.sum("change").alias("l1_change"))
    )


def rank_source_sets(
    graph: Graph,
    restarts: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``set_name, node_id, score`` for multiple restart distributions.

    All distributions share a single pass over the graph per iteration.
    """
    restart_expr = f"score * ({1 - damping}D + {damping}D * coalesce(mass, 0))"
    ranks = restarts
    for _ in range(iterations):
        incoming = checkpoint(
            _sum_scores(
                _compute_contributions(graph.follow(ranks), "set_name"), "set_name"
            )
        )
        damped = _scale_scores(incoming.filter("node_id is not null"), damping)
        dangling_masses = incoming.filter("node_id is null").selectExpr(
            "set_name", "score as mass"
        )
        sources = restarts.join(dangling_masses, "set_name", "left")
        # A source may now have two rows. The update is linear, so summing can wait until the end.
        ranks = damped.union(sources.selectExpr("set_name", "node_id", restart_expr))
    return _sum_scores(ranks, "set_name")


def forward_push(
    graph: Graph, restart: DataFrame, tolerance: float, damping: float = DAMPING
) -> DataFrame:
    """Approximate PageRank around the restart nodes using forward push.

    Returns ``node_id, score``, with each score within ``tolerance`` of the fixed point. Nodes
    without a row score less than ``tolerance``.

    Each node tracks its accumulated ``visits`` and the ``residual`` it has not yet propagated.
    The total residual bounds the error, so a node only pushes when its residual exceeds an equal
    share of half the allowed total. Parts of the graph that are reachable only through small
    residuals are never visited.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "A push needs a positive tolerance and a damping factor from 0 up to 1"
        )
    state = restart.selectExpr("node_id", "score as visits", "score as residual")
    agg_exprs = [
        "count_if(residual > 0)",
        "coalesce(sum(residual), 0)",
        "coalesce(sum(visits), 0)",
    ]
    while True:
        n_active, residual, mass = state.selectExpr(*agg_exprs).first()
        # Each unit of residual produces at most damping / (1 - damping) further visits.
        if residual * damping <= tolerance * mass * (1 - damping):
            return state.select(
                "node_id", try_divide("visits", lit(mass)).alias("score")
            )
        should_push = col("residual") > tolerance * mass * (1 - damping) / damping / (
            2 * n_active
        )
        pushed = state.filter(should_push).select(
            "node_id", (col("residual") * damping).alias("score")
        )
        contribs = _compute_contributions(
            graph.follow_counted(pushed, n_active).filter("dst is not null")
        )
        retained = state.withColumn(
            "residual", when(should_push, 0.0).otherwise(col("residual"))
        )
        grouped = retained.union(contribs.select("node_id", "score", "score")).groupBy(
            "node_id"
        )
        state = checkpoint(
            grouped.agg(*(F.sum(c).alias(c) for c in ("visits", "residual")))
        )


def _propagate_visits(graph: Graph, visits: DataFrame, damping: float) -> DataFrame:
    """Propagate visits one step, excluding walks that restart. Returns one row per edge."""
    return _scale_scores(
        _compute_contributions(graph.follow(visits).filter("dst is not null")), damping
    )


def _initial_state(graph: Graph, restart: DataFrame, damping: float) -> DataFrame:
    visits = restart
    for _ in range(STEPS_PER_SAVE - 1):
        visits = _sum_scores(_propagate_visits(graph, visits, damping).union(restart))
    return visits.selectExpr(
        "node_id", "score as first", "0D as total", "0D as previous", "score as gain"
    )


def _next_state(graph: Graph, state: DataFrame, damping: float) -> DataFrame:
    visits = state.filter("gain > 0").selectExpr("node_id", "gain as score")
    for _ in range(STEPS_PER_SAVE):
        visits = _sum_scores(_propagate_visits(graph, visits, damping))
    totals = state.selectExpr(
        "node_id", "first", "total + gain as total", "gain as previous"
    )
    return totals.join(
        visits.withColumnRenamed("score", "gain"), "node_id", "full"
    ).fillna(0.0)


def solve(
    graph: Graph,
    restart: DataFrame,
    tolerance: float,
    progress_path: str,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``node_id, score`` within a relative ``tolerance`` of the PageRank fixed point.

    Walks restart at dangling nodes. The fixed point is proportional to the expected visits of a
    walk that ends at its first restart. Visits are summed in batches of ``STEPS_PER_SAVE`` steps:
    ``first`` holds the first batch, ``gain`` the latest, ``previous`` the one before it, and
    ``total`` the sum of all batches before the latest. The tail is extrapolated as a geometric
    series. The latest batch's deviation from geometric decay, relative to ``first``, bounds every
    node's relative error.

    Each batch is saved under ``progress_path``, and a later call resumes from the latest one.
    """
    if not 0 <= damping < 1:
        raise ValueError("The walk converges only for a damping factor from 0 up to 1")
    state_table = BatchTable(restart.sparkSession, progress_path, PROGRESS_SCHEMA)
    batch_id = max(state_table.batches(), default=None)
    if batch_id is None:
        batch_id = 0
        state_table.write(_initial_state(graph, restart, damping), batch_id)

    decay = damping**STEPS_PER_SAVE
    estimate = col("total") + col("gain") / (1 - decay)
    residual = F.abs(col("gain") - col("previous") * decay) / (1 - decay)
    relative_error = coalesce(try_divide(residual, "first"), lit(float("inf")))
    agg_exprs = [F.max(relative_error).alias("relative"), F.sum(estimate).alias("mass")]
    while True:
        state = state_table.read([batch_id])
        metrics = state.agg(*agg_exprs).first()
        log.info(
            "After %d steps: %s", (batch_id + 1) * STEPS_PER_SAVE, metrics.asDict()
        )
        if metrics.mass is None or 2 * metrics.relative <= tolerance * (
            1 - metrics.relative
        ):
            return state.select(
                "node_id", (estimate / lit(metrics.mass)).alias("score")
            )
        batch_id += 1
        state_table.write(_next_state(graph, state, damping), batch_id)
        state_table.expire(before=batch_id)
