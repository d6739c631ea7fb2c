"""Distributed training of sparse logistic models by iterative parameter mixing.

Instances are split into fixed-size shards. In each pass every shard runs plain stochastic
gradient descent from the shared weights, and the shards' updates are then mixed per feature
(McDonald, Hall and Mann, NAACL 2010). Weights stay in a table and are joined to the shards, so a
model need not fit on one machine either. Updates are summed exactly, which makes the weights
bitwise identical for any number of tasks.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    expr,
    first,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from tallyloom.concurrency import get_num_tasks
from tallyloom.functions.numeric import LOGISTIC_SATURATION_LIMIT, deterministic_sum
from tallyloom.operators import sgd_pass, skew
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.sgd_pass import UPDATE_COLUMNS, DescentFn
from tallyloom.workspace import stage

MIXING_RULES = ("curvature", "mean")

MAX_INSTANCES_PER_TASK = 50_000
# Weights are checkpointed after this many passes, which limits recomputation after executor loss.
PASSES_PER_CHECKPOINT = 2

_SHARD_KEYS = ["model_name", "shard"]
_WEIGHT_KEYS = ["model_name", "feature"]
_UPDATES_SCHEMA = "model_name string, feature bigint, " + ", ".join(
    f"{name} double" for name in ("weight", *UPDATE_COLUMNS)
)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. With a single shard, both mixing rules equal sequential SGD.

    Attributes:
        rate: the learning rate.
        passes: the number of passes (epochs) over the instances.
        shuffle: reshuffle each shard's instances on every pass, instead of processing them in
            ``line_id`` order.
        seed: non-negative random seed for shard assignment and shuffling.
        shard_size: instances per shard; an average, unless shards are ``consecutive``.
        consecutive: assign shards in ``line_id`` order, which requires a sort. Otherwise instances
            are assigned at random, which also gives every shard a representative label mix.
        mixing: ``mean`` averages the shards' weights, so a pass learns only as much as one shard
            does. ``curvature`` converges like a sequential pass for any number of shards.
    """

    rate: float = 0.002
    passes: int = 10
    shuffle: bool = False
    seed: int = 42
    shard_size: int = 1_024
    consecutive: bool = False
    mixing: str = "curvature"

    def __post_init__(self):
        if self.mixing not in MIXING_RULES:
            raise ValueError(
                f"mixing must be one of {MIXING_RULES}, not {self.mixing!r}"
            )
        if min(self.passes, self.shard_size) < 1 or self.rate <= 0 or self.seed < 0:
            raise ValueError(
                "rate, passes and shard_size must be positive, and seed not negative"
            )


def _pack_shards(instances: DataFrame, config: Training) -> tuple[DataFrame, int]:
    """Return one row per shard, partitioned and sorted for joins, and the partition count."""
    training_rows = instances.select("model_name", "line_id", "label", "features")
    instance_counts = stage(training_rows.groupBy("model_name").count())
    n_shards = ceil(col("count") / config.shard_size)
    if config.consecutive:
        training_rows = number_rows(training_rows, ["line_id"], within=["model_name"])
        shard = expr(f"position div {config.shard_size}")
    else:
        shard = pmod(xxhash64(lit(config.seed), "model_name", "line_id"), n_shards)
    (n_instances,) = instance_counts.selectExpr("coalesce(sum(count), 0)").first()
    tasks = get_num_tasks(
        instance_counts.sparkSession,
        n_instances,
        config.shard_size,
        MAX_INSTANCES_PER_TASK,
    )
    packed = (
        skew.skew_join(training_rows, instance_counts, ["model_name"])
        .withColumns({"shard": shard, "n_shards": n_shards})
        .repartition(tasks, *_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(sgd_pass.pack, sgd_pass.SHARD_SCHEMA)
        .filter("size(features) > 0")
    )
    return (
        packed.repartition(tasks, *_SHARD_KEYS).sortWithinPartitions(*_SHARD_KEYS),
        tasks,
    )


def _build_descent_fns(config: Training) -> list[DescentFn]:
    """Build the per-shard SGD function for each pass."""
    return [
        partial(
            sgd_pass.descend,
            rate=config.rate,
            certain_margin=LOGISTIC_SATURATION_LIMIT,
            shuffle_seed=(config.seed, pass_index) if config.shuffle else None,
            plain_mean=config.mixing == "mean",
        )
        for pass_index in range(config.passes)
    ]


def _mix_updates(updates: DataFrame) -> DataFrame:
    """Compute the new weights from the summed updates of all shards.

    A shard with curvature ``h`` covers about ``1 - exp(-h)`` of the distance to the optimum, and
    all shards in sequence would cover ``1 - exp(-sum(h))``. Scaling by their ratio sums the updates
    of rare features, and averages those of features that converge within each shard.
    """
    sums = (deterministic_sum(col(name)).alias(name) for name in UPDATE_COLUMNS)
    scale = "if(reach > 0, -expm1(-curvature) / reach, 1)"
    summed = updates.groupBy(*_WEIGHT_KEYS).agg(first("weight").alias("weight"), *sums)
    return summed.selectExpr(*_WEIGHT_KEYS, f"weight + change * {scale} as weight")


@contextmanager
def _weight_router(
    shards: DataFrame, tasks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each shard to its features' ``weights``, defaulting to 0.

    The shard-to-feature mapping and the hot keys are computed once and cached in join order.
    Each pass then shuffles only weights, never instances.
    """
    shards = shards.persist()
    routes = shards.select(
        *_SHARD_KEYS, posexplode("features").alias("place", "feature")
    )
    try:
        hot_keys, join_keys = None, _WEIGHT_KEYS
        if shards.count() > skew.ROWS_PER_SALT:
            hot_keys = stage(
                skew.select_hot_keys(
                    routes.groupBy(*_WEIGHT_KEYS).count(), _WEIGHT_KEYS, "count"
                )
            )
            routes, join_keys = skew.salt_hot_keys(routes, hot_keys, _WEIGHT_KEYS), [
                *_WEIGHT_KEYS,
                skew.SALT_COLUMN,
            ]
        routes = (
            routes.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
        )
        # Materialize the cache; until then the planner does not know its partitioning.
        routes.count()
        entry = expr("struct(place, coalesce(weight, 0) as weight)")
        ordered_weights = sort_array(collect_list(entry))["weight"].alias("weights")

        def attach_weights(weights: DataFrame) -> DataFrame:
            lookup = (
                weights
                if hot_keys is None
                else skew.replicate_hot_keys(weights, hot_keys, _WEIGHT_KEYS)
            )
            joined = routes.join(lookup.hint("merge"), join_keys, "left").repartition(
                tasks, *_SHARD_KEYS
            )
            return shards.join(
                joined.groupBy(*_SHARD_KEYS).agg(ordered_weights).hint("merge"),
                _SHARD_KEYS,
            )

        yield attach_weights
    finally:
        routes.unpersist()
        shards.unpersist()


def train(
    instances: DataFrame, config: Training, initial: DataFrame | None = None
) -> DataFrame:
    """Train one model without intercept per ``model_name``, all in the same Spark jobs.

    ``instances`` has ``model_name, line_id, label, features``. The result has a row of
    ``model_name, feature, weight`` for every feature that occurs in them. Training starts from
    the ``initial`` weights, or from zero.
    """
    shards, tasks = _pack_shards(instances, config)
    weights = initial
    with _weight_router(shards, tasks) as attach_weights:
        zero_initialized = shards.withColumn(
            "weights", array_repeat(lit(0.0), size("features"))
        )
        for pass_number, descent in enumerate(_build_descent_fns(config), 1):
            pass_input = (
                zero_initialized if weights is None else attach_weights(weights)
            )
            weights = _mix_updates(
                pass_input.mapInArrow(partial(sgd_pass.moves, descent), _UPDATES_SCHEMA)
            )
            if pass_number % PASSES_PER_CHECKPOINT == 0 or pass_number == config.passes:
                weights = stage(weights)
    return weights
