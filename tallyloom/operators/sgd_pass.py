"""Executor-side functions for one pass of logistic gradient descent over a task's shards."""

import math
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive this module with their closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``features`` are the shard's distinct features, ascending. The binary columns are 32-bit arrays:
# all instances' features as indices into that list, and each instance's feature count and label.
SHARD_SCHEMA = """
    model_name string, shard bigint, n_shards bigint, features array<bigint>,
    listed binary, sizes binary, labels binary
"""
# Per weight and pass: the delta, the curvature, and the fraction of the gap to the optimum closed.
UPDATE_COLUMNS = ("change", "curvature", "reach")

DescentFn = Callable[[pa.StructScalar, np.ndarray], np.ndarray]


def pack(instances: pa.Table) -> pa.Table:
    """Pack one shard's instances into a single row that later passes can read without parsing."""
    instances = instances.sort_by("line_id")
    feature_lists = instances["features"].combine_chunks()
    features, feature_indices = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    arrays = {
        "listed": feature_indices,
        "sizes": feature_lists.value_lengths(),
        "labels": instances["label"],
    }
    return pa.table(
        {
            **{
                name: instances[name][:1]
                for name in ("model_name", "shard", "n_shards")
            },
            "features": [features],
            **{
                name: [np.asarray(a).astype(np.int32).tobytes()]
                for name, a in arrays.items()
            },
        }
    )


def descend(
    shard: pa.StructScalar,
    start: np.ndarray,
    *,
    rate: float,
    certain_margin: float,
    shuffle_seed: tuple[int, ...] | None,
    plain_mean: bool,
) -> np.ndarray:
    """Run one SGD pass over a shard from ``start`` weights; return ``UPDATE_COLUMNS`` values."""
    feature_indices, sizes, labels = (
        np.frombuffer(shard[name].as_buffer(), np.int32).astype(np.intp)
        for name in ("listed", "sizes", "labels")
    )
    order = np.arange(len(sizes))
    if shuffle_seed is not None:
        shard_key = [
            zlib.crc32(shard["model_name"].as_py().encode()),
            shard["shard"].as_py(),
        ]
        np.random.default_rng([*shuffle_seed, *shard_key]).shuffle(order)

    offsets = [0, *np.cumsum(sizes).tolist()]
    targets = labels.tolist()
    weights = start.copy()
    errors = np.zeros(len(sizes))
    for instance in order.tolist():
        features = feature_indices[offsets[instance] : offsets[instance + 1]]
        margin = float(weights[features].sum())
        saturated = abs(margin) > certain_margin
        error = targets[instance] - (
            float(margin > 0) if saturated else 1 / (1 + math.exp(-margin))
        )
        np.add.at(weights, features, rate * error)
        errors[instance] = abs(error)

    if plain_mean:
        change = (weights - start) / shard["n_shards"].as_py()
        return np.stack([change, np.zeros_like(start), np.zeros_like(start)])
    # Curvature vanishes where the model is confidently wrong; the floor keeps such steps bounded.
    instance_curvature = errors * np.maximum(1 - errors, 0.25)
    curvature = np.bincount(
        feature_indices, np.repeat(rate * instance_curvature * sizes, sizes)
    )
    return np.stack([weights - start, curvature, -np.expm1(-curvature)])


def moves(
    descent: DescentFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run ``descent`` on each shard from its ``weights`` and yield updates by model and feature."""
    for batch in batches:
        for shard in batch.to_struct_array():
            start = shard["weights"].values.to_numpy()
            keys = [
                pa.repeat(shard["model_name"], len(start)),
                shard["features"].values,
            ]
            names = ["model_name", "feature", "weight", *UPDATE_COLUMNS]
            yield pa.record_batch([*keys, start, *descent(shard, start)], names)
