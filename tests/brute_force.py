"""Brute-force reference implementations of distributed algorithms that SQL cannot express."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow.parquet as pq

Instance = tuple[int, list[int]]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def words(line: str | None) -> list[str]:
    """Tokenize a line into lowercase words."""
    return re.findall("[a-z]+", (line or "").lower())


def fields(line: str | None) -> list[str]:
    """Split a line on ASCII whitespace."""
    return re.findall(r"\S+", line or "", re.ASCII)


def read_out_links(data_dir: str) -> dict[str, list[str]]:
    """Read the adjacency list, mapping every node to its out-neighbours."""
    links = {}
    for ids in filter(
        None,
        (fields(row["line"]) for row in read_table_rows(data_dir, "peer_adjacency")),
    ):
        for node in ids:
            links.setdefault(node, [])
        links[ids[0]] += ids[1:]
    return links


def find_reachable_nodes(links: dict[str, list[str]], start: str) -> set[str]:
    """Return all nodes reachable from ``start``, including itself."""
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(links[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def stationary_ranks(
    links: dict[str, list[str]], sources: Sequence[str]
) -> dict[str, float]:
    """Compute personalized PageRank for ``sources`` by solving a dense linear system."""
    node_index = {node: i for i, node in enumerate(links)}
    restart = np.array([node in sources for node in links]) / len(
        set(sources) & set(links)
    )
    transitions = np.zeros((len(links), len(links)))
    for node, targets in links.items():
        counts = np.bincount(
            [node_index[target] for target in targets], minlength=len(links)
        )
        transitions[:, node_index[node]] = counts / len(targets) if targets else restart
    ranks = np.linalg.solve(np.eye(len(links)) - 0.85 * transitions, 0.15 * restart)
    return dict(zip(links, ranks.tolist(), strict=True))


def instances_by_dataset(data_dir: str) -> dict[str, list[Instance]]:
    """Return each dataset's (label, features) instances in file order."""
    datasets = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "spam_instances"), key=lambda row: row["line_id"]
    ):
        match fields(row["line"]):
            case [_, label, *tokens] if all(
                re.fullmatch("[+-]?[0-9]{1,18}", t) for t in tokens
            ):
                datasets[row["dataset"]].append(
                    (int(label == "spam"), list(map(int, tokens)))
                )
    return datasets


def train_averaged_sgd(
    instances: list[Instance], shard_size: int, epochs: int
) -> dict[int, float]:
    """Train logistic regression with dense SGD, averaging consecutive shards' weights per epoch."""
    features = sorted(
        {feature for _, feature_ids in instances for feature in feature_ids}
    )
    rows = [
        (
            label,
            np.bincount(
                np.searchsorted(features, feature_ids), minlength=len(features)
            ),
        )
        for label, feature_ids in instances
    ]
    global_weights = np.zeros(len(features))
    for _ in range(epochs):
        shard_weights = []
        for start in range(0, len(rows), shard_size):
            local_weights = global_weights
            for label, counts in rows[start : start + shard_size]:
                margin = float(np.sum(local_weights * counts))
                probability = (1 + math.tanh(margin / 2)) / 2
                error = label - (
                    round(probability) if abs(margin) > 20 else probability
                )
                local_weights = local_weights + 0.002 * error * counts
            shard_weights.append(local_weights)
        global_weights = np.mean(shard_weights, axis=0)
    return dict(zip(features, global_weights.tolist(), strict=True))


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
    )


def margins(weights: dict[int, float], instances: list[Instance]) -> np.ndarray:
    """Score each instance with a linear model."""
    return np.array(
        [math.fsum(weights.get(f, 0) for f in features) for _, features in instances]
    )


def model_auc(weights: dict[int, float], instances: list[Instance]) -> float:
    """Compute a linear model's ROC-AUC."""
    return roc_auc(margins(weights, instances), [label for label, _ in instances])
