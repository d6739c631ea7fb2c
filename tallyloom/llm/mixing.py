"""Mix sources to target weights, fitting each word budget by subset sum.

Each source is repeated for as many full epochs as its target allows. For the remainder, documents
are counted by exact length. Most of that budget is allocated proportionally across lengths to
preserve their distribution; a bounded knapsack over the remaining counts then fits the rest to the
nearest achievable word count. Documents of the same length are sampled in seeded hash order.

Each (source, length) pair, or cell, therefore needs only a hash cutoff to identify its sampled
documents. These cutoffs are broadcast so the mix can be built without shuffling the text.
"""

import math
import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.llm.batches import sanitize_text
from tallyloom.llm.corpus import repeat_rows, row_key
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import stage

# Number of words in each budget reserved for the knapsack step.
KNAPSACK_WORDS = 2**18
# Maximum number of cutoffs to broadcast. Each is a row of four longs.
MAX_CUT_OFFS = 500_000


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _stratum_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _sampling_key(doc_id: str, seed: int) -> Column:
    """Return the seeded hash that orders documents for sampling."""
    return xxhash64(doc_id, lit(seed)).alias("draw")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight = get(lit(list(cycle)), (col("position") % len(cycle)).cast("int"))
    return sources.select("source", weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    size = col("source_size")
    weight = col("weight")
    limit = size * max_repeats
    rate = 0.0
    while True:
        is_capped = weight * rate >= limit
        remaining = F.sum(size) * budget_share - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        (next_rate,) = sources.select(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            target = least(weight * rate, limit.cast("double"))
            return sources.select("stratum", "source_size", target.alias("target"))
        rate = float(next_rate)


def nearest_subset(
    lengths: np.ndarray, counts: np.ndarray, target: float, seed: int
) -> np.ndarray:
    """Return the document counts per length whose total word count is closest to ``target``.

    This is a bounded knapsack over a bitset of reachable sums. Counts are split into items of
    1, 2, 4, ... documents, which are tried in a seeded order until the target is reached. Ties are
    broken in favour of the smaller sum.
    """
    budget, items = round(target), []
    for length_idx in np.flatnonzero((lengths > 0) & (lengths < 2 * budget)).tolist():
        remaining = min(int(counts[length_idx]), 2 * budget // int(lengths[length_idx]))
        size = 1
        while remaining:
            items.append((length_idx, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = 2 * size
    random.Random(seed).shuffle(items)

    # A sum of twice the budget or more is no closer than the empty subset.
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_idx, (length_idx, size) in enumerate(items):
        if reachable[budget]:
            break
        n_words = size * lengths[length_idx]
        new_sums = np.flatnonzero(reachable[:-n_words] > reachable[n_words:]) + n_words
        reachable[new_sums], backpointers[new_sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - target).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        length_idx, size = items[backpointers[total]]
        quotas[length_idx] += size
        total -= size * lengths[length_idx]
    return quotas


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: float, seed: int
) -> np.ndarray:
    """Return the document quota per length to meet ``budget``. ``lengths`` must be descending."""
    total_words = sum(map(math.prod, zip(lengths.tolist(), counts.tolist())))
    pro_rata_budget = max(int(budget) - KNAPSACK_WORDS, 0)
    quotas = np.zeros_like(counts)
    cum_words = 0
    allocated = 0
    # Carry the rounding remainder from each length to the next shorter one.
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        if length:
            cum_words += length * count
            quotas[i] = quota = min(
                count,
                (pro_rata_budget * cum_words // total_words - allocated) // length,
            )
            allocated += quota * length
    return quotas + nearest_subset(lengths, counts - quotas, budget - allocated, seed)


def _compute_quotas(histogram: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of extra documents per source and length."""

    def fit_source(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending")])
        target = group["target"][0].as_py()
        source_size = group["source_size"][0].as_py()
        epochs = round(target) // max(source_size, 1)
        budget = max(target - epochs * source_size, 0)
        quotas = fit_budget(
            group["size"].to_numpy(), group["count"].to_numpy(), budget, seed
        )
        with_epochs = group.append_column("epochs", pa.repeat(epochs, len(group)))
        return with_epochs.append_column("quota", pa.array(quotas)).drop_columns(
            "count"
        )

    schema = (
        "stratum struct<source: string>, size long, source_size long, target double, "
        "epochs long, quota long"
    )
    # A source of n words has fewer than sqrt(2 n) + 1 distinct lengths, so groups stay small.
    by_source = skew_join(histogram, targets, ["stratum"]).groupBy("stratum")
    return by_source.applyInArrow(fit_source, schema)


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "budget_share must not be negative, and max_repeats must be at least 1"
        )
    size = word_count("text").alias("size")
    doc_sizes = stage(docs.select(row_key(), _stratum_key(), size))
    histogram = stage(doc_sizes.groupBy("stratum", "size").count())
    source_weights = weights.groupBy(_stratum_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        histogram.groupBy("stratum")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .join(source_weights, "stratum", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    targets = _allocate_budget(stage(sources), budget_share, max_repeats)
    quotas = stage(_compute_quotas(histogram, targets, seed))

    with_sampling_key = doc_sizes.select("*", _sampling_key("row_key.doc_id", seed))
    ranked = number_rows(
        with_sampling_key, ["draw", "row_key"], within=["stratum", "size"]
    )
    copies = col("epochs") + (col("position") < col("quota")).cast("long")
    return skew_join(stage(ranked), quotas, ["stratum", "size"]).withColumn(
        "copies", copies
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include, without shuffling the text.

    Returns ``doc_id, size, source_size, target, taken, source, copies``, with sizes in words.
    A null source forms its own group, a null text has size 0, and duplicate rows are separate
    documents. Documents of size 0 appear only in full epochs. Documents of equal length are ordered
    by a seeded hash of ``doc_id``, including nulls, so the result does not depend on partitioning.
    Empty input returns no rows, and other columns are dropped.

    Args:
        weights: ``source, weight``. Sources without a positive weight are excluded.
        budget_share: the size of the mix, as a multiple of the size of ``docs``.
        max_repeats: the maximum number of copies of a document.
    """
    plan = _build_plan(docs, weights, budget_share, max_repeats, seed)
    sampled_words = (col("size") * col("copies")).alias("taken")
    size_cols = ["size", "source_size", "target", sampled_words]
    return plan.select("row_key.doc_id", *size_cols, "stratum.source", "copies")


def _cell_key(stratum: Column, size: Column) -> Column:
    """Build a fixed-width join key from a source and a document length."""
    return struct(xxhash64(stratum).alias("source"), size.alias("size")).alias("cell")


def _sampling_cutoffs(plan: DataFrame) -> DataFrame:
    """Return ``cell, epochs, last_draw``. Documents with ``draw <= last_draw`` get one extra copy.

    A cell is omitted if its cutoff splits rows with the same ``doc_id``, since they share a hash.
    Above ``MAX_CUT_OFFS`` cells, only those with over ``1 / MAX_CUT_OFFS`` of the words are kept.
    """
    has_extra_copy = col("copies") > col("epochs")
    cells = plan.groupBy("cell", "epochs").agg(
        F.max(when(has_extra_copy, col("draw"))).alias("last_draw"),
        F.min(when(~has_extra_copy, col("draw"))).alias("next_draw"),
        F.sum("size").alias("words"),
    )
    cutoffs = stage(cells.filter("coalesce(last_draw < next_draw, true)"))
    n_cells, total_words = cutoffs.select(F.count("*"), F.sum("words")).first()
    if n_cells > MAX_CUT_OFFS:
        cutoffs = cutoffs.filter(col("words") > total_words // MAX_CUT_OFFS)
    return cutoffs.select("cell", "epochs", "last_draw")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by repeating each row as specified by ``plan_mix``, preserving all columns.

    A text is shuffled for a join with the plan only if its cell has no broadcast cutoff.
    """
    plan = _build_plan(docs, weights, budget_share, max_repeats, seed)
    plan = plan.select("*", _cell_key(col("stratum"), col("size")))
    cutoffs = broadcast(_sampling_cutoffs(plan))
    keyed_docs = docs.select(
        struct("*").alias("row"),
        _cell_key(_stratum_key(), word_count("text")),
        _sampling_key("doc_id", seed),
    )
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    repeats = array_repeat(lit(0), (col("epochs") + extra_copy).cast("int"))
    mixed = (
        keyed_docs.join(cutoffs, "cell").select("row", explode(repeats)).select("row.*")
    )

    unmatched_plan = plan.join(cutoffs, "cell", "left_anti")
    counts = stage(
        unmatched_plan.groupBy("row_key").agg(F.sum("copies").alias("copies"))
    )
    if counts.isEmpty():
        return mixed
    unmatched_docs = keyed_docs.join(cutoffs, "cell", "left_anti").select("row.*")
    return mixed.union(repeat_rows(unmatched_docs, counts))
