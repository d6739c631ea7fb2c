"""Pointwise mutual information (PMI) of words that co-occur in a line or form a bigram.

Both statistics compute pair counts, marginal counts and the grand total in one pass, as rows of a
single table where null means "any word". A word is at least as frequent as any pair containing it,
so the minimum count filter can be applied before the self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tallyloom.functions.numeric import pmi
from tallyloom.functions.text import (
    drop_first,
    take_first,
    tokens,
    sorted_distinct_words,
)
from tallyloom.operators.ordering import top_per_group
from tallyloom.operators.skew import skew_join
from tallyloom.operators.words import extract_bigrams
from tallyloom.workspace import stage

# Both statistics use this many leading tokens of each line, which gives at most 780 pairs.
CONTEXT_TOKENS = 40


def _context_words(max_tokens: int) -> Column:
    """Return the sorted distinct words among the first ``max_tokens`` tokens of ``line``."""
    return sorted_distinct_words(take_first(tokens("line"), max_tokens))


def _score_pmi(counts: DataFrame, min_count: int, ordered: bool) -> DataFrame:
    """``x, y, pmi, count`` from counts with margins. Unordered pairs use one margin for both."""
    frequent = stage(counts.filter(col("count") >= min_count))
    x_counts = frequent.filter("x is not null and y is null").select("x", "count")
    y_counts = frequent.filter("x is null and y is not null").select("y", "count")
    total = frequent.filter("x is null and y is null").select("count").scalar()
    pairs = frequent.filter("x is not null and y is not null")
    pairs = skew_join(pairs, x_counts.toDF("x", "x_count"), ["x"])
    pairs = skew_join(
        pairs, (y_counts if ordered else x_counts).toDF("y", "y_count"), ["y"]
    )
    return pairs.select(
        "x", "y", pmi("count", "x_count", "y_count", total).alias("pmi"), "count"
    )


def cooccurrence_pmi(
    lines: DataFrame, min_count: int, max_tokens: int = CONTEXT_TOKENS
) -> DataFrame:
    """``x, y, pmi, count`` with ``x < y``, for words that share ``min_count`` lines or more.

    Probabilities are shares of the lines that hold at least two distinct words.
    """
    words = array_append(_context_words(max_tokens), lit(None).cast("string"))
    n_words = size("words") - 1
    # Pair each word with the later words and the trailing null (its marginal count). The null
    # pairs only with itself (the grand total).
    counts = (
        lines.select(words.alias("words"))
        .select(
            "words", posexplode(when(n_words >= 2, col("words"))).alias("place", "x")
        )
        .select(
            "x",
            explode(drop_first("words", least(col("place") + 1, n_words))).alias("y"),
        )
        .groupBy("x", "y")
        .count()
    )
    return _score_pmi(counts, min_count, ordered=False)


def adjacent_pmi(
    lines: DataFrame, min_count: int, max_tokens: int | None = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``w1, w2, pmi, count`` for bigrams that occur at least ``min_count`` times."""
    counts = extract_bigrams(lines, max_tokens).toDF("x", "y").cube("x", "y").count()
    return _score_pmi(counts, min_count, ordered=True).withColumnsRenamed(
        {"x": "w1", "y": "w2"}
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each unordered pair as both ``(x, y)`` and ``(y, x)``."""
    swapped = struct(col("y").alias("x"), col("x").alias("y"))
    return pairs.select(inline(array(struct("x", "y"), swapped)), "pmi", "count")


def top_partners_by_pmi(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return each word's ``top_n`` partners by PMI from unordered pairs, with their ``rank``."""
    return top_per_group(
        symmetrize_pairs(pairs), ["x"], [desc("pmi"), desc("count"), "y"], top_n
    )


def frequent_pairs(
    lines: DataFrame, one_in_n: int, max_tokens: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``x, y, count`` for pairs making up at least ``1 / one_in_n`` of all co-occurrences.

    Uses Apriori pruning: both words of a frequent pair must meet the count threshold themselves.
    A line has at most twice as many words as pairs, so there are at most ``2 * one_in_n`` candidate
    words regardless of corpus size. They are broadcast, and only pairs of candidates are counted.
    """
    n_words = size("words")
    exploded = lines.select(_context_words(max_tokens).alias("words")).select(
        "words", posexplode(when(n_words >= 2, col("words"))).alias("place", "x")
    )
    # A word pairs with every word before it, so the positions sum to the total number of pairs.
    word_counts = stage(
        exploded.groupBy("x").agg(expr("count(*) as count"), expr("sum(place) as n"))
    )
    is_frequent = col("count") >= lit(
        word_counts.select(F.sum("n") / one_in_n).first()[0]
    )
    candidates = broadcast(word_counts.filter(is_frequent).select("x"))
    return (
        exploded.join(candidates, "x", "left_semi")
        .select("x", explode(drop_first("words", col("place") + 1)).alias("y"))
        .join(candidates.toDF("y"), "y", "left_semi")
        .groupBy("x", "y")
        .count()
        .filter(is_frequent)
    )
