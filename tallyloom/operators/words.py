"""Word and bigram statistics over a DataFrame with a ``line`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from tallyloom.functions.text import bigrams, take_first, tokens
from tallyloom.operators.ordering import (
    running_totals,
    split_large_groups,
    top_per_group,
)
from tallyloom.operators.skew import with_group_total
from tallyloom.workspace import stage


def count_words(lines: DataFrame) -> DataFrame:
    """Return ``token, count`` for every word. Supports streaming DataFrames."""
    return lines.select(explode(tokens("line")).alias("token")).groupBy("token").count()


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Return each word with its counts, frequency rank and cumulative share of all tokens."""
    # Append each line's distinct words to its words, so one pass yields token and line counts.
    exploded = (
        lines.select(tokens("line").alias("words"))
        .selectExpr(
            "size(words) as n_words", "concat(words, array_distinct(words)) as words"
        )
        .select("n_words", posexplode_outer("words").alias("place", "token"))
        .filter("token is not null")
    )
    is_occurrence = col("place") < col("n_words")
    counts = exploded.groupBy("token").agg(
        count_if(is_occurrence).alias("count"),
        count_if(~is_occurrence).alias("n_lines"),
        lit(1).alias("words"),
    )
    return running_totals(counts, [desc("count"), "token"], ["words", "count"]).select(
        "token",
        "count",
        "n_lines",
        col("running_words").alias("rank"),
        (col("running_count") / col("total_count")).alias("cumulative_share"),
    )


def extract_bigrams(lines: DataFrame, max_tokens: int | None = None) -> DataFrame:
    """Return one ``w1, w2`` row for each pair of adjacent words in a line."""
    words = lines.select(take_first(tokens("line"), max_tokens).alias("words"))
    return words.select(inline(bigrams("words")).alias("w1", "w2"))


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return ``w1, w2, count`` for every bigram. Supports streaming DataFrames."""
    return extract_bigrams(lines).groupBy("w1", "w2").count()


def count_followers(lines: DataFrame, word: str, min_count: int) -> DataFrame:
    """Return ``follower, count`` for the words that directly follow ``word``."""
    candidates = lines.filter(lower("line").contains(word))
    return (
        extract_bigrams(candidates)
        .filter(col("w1") == word)
        .groupBy(col("w2").alias("follower"))
        .count()
        .filter(col("count") >= min_count)
    )


def with_relative_frequencies(counts: DataFrame) -> DataFrame:
    """Add ``rel_freq``: each bigram's count divided by the total count for its ``w1``."""
    with_totals = with_group_total(counts, ["w1"], "total", F.sum("count"))
    return with_totals.withColumn("rel_freq", col("count") / col("total")).drop("total")


def top_bigrams_by_rel_freq(frequencies: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` bigrams by relative frequency, then count."""
    ordered = frequencies.orderBy(desc("rel_freq"), desc("count"), "w1", "w2")
    return ordered.limit(top).select("w1", "w2", "rel_freq", "count")


def top_followers(frequencies: DataFrame, top: int, min_count: int) -> DataFrame:
    """Return each word's ``top`` most frequent followers, with ``rank``."""
    frequent = frequencies.filter(col("count") >= min_count)
    return top_per_group(frequent, ["w1"], [desc("count"), "w2"], top)


def _stripe_entry(entry: Column) -> Column:
    count = entry["count"].alias("count")
    return struct(
        entry["w2"].alias("w2"), count, (count / col("total")).alias("rel_freq")
    )


def build_stripes(counts: DataFrame, max_entries: int | None = None) -> DataFrame:
    """Group bigram counts into ``w1, total, stripe`` rows, with followers in alphabetical order.

    A stripe holds one entry per distinct follower, regardless of its frequency. If that is still
    too large for one row, ``max_entries`` splits the stripe across rows numbered by ``part``.
    """
    entries = sort_array(collect_list(struct("w2", "count"))).alias("stripe")
    if max_entries is None:
        grouped = counts.groupBy("w1").agg(F.sum("count").alias("total"), entries)
    else:
        with_totals = stage(with_group_total(counts, ["w1"], "total", F.sum("count")))
        parts = split_large_groups(with_totals, ["w2"], ["w1"], max_entries).fillna(
            0, ["part"]
        )
        grouped = parts.groupBy("w1", "part", "total").agg(entries)
    return grouped.withColumn("stripe", transform("stripe", _stripe_entry))
