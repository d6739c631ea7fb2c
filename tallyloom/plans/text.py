"""Word, bigram and association statistics for a line-oriented corpus.

Words are runs of ASCII letters in the lowercased line. Bigrams and co-occurrences never cross line
boundaries. Reports are CSV files with a header row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyloom.operators import associations, sketches, words
from tallyloom.operators.associations import CONTEXT_TOKENS
from tallyloom.sources.inputs import Source, load_text
from tallyloom.sources.reports import write_report
from tallyloom.sources.tables import write_table
from tallyloom.workspace import new_staging_path, scratch

__all__ = [
    "word_count",
    "perfect_followers",
    "vocabulary_ranked",
    "bigram_frequency",
    "bigram_stripes",
    "top_followers_per_word",
    "bigram_pmi",
    "cooccurrence_pmi_pairs",
    "cooccurrence_pmi_stripes",
    "pmi_top_neighbours",
    "approx_vocabulary_size",
    "approx_frequent_pairs",
]


def word_count(
    spark: SparkSession, source: Source, *, output: str | None = None, top: int = 10
) -> DataFrame:
    """Report the most frequent words."""
    counts = words.count_words(load_text(spark, source))
    top_words = counts.orderBy(desc("count"), "token").limit(top)
    return write_report(top_words, output or new_staging_path(spark, "word_count"))


def perfect_followers(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    word: str = "perfect",
    min_count: int = 2,
) -> DataFrame:
    """Report words directly following ``word`` at least ``min_count`` times, most common first."""
    counts = words.count_followers(load_text(spark, source), word, min_count)
    ordered = counts.orderBy(desc("count"), "follower")
    return write_report(ordered, output or new_staging_path(spark, "followers"))


def vocabulary_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the vocabulary by frequency and compute cumulative token coverage."""
    return words.rank_vocabulary(load_text(spark, source))


def _load_bigram_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    return words.with_relative_frequencies(
        words.count_bigrams(load_text(spark, source))
    )


def bigram_frequency(
    spark: SparkSession, source: Source, *, output: str | None = None, top: int = 50
) -> DataFrame:
    """Report the bigrams with the highest relative frequency, P(w2 | w1)."""
    top_bigrams = words.top_bigrams_by_rel_freq(
        _load_bigram_frequencies(spark, source), top
    )
    return write_report(
        top_bigrams, output or new_staging_path(spark, "bigram_frequency")
    )


def bigram_stripes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    top: int = 50,
    max_entries: int | None = None,
) -> DataFrame:
    """Return each word's next-word distribution as one row, and report the top bigrams.

    ``entries/`` stores one row per bigram, and ``top/`` the report. The result is a lazy view that
    groups the entries by word; stripes longer than ``max_entries`` are split across rows.
    """
    output = output or new_staging_path(spark, "bigram_stripes")
    entries = write_table(_load_bigram_frequencies(spark, source), f"{output}/entries")
    write_report(words.top_bigrams_by_rel_freq(entries, top), f"{output}/top")
    return words.build_stripes(entries.drop("rel_freq"), max_entries)


def top_followers_per_word(
    spark: SparkSession, source: Source, *, top: int = 5, min_count: int = 2
) -> DataFrame:
    """Build a next-word table from every word's most frequent followers."""
    ranked = words.top_followers(
        _load_bigram_frequencies(spark, source), top, min_count
    )
    return ranked.select("w1", "rank", "w2", "count", "rel_freq")


@scratch()
def bigram_pmi(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    min_count: int = 10,
    top: int = 100,
    max_tokens: int | None = CONTEXT_TOKENS,
) -> DataFrame:
    """Report the top collocations: bigrams ranked by pointwise mutual information (PMI)."""
    scored = associations.adjacent_pmi(load_text(spark, source), min_count, max_tokens)
    top_bigrams = scored.orderBy(desc("pmi"), desc("count"), "w1", "w2").limit(top)
    return write_report(top_bigrams, output or new_staging_path(spark, "bigram_pmi"))


@scratch()
def cooccurrence_pmi_pairs(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    min_count: int = 5,
    max_tokens: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Report unordered word pairs that co-occur in at least ``min_count`` lines, top PMI first."""
    pairs = associations.cooccurrence_pmi(
        load_text(spark, source), min_count, max_tokens
    )
    ordered = pairs.orderBy(desc("pmi"), "x", "y")
    return write_report(ordered, output or new_staging_path(spark, "pmi_pairs"))


@scratch()
def cooccurrence_pmi_stripes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    min_count: int = 5,
    max_tokens: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Report co-occurrence PMI for both orderings of each pair, to allow lookup by either word."""
    pairs = associations.cooccurrence_pmi(
        load_text(spark, source), min_count, max_tokens
    )
    ordered = associations.symmetrize_pairs(pairs).orderBy(desc("pmi"), "x", "y")
    return write_report(ordered, output or new_staging_path(spark, "pmi_stripes"))


def pmi_top_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 10,
    min_count: int = 5,
    max_tokens: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Build a related-words table from each word's top co-occurring words by PMI."""
    pairs = associations.cooccurrence_pmi(
        load_text(spark, source), min_count, max_tokens
    )
    return associations.top_partners_by_pmi(pairs, top).select(
        "x", "rank", "y", "pmi", "count"
    )


def approx_vocabulary_size(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct words and bigrams per work and overall, to size the exact jobs."""
    return sketches.estimate_vocabulary_sizes(load_text(spark, source))


def approx_frequent_pairs(
    spark: SparkSession,
    source: Source,
    *,
    one_in: int = 10_000,
    max_tokens: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Find the word pairs that co-occur in the most lines, pruning infrequent candidates.

    Uses the first ``max_tokens`` tokens of each line, as in the PMI jobs. Only pairs that cannot
    reach the threshold are pruned, so the returned counts are exact.
    """
    pairs = associations.frequent_pairs(load_text(spark, source), one_in, max_tokens)
    return pairs.withColumnRenamed("count", "estimated_count")
