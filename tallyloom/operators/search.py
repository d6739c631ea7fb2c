"""Boolean and ranked retrieval: a table of queries joined to flat postings.

Queries have columns ``query_id, terms``; search functions take the output of
``explode_query_terms``. Terms match exactly, and a term listed twice scores twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    struct,
)

from tallyloom.functions.text import tokens
from tallyloom.operators.indexing import with_document_frequency
from tallyloom.operators.ordering import number_rows, top_per_group
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import stage

MODES = ("and", "or")

# Weighted scores are compared at this precision, so that summation order cannot break a tie.
TIE_DECIMALS = 12


def explode_query_terms(queries: DataFrame) -> DataFrame:
    """Return one ``query_id, terms, place, term`` row per non-null query term.

    The result is staged so that joins know its actual size before broadcasting it.
    """
    exploded = queries.select(
        "query_id", "terms", posexplode("terms").alias("place", "term")
    )
    return stage(exploded.filter("term is not null"))


def _match_any_term(postings: DataFrame, terms: DataFrame, weight: Column) -> DataFrame:
    """Score documents that match any query term; ``complete`` flags those that match all."""
    query_terms = terms.select("term", "query_id", size("terms").alias("n_terms"))
    return (
        skew_join(postings, query_terms, ["term"], "inner")
        .groupBy("query_id", "doc_id")
        .agg(
            F.sum(weight).alias("score"),
            (count("*") == F.max("n_terms")).alias("complete"),
        )
    )


def find_rarest_terms(occurrences: DataFrame, terms: DataFrame) -> DataFrame:
    """For each query, return the row of ``terms`` whose ``term`` has the fewest occurrences."""
    term_counts = skew_join(terms, occurrences.groupBy("term").count(), ["term"])
    rarest = F.min(struct("count", "place", "term", "terms")).alias("rarest")
    per_query = term_counts.groupBy("query_id").agg(rarest)
    return stage(per_query.select("query_id", "rarest.*").drop("count"))


def _match_all_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Score documents that match all query terms, using the rarest term to prune candidates."""
    postings = stage(postings)
    candidates = skew_join(
        postings.select("term", "doc_id"),
        find_rarest_terms(postings, terms),
        ["term"],
        "inner",
    )
    required_terms = candidates.select(
        "query_id",
        "doc_id",
        size("terms").alias("n_terms"),
        explode("terms").alias("term"),
    )
    return (
        required_terms.join(postings, ["term", "doc_id"])
        .groupBy("query_id", "doc_id", "n_terms")
        .agg(F.sum("tf").alias("score"), count("*").alias("n_found"))
        .filter("n_found = n_terms")
    )


def find_hits(postings: DataFrame, terms: DataFrame, mode: str) -> DataFrame:
    """Return ``query_id, doc_id, score`` for AND or OR matches, scored by summed term frequency."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    matches = (
        _match_all_terms(postings, terms)
        if mode == "and"
        else _match_any_term(postings, terms, col("tf"))
    )
    return matches.select("query_id", "doc_id", "score")


def search(postings: DataFrame, terms: DataFrame, mode: str) -> DataFrame:
    """Return all hits with a 1-based ``rank``, computed in parallel even if one query dominates."""
    sort_keys = [desc("score"), "doc_id"]
    ranked = number_rows(
        find_hits(postings, terms, mode), sort_keys, ["query_id"], name="rank"
    )
    return ranked.withColumn("rank", col("rank") + 1)


def find_phrase_occurrences(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``query_id, line_id, work_name, token_no`` for each exact phrase match.

    Each occurrence of a query's rarest term gives a candidate start position; the other terms are
    then looked up by line and position.
    """
    words = lines.select(
        "line_id", "work_name", posexplode(tokens("line")).alias("at", "term")
    )
    matched_words = stage(skew_join(words, terms.select("term"), ["term"], "left_semi"))
    candidate_starts = skew_join(
        matched_words, find_rarest_terms(matched_words, terms), ["term"], "inner"
    ).selectExpr("query_id", "line_id", "work_name", "at - place as token_no", "terms")
    occurrence_keys = ["query_id", "line_id", "work_name", "token_no"]
    return (
        candidate_starts.select(
            *occurrence_keys, size("terms").alias("n_terms"), posexplode("terms")
        )
        .selectExpr(*occurrence_keys, "n_terms", "token_no + pos as at", "col as term")
        .join(matched_words, ["line_id", "at", "term"], "left_semi")
        .groupBy(*occurrence_keys, "n_terms")
        .count()
        .filter("count = n_terms")
        .select(*occurrence_keys)
    )


def search_by_tf_idf(postings: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """``query_id, rank, doc_id, score`` for each query's best hits by summed ``tf / df``."""
    matches = _match_any_term(
        with_document_frequency(postings), terms, col("tf") / col("df")
    )
    sort_keys = [F.round("score", TIE_DECIMALS).desc(), "doc_id"]
    top_hits = top_per_group(matches, ["query_id"], sort_keys, top)
    return top_hits.select("query_id", "rank", "doc_id", "score")


def build_search_report(
    postings: DataFrame, queries: DataFrame, terms: DataFrame, top: int
) -> DataFrame:
    """Return each query's hit count and top documents in both modes; rank 0 means no hits."""
    keys = ["query_id", "mode"]
    mode = explode(lit(list(MODES)))
    matches = stage(_match_any_term(postings, terms, col("tf")))
    hits = matches.withColumn("mode", mode).filter("complete or mode = 'or'")
    return (
        queries.select("query_id", mode.alias("mode"))
        .join(hits.groupBy(*keys).agg(count("*").alias("hits")), keys, "left")
        .join(top_per_group(hits, keys, [desc("score"), "doc_id"], top), keys, "left")
        .select(*keys, "hits", "rank", "doc_id", "score")
        .fillna(0, ["hits", "rank"])
    )
