"""Index a corpus and run search queries.

The corpus is split into documents of ``lines_per_document`` consecutive lines, including blank
lines, numbered from 0 across all works. Searches run the saved ``search_queries`` unless ``terms``
supplies ad-hoc queries, which are strings of space-separated terms, numbered from 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyloom.operators import indexing, search
from tallyloom.operators.indexing import LINES_PER_DOCUMENT
from tallyloom.sources.index_files import read_postings, write_index
from tallyloom.sources.inputs import Source, load, repartition_if_small
from tallyloom.sources.reports import RunReport, write_report
from tallyloom.sources.tables import SCHEMAS, from_rows
from tallyloom.workspace import new_staging_path, scratch

__all__ = [
    "line_documents",
    "term_frequencies",
    "inverted_index_build",
    "boolean_search_report",
    "search_and",
    "search_or",
    "search_df_normalized",
    "search_phrase",
]

REPORTED_TERMS = 10


def line_documents(
    spark: SparkSession, source: Source, *, lines_per_document: int = LINES_PER_DOCUMENT
) -> DataFrame:
    """Assemble corpus lines into documents for displaying search hits."""
    return indexing.assemble_documents(
        load(spark, source, "corpus_lines"), lines_per_document
    )


def term_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Build flat postings with term and document frequencies for the ``documents`` table."""
    documents = repartition_if_small(load(spark, source, "documents"))
    return indexing.with_document_frequency(indexing.postings(documents))


def store_index(
    spark: SparkSession,
    source: Source,
    path: str,
    lines_per_document: int = LINES_PER_DOCUMENT,
) -> DataFrame:
    """Write the corpus index to ``path`` and return the stored segments."""
    postings = indexing.line_postings(
        load(spark, source, "corpus_lines"), lines_per_document
    )
    return write_index(indexing.index_segments(postings), path)


def top_terms_by_doc_frequency(segments: DataFrame) -> DataFrame:
    """Return ``term, df`` for the top terms, ordered by descending document frequency."""
    frequencies = indexing.document_frequencies(segments)
    return frequencies.orderBy(desc("df"), "term").limit(REPORTED_TERMS)


@scratch()
def inverted_index_build(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    lines_per_document: int = LINES_PER_DOCUMENT,
) -> DataFrame:
    """Build and write the inverted index, and report the top terms by document frequency.

    The index is stored as size-bounded segments; the result merges them into one row per term.
    """
    output = output or new_staging_path(spark, "index")
    segments = store_index(spark, source, output, lines_per_document)
    RunReport(spark, output).facts(
        top_terms=dict(top_terms_by_doc_frequency(segments).collect())
    )
    return indexing.merge_posting_segments(segments)


def _queries(
    spark: SparkSession, source: Source, terms: Sequence[str] | None
) -> DataFrame:
    if terms is None:
        return load(spark, source, "search_queries")
    query_rows = [(query_id, query.split()) for query_id, query in enumerate(terms, 1)]
    return from_rows(spark, query_rows, SCHEMAS["search_queries"])


@scratch()
def boolean_search_report(
    spark: SparkSession,
    source: Source,
    *,
    terms: Sequence[str] | None = None,
    index: str | None = None,
    output: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Run all queries against a stored index in AND and OR mode, and report the top hits.

    ``index`` is the output path of ``inverted_index_build``. If omitted, an index is built first.
    """
    if index is None:
        index = new_staging_path(spark, "index")
        store_index(spark, source, index)
    queries = _queries(spark, source, terms)
    query_terms = search.explode_query_terms(queries)
    report = search.build_search_report(
        read_postings(spark, index, query_terms), queries, query_terms, top
    )
    ordered = report.orderBy("query_id", "mode", "rank")
    return write_report(ordered, output or new_staging_path(spark, "search_report"))


def _load_postings_and_terms(
    spark: SparkSession, source: Source, terms: Sequence[str] | None, index: str | None
) -> tuple[DataFrame, DataFrame]:
    query_terms = search.explode_query_terms(_queries(spark, source, terms))
    if index:
        return read_postings(spark, index, query_terms), query_terms
    return (
        indexing.line_postings_for_terms(
            repartition_if_small(load(spark, source, "corpus_lines")), query_terms
        ),
        query_terms,
    )


def search_and(
    spark: SparkSession,
    source: Source,
    *,
    terms: Sequence[str] | None = None,
    index: str | None = None,
) -> DataFrame:
    """Rank all documents that contain every query term, using ``index`` or the corpus."""
    return search.search(
        *_load_postings_and_terms(spark, source, terms, index), mode="and"
    )


def search_or(
    spark: SparkSession,
    source: Source,
    *,
    terms: Sequence[str] | None = None,
    index: str | None = None,
) -> DataFrame:
    """Rank all documents that contain any query term, using ``index`` or the corpus."""
    return search.search(
        *_load_postings_and_terms(spark, source, terms, index), mode="or"
    )


def search_df_normalized(
    spark: SparkSession,
    source: Source,
    *,
    terms: Sequence[str] | None = None,
    index: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Return the top documents per query, weighting terms by inverse document frequency."""
    return search.search_by_tf_idf(
        *_load_postings_and_terms(spark, source, terms, index), top=top
    )


def search_phrase(
    spark: SparkSession, source: Source, *, terms: Sequence[str] | None = None
) -> DataFrame:
    """Find all exact phrase matches for each query. Matches cannot span lines."""
    query_terms = search.explode_query_terms(_queries(spark, source, terms))
    return search.find_phrase_occurrences(
        repartition_if_small(load(spark, source, "corpus_lines")), query_terms
    )
