"""Build documents, postings and the inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    size,
    sort_array,
    struct,
)

from tallyloom.functions.text import tokens
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.skew import skew_join, with_group_total

LINES_PER_DOCUMENT = 10

# Maximum range of document ids per index row. This bounds the row size for frequent terms.
DOCUMENTS_PER_SEGMENT = 262_144


def with_doc_ids(
    lines: DataFrame, lines_per_document: int = LINES_PER_DOCUMENT
) -> DataFrame:
    """Add a zero-based ``doc_id`` that groups consecutive lines in ``line_id`` order."""
    min_id, max_id, n_lines = lines.selectExpr(
        "min(line_id)", "max(line_id)", "count(*)"
    ).first()
    if n_lines and max_id - min_id + 1 == n_lines:
        # Contiguous ids, such as those from text files, are already line numbers, so skip the sort.
        numbered = lines.withColumn("doc_id", col("line_id") - min_id)
    else:
        numbered = number_rows(lines, ["line_id"], name="doc_id")
    return numbered.withColumn("doc_id", expr(f"doc_id div {lines_per_document:d}"))


def assemble_documents(
    lines: DataFrame, lines_per_document: int = LINES_PER_DOCUMENT
) -> DataFrame:
    """Return one row per document, joining its lines with newlines and treating nulls as empty."""
    doc_lines = with_doc_ids(lines.select("line_id", "line"), lines_per_document)
    sorted_lines = sort_array(collect_list(struct("line_id", "line")))
    return doc_lines.groupBy("doc_id").agg(
        F.min("line_id").alias("first_line_id"),
        count("*").cast("int").alias("n_lines"),
        F.sum(size(tokens("line"))).alias("n_tokens"),
        array_join(sorted_lines["line"], "\n", "").alias("doc_text"),
    )


def _explode_terms(df: DataFrame, text: str, terms: DataFrame | None) -> DataFrame:
    """Replace the ``text`` column with one ``term`` row per token, limited to ``terms`` if given."""
    words = df.withColumn("term", explode(tokens(text))).drop(text)
    return (
        words
        if terms is None
        else skew_join(words, terms.select("term"), ["term"], "left_semi")
    )


def _term_frequencies(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("term", "doc_id").agg(count("*").alias("tf"))


def postings(
    df: DataFrame, text: str = "text", terms: DataFrame | None = None
) -> DataFrame:
    """Build ``term, doc_id, tf`` from ``doc_id`` and text columns, limited to ``terms`` if given."""
    return _term_frequencies(_explode_terms(df, text, terms))


def line_postings(
    lines: DataFrame, lines_per_document: int = LINES_PER_DOCUMENT
) -> DataFrame:
    """Group a corpus of lines into documents and return their postings."""
    return postings(
        with_doc_ids(lines.select("line_id", "line"), lines_per_document), "line"
    )


def line_postings_for_terms(
    lines: DataFrame, terms: DataFrame, lines_per_document: int = LINES_PER_DOCUMENT
) -> DataFrame:
    """Return ``line_postings`` for ``terms`` only. Shuffles ids and matches, never the text."""
    doc_ids = with_doc_ids(lines.select("line_id"), lines_per_document)
    return _term_frequencies(
        _explode_terms(lines, "line", terms).join(doc_ids, "line_id")
    )


def with_document_frequency(postings_df: DataFrame) -> DataFrame:
    """Add a ``df`` column to postings: the number of documents that contain the term."""
    return with_group_total(postings_df, ["term"], "df", count_if(col("tf") > 0))


def index_segments(postings_df: DataFrame) -> DataFrame:
    """Build ``term, segment, df, postings``, segmented by document id range to bound row size.

    The only shuffle is a range partitioning, so each partition holds a contiguous range of terms.
    """
    segmented = postings_df.withColumn(
        "segment", expr(f"doc_id div {DOCUMENTS_PER_SEGMENT}")
    )
    partitioned = segmented.repartitionByRange("term", "segment")
    return partitioned.groupBy("term", "segment").agg(
        count("*").alias("df"),
        sort_array(collect_list(struct("doc_id", "tf"))).alias("postings"),
    )


def document_frequencies(segments: DataFrame) -> DataFrame:
    """Return ``term, df`` for the whole index without reading any postings."""
    return segments.groupBy("term").agg(F.sum("df").alias("df"))


def merge_posting_segments(segments: DataFrame) -> DataFrame:
    """Merge each term's segments into a single ``term, df, postings`` row.

    Intended for export and inspection; search only needs the segments. On a large corpus, filter
    by term, because the postings list of a frequent term is too large for one row.
    """
    sorted_segments = sort_array(collect_list(struct("segment", "postings")))
    return segments.groupBy("term").agg(
        F.sum("df").alias("df"), flatten(sorted_segments["postings"]).alias("postings")
    )
