"""End-to-end text pipeline that builds reports, an index and search results from a corpus."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, desc, element_at, lit, row_number

from tallyloom.concurrency import map_concurrently
from tallyloom.plans.search import (
    boolean_search_report,
    store_index,
    top_terms_by_doc_frequency,
)
from tallyloom.plans.text import bigram_frequency, bigram_pmi
from tallyloom.sources.inputs import Source
from tallyloom.sources.reports import write_report
from tallyloom.workspace import new_staging_path, scratch

__all__ = ["text_study_run"]


def _build_summary(
    name: str, report: DataFrame, word_cols: Sequence[str], value: Column
) -> DataFrame:
    """Convert a small report to the common summary schema, ranked by value, count and words."""
    rank = row_number().over(Window.orderBy(value.desc(), desc("count"), *word_cols))
    columns = [lit(name), rank, concat_ws(" ", *word_cols), "count", value]
    return report.select(*columns).toDF("report", "rank", "item", "count", "value")


@scratch()
def text_study_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    terms: Sequence[str] = ("perfect here", "when then now"),
    min_count: int = 10,
) -> DataFrame:
    """Run the text study: bigram and collocation reports, an index, and ad-hoc searches on it.

    Writes ``bigrams/``, ``pmi/``, ``index/``, ``terms/`` and ``searches/``, overwriting existing
    output, and returns the union of the reports. Each entry in ``terms`` is a query of
    space-separated terms. Use ``boolean_search_report`` to run more queries on the stored index.
    """
    output = output or new_staging_path(spark, "text_study")
    queries = list(dict.fromkeys(" ".join(query.split()) for query in terms))

    def run_bigrams() -> DataFrame:
        report = bigram_frequency(spark, source, output=f"{output}/bigrams")
        return _build_summary("bigrams", report, ["w1", "w2"], col("rel_freq"))

    def run_collocations() -> DataFrame:
        report = bigram_pmi(spark, source, output=f"{output}/pmi", min_count=min_count)
        return _build_summary("pmi", report, ["w1", "w2"], col("pmi"))

    def run_searches() -> DataFrame:
        index_path = f"{output}/index"
        top_terms = write_report(
            top_terms_by_doc_frequency(store_index(spark, source, index_path)),
            f"{output}/terms",
        )
        hits = boolean_search_report(
            spark, source, terms=queries, index=index_path, output=f"{output}/searches"
        )
        query = element_at(
            lit(queries).cast("array<string>"), col("query_id").cast("int")
        )
        item = col("doc_id").cast("string")
        score = col("score").cast("double")
        results = hits.select(
            concat_ws(":", "mode", query), "rank", item, "hits", score
        )
        counts = top_terms.withColumnRenamed("df", "count")
        return _build_summary(
            "terms", counts, ["term"], lit(None).cast("double")
        ).union(results)

    reports = map_concurrently(
        spark, lambda fn: fn(), [run_bigrams, run_collocations, run_searches]
    )
    return reduce(DataFrame.union, reports)
