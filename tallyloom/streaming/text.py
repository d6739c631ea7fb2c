"""Counts and alerts over a stream of text lines."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.operators import search, words
from tallyloom.operators.indexing import postings
from tallyloom.sources.batch_table import KeyedTable
from tallyloom.streaming.jobs import StreamJob, foreach_batch


class WordCounts(StreamJob):
    """Maintain running word counts over a stream's ``line`` column.

    Each micro-batch adds its counts to the persisted table, so no vocabulary is held in memory.
    """

    @cached_property
    def _counts(self) -> KeyedTable:
        return self._keyed_table("token string, count bigint", "token", additive=True)

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            lines, lambda df, n: self._counts.write(words.count_words(df), n)
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class BigramFrequencies(StreamJob):
    """Maintain running bigram counts.

    Relative frequencies are computed on read because one new bigram changes the frequency of every
    bigram with the same first word.
    """

    @cached_property
    def _counts(self) -> KeyedTable:
        return self._keyed_table(
            "w1 string, w2 string, count bigint", "w1", "w2", additive=True
        )

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            lines, lambda df, n: self._counts.write(words.count_bigrams(df), n)
        )

    def result(self) -> DataFrame:
        return words.with_relative_frequencies(self._counts.read())


class QueryAlerts(StreamJob):
    """Emit an alert for each incoming line that contains every term of a saved query."""

    def __init__(self, spark: SparkSession, job_dir: str, queries: DataFrame):
        super().__init__(spark, job_dir)
        self._queries = queries
        self._alerts = self._batch_table(
            "query_id bigint, line_id bigint, work_name string, score bigint"
        )

    def _raise_alerts(self, lines: DataFrame, batch_id: int) -> None:
        documents = lines.select(struct("line_id", "work_name").alias("doc_id"), "line")
        terms = search.explode_query_terms(self._queries)
        hits = search.find_hits(postings(documents, "line", terms), terms, "and")
        self._alerts.write(hits.select("query_id", "doc_id.*", "score"), batch_id)

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return foreach_batch(lines, self._raise_alerts)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("batch")
