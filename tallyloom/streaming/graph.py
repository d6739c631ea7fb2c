"""Node degrees over a stream of crawled links."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.operators import graph
from tallyloom.operators.skew import skew_join
from tallyloom.sources.adjacency import filter_valid_edges
from tallyloom.sources.batch_table import KeyedTable
from tallyloom.streaming.jobs import StreamJob, foreach_batch
from tallyloom.workspace import stage

_LINK_KEYS = ["src", "dst"]


class LinkDegrees(StreamJob):
    """Count each node's distinct incoming and outgoing links in a stream with duplicates.

    Deduplication state is stored in a table rather than in memory. Each micro-batch is anti-joined
    against links from earlier batches only, so replaying a batch is idempotent.
    """

    @cached_property
    def _degrees(self) -> KeyedTable:
        schema = "node_id string, out_degree bigint, in_degree bigint"
        return self._keyed_table(schema, "node_id", additive=True)

    @cached_property
    def _links(self) -> KeyedTable:
        schema = "src string, dst string, first_batch bigint"
        return KeyedTable(self.spark, f"{self.folder}/links", schema, _LINK_KEYS)

    def _add(self, edges: DataFrame, batch_id: int) -> None:
        batch_df = stage(filter_valid_edges(edges).select(*_LINK_KEYS).distinct())
        seen_df = skew_join(
            self._links.history(before=batch_id), batch_df, _LINK_KEYS, "left_semi"
        )
        new_df = stage(batch_df.join(seen_df, _LINK_KEYS, "left_anti"))
        self._links.write(
            new_df.withColumn("first_batch", lit(batch_id).cast("long")), batch_id
        )
        self._degrees.write(graph.degrees(new_df), batch_id)

    def _writer(self, edges: DataFrame) -> DataStreamWriter:
        return foreach_batch(edges, self._add)

    def result(self) -> DataFrame:
        return self._degrees.read()
