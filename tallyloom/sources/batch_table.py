"""Parquet tables partitioned by batch id, with idempotent writes so batches can be retried."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from tallyloom.sources.filesystem import OwnedFolders, SharedPath
from tallyloom.sources.tables import from_rows

# Soft limit on input bytes per micro-batch; remaining input is deferred to the next batch.
BYTES_PER_BATCH = 64 * 2**30

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchTable:
    """A table stored in ``batch=<n>`` partitions. A retried batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._row_schema = schema
        self._schema = f"{schema}, batch bigint"
        self._own = OwnedFolders(spark)
        self.columns = StructType.fromDDL(schema).names

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write one batch, overwriting any previous attempt."""
        writer = (
            rows.select(*self.columns)
            .write.mode("overwrite")
            .option(_SUCCESS_MARKER_OPTION, True)
        )
        writer.parquet(f"{self._path}/batch={batch}")
        self._own.add(f"{self._path}/batch={batch}")

    def expire(self, before: int) -> None:
        """Delete batches with an id below ``before``, but only those written by this run."""
        self._own.remove(
            f"{self._path}/batch={n}" for n in self.batches() if n < before
        )

    def batches(self) -> list[int]:
        """Return the ids of committed batches in ascending order."""
        markers = SharedPath(self._spark, f"{self._path}/batch=*/_SUCCESS").matches()
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        batch_ids = self.batches() if batches is None else batches
        if not batch_ids:
            return from_rows(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*(f"{self._path}/batch={batch}" for batch in batch_ids))

    def stream(self, max_bytes: int = BYTES_PER_BATCH) -> DataFrame:
        """Read the table as a stream. Batches already consumed must not be rewritten."""
        reader = self._spark.readStream.schema(self._row_schema)
        reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(self._path, recursiveFileLookup=True)


class KeyedTable:
    """A merge-on-read table with one row per key, for updates spread across the key space.

    Each batch stores only its changes: upserts or, in an ``additive`` table, increments. Every
    ``snapshot_every``-th batch writes a full snapshot instead, which bounds the number of batches
    merged on read. Batches this run wrote before the previous snapshot are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        additive: bool = False,
        snapshot_every: int = 20,
    ):
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._keys = keys
        self._combine = F.sum if additive else partial(max_by, ord="batch")
        self._snapshot_every = snapshot_every

    def history(self, before: float) -> DataFrame:
        """Return the snapshot and change rows that ``read`` merges, covering every current key."""
        snapshot_ids = [batch for batch in self._snapshots.batches() if batch < before][
            -1:
        ]
        snapshot_id = max(snapshot_ids, default=-1)
        change_ids = [
            batch for batch in self._changes.batches() if snapshot_id < batch < before
        ]
        return self._changes.read(change_ids).unionByName(
            self._snapshots.read(snapshot_ids)
        )

    def _current(self, history: DataFrame) -> DataFrame:
        value_cols = [name for name in self._changes.columns if name not in self._keys]
        return history.groupBy(*self._keys).agg(
            *(self._combine(c).alias(c) for c in value_cols)
        )

    def write(self, changes: DataFrame, batch: int) -> None:
        """Write one batch of changes, which must contain at most one row per key."""
        if (batch + 1) % self._snapshot_every:
            self._changes.write(changes, batch)
        else:
            updates = changes.select(*self._changes.columns, lit(batch).alias("batch"))
            self._snapshots.write(
                self._current(updates.unionByName(self.history(batch))), batch
            )
            # Keep the previous snapshot, which is needed if this batch is retried after a restart.
            prev_snapshot_id = max(
                (n for n in self._snapshots.batches() if n < batch), default=0
            )
            self._changes.expire(before=prev_snapshot_id)
            self._snapshots.expire(before=prev_snapshot_id)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the current table state, or the state just prior to batch ``before``."""
        return self._current(self.history(before))
