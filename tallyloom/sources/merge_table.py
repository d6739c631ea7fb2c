"""Incrementally loaded Parquet tables. Only one writer at a time is supported.

Each load writes a new directory under ``data/``, then a commit file under ``commits/`` that lists
the active directories. A failure before the commit leaves the table unchanged, and a load with an
ID is applied exactly once. Files are never overwritten, so concurrent readers are unaffected.
"""

import json
import uuid
from collections.abc import Callable, Collection
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyloom.sources.filesystem import OwnedFolders, SharedPath
from tallyloom.sources.tables import from_rows

# A DeltaTable triggers compaction once it has more than this many deltas.
MAX_DELTAS = 8


class CommitLog:
    """A directory of numbered JSON commit files. The latest one holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _file(self, version: str, name: str) -> SharedPath:
        return SharedPath(
            self._spark, f"{self._folder}/{version}-{quote(name, safe='')}.json"
        )

    def latest(self) -> dict:
        """Return the latest committed state, including the ``commits`` count."""
        path = SharedPath(self._spark, f"{self._folder}/*.json").last_match()
        return (
            json.loads(SharedPath(self._spark, path).read_text())
            if path
            else {"commits": 0}
        )

    def has(self, name: str) -> bool:
        """Return whether a commit with this name exists."""
        return self._file("?" * 10, name).exists()

    def append(self, state: dict, name: str = "") -> None:
        """Atomically commit ``state`` as the current state."""
        version = self.latest()["commits"]
        self._file(f"{version:010d}", name).create_text(
            json.dumps(state | {"commits": version + 1})
        )


def _scan(
    spark: SparkSession, path: str, folders: Collection[str], schema: str
) -> DataFrame:
    if not folders:
        return from_rows(spark, [], schema)
    reader = spark.read.schema(schema)
    return reader.parquet(*(f"{path}/data/{folder}" for folder in folders))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, which may be plain Parquet or a ``MergeTable``."""
    state = CommitLog(spark, f"{path}/commits").latest()
    if not state["commits"]:
        return spark.read.parquet(path)
    return _scan(spark, path, state["folders"], state["schema"])


class _IncrementalTable:
    _FOLDER_PATTERN = "*"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._log = CommitLog(spark, f"{path}/commits")
        self._own = OwnedFolders(spark)
        self.columns = StructType.fromDDL(schema).names

    def _folders(self) -> dict[str, int]:
        return self._log.latest().get("folders", {})

    def _commit(self, folders: dict[str, int], load_id: str | None) -> None:
        self._log.append({"schema": self._schema, "folders": folders}, load_id or "")

    def has_load(self, load_id: str | None) -> bool:
        """Return whether ``load_id`` is already committed. A load without an ID is always new."""
        return load_id is not None and self._log.has(load_id)

    def expire(self) -> list[str]:
        """Delete stale directories written by this run, and return those left by earlier runs.

        Call this only when no DataFrame from an earlier ``read`` is still in use.
        """
        data_paths = SharedPath(
            self._spark, f"{self._path}/data/{self._FOLDER_PATTERN}"
        ).matches()
        stale = {
            path.rpartition("/data/")[2] for path in data_paths
        } - self._folders().keys()
        return self._own.remove(f"{self._path}/data/{folder}" for folder in stale)


class MergeTable(_IncrementalTable):
    """A copy-on-write table for loads that affect few partitions. Only those are rewritten.

    ``partition`` maps a row to a non-null integer from a bounded range, such as its week, and must
    not change during the lifetime of the table.
    """

    _FOLDER_PATTERN = "*/part=*"

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: Column):
        super().__init__(spark, path, schema)
        self.partition = partition.cast("long").alias("part")

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {row.part for row in rows.select(self.partition).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        folders = self._folders().items()
        selected = [
            folder
            for folder, part in folders
            if partitions is None or part in partitions
        ]
        return _scan(self._spark, self._path, selected, self._schema)

    def replace(
        self, partitions: Collection[int], rows: DataFrame, load_id: str | None = None
    ) -> None:
        """Atomically replace ``partitions`` with ``rows``, unless the load is already committed."""
        if self.has_load(load_id):
            return
        data_path = f"{self._path}/data"
        write_id = uuid.uuid4().hex
        if partitions:
            # Rebalance to write few files per partition while splitting any too large for one task.
            rebalanced_df = rows.select(*self.columns, self.partition).hint(
                "rebalance", "part"
            )
            rebalanced_df.write.partitionBy("part").parquet(f"{data_path}/{write_id}")

        active_folders = {
            f: part for f, part in self._folders().items() if part not in partitions
        }
        for partition_path in SharedPath(
            self._spark, f"{data_path}/{write_id}/part=*"
        ).matches():
            part = int(partition_path.rpartition("=")[2])
            active_folders[f"{write_id}/part={part}"] = part
            self._own.add(f"{data_path}/{write_id}/part={part}")
        self._commit(active_folders, load_id)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Upsert ``changes``. ``combine`` reduces existing and incoming rows to one row per key."""
        if not self.has_load(load_id):
            partitions = self.partitions_of(changes)
            self.replace(
                partitions, combine(self.read(partitions).unionByName(changes)), load_id
            )


class DeltaTable(_IncrementalTable):
    """A merge-on-read table for loads that span the key space. Each load appends its own rows.

    Each row has a ``load`` sequence number, and ``combine`` merges the rows of any consecutive
    loads, dropping superseded ones. As deltas accumulate, the newest are compacted. An older delta
    is included only once the newer ones total half its size, which limits write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        super().__init__(spark, path, f"{schema}, load bigint")
        self._combine = combine

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        write_id = uuid.uuid4().hex
        delta_path = f"{self._path}/data/{write_id}"
        rows.select(*self.columns).write.parquet(delta_path)
        self._own.add(delta_path)
        return write_id, SharedPath(self._spark, delta_path).size()

    def _combined(self, folders: Collection[str]) -> DataFrame:
        df = _scan(self._spark, self._path, folders, self._schema)
        return self._combine(df) if len(folders) > 1 else df

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append pre-combined ``rows`` as a new delta, unless the load is already committed."""
        if self.has_load(load_id):
            return
        version = lit(self._log.latest()["commits"]).cast("long")
        deltas = [
            *self._folders().items(),
            self._write(rows.withColumn("load", version)),
        ]
        if len(deltas) > MAX_DELTAS:
            sizes = [size for _, size in deltas]
            compact_from = len(deltas) - 2
            while compact_from and sizes[compact_from - 1] <= 2 * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            deltas[compact_from:] = [
                self._write(self._combined(dict(deltas[compact_from:])))
            ]
        self._commit(dict(deltas), load_id)

    def read(self) -> DataFrame:
        """Read the current snapshot by merging all active deltas."""
        return self._combined(self._folders()).drop("load")
