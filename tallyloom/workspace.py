"""Manage the shared directory for intermediate tables and default job outputs.

Lineage is truncated only by writing under ``spark.checkpoint.dir``, where data survives executor
loss. A staged table supports column pruning and gives the optimizer accurate size statistics. A
checkpoint does neither, but is faster to write, which suits the state of iterative algorithms.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.filesystem import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _StagingFolder(SharedPath):
    """A uniquely named directory that is owned by this run and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.location = f"{parent}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


_staged_in_scope: ContextVar[list[_StagingFolder] | None] = ContextVar(
    "staged", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    The directory must be configured except in local mode, which falls back to a temporary
    directory that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = _StagingFolder(spark, f"file:{tempfile.gettempdir()}", "tallyloom")
    sc.setCheckpointDir(temp_dir.location)
    temp_dir.remove_at_exit()
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared directory."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet staging table and return a DataFrame that reads it.

    The table is deleted when the enclosing ``scratch`` block exits, or else on application exit.
    """
    staging_dir = _StagingFolder(
        df.sparkSession, get_checkpoint_dir(df.sparkSession), "staged"
    )
    df.write.parquet(staging_dir.location, compression=compression)
    scope = _staged_in_scope.get()
    if scope is None:
        staging_dir.remove_at_exit()
    else:
        scope.append(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir.location)


@contextmanager
def scratch() -> Iterator[None]:
    """Delete the tables staged in a block or decorated function when it exits.

    Any returned result must read from persisted output, not from these staging tables.
    """
    staging_dirs: list[_StagingFolder] = []
    token = _staged_in_scope.set(staging_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()
