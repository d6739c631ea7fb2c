"""Tests for staging and checkpoint locations, and for cleanup of staged tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyloom import workspace
from tallyloom.concurrency import map_concurrently


def folder_of(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_stage_writes_to_configured_directory(spark):
    staged_df = workspace.stage(spark.range(5))
    assert folder_of(staged_df).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert staged_df.count() == 5


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_dirs
        and checkpointed_df.count() == 5
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_removes_only_tables_staged_in_its_scope(spark):
    outer_dir = folder_of(workspace.stage(spark.range(1)))
    with workspace.scratch():
        staged_dfs = map_concurrently(
            spark, workspace.stage, [spark.range(1), spark.range(2)]
        )
        scratch_dirs = list(map(folder_of, staged_dfs))
        assert all(path.exists() for path in scratch_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in scratch_dirs)
