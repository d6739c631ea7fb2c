"""Context managers that override session settings and size thresholds or inject failures."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallyloom.operators import graph, indexing, ordering, scoring, skew
from tallyloom.sources.filesystem import SharedPath


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings and restore them when the block exits."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs, in a time zone with a fractional-hour offset."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with changed_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 3)
        patch.setattr(skew, "MAX_HOT_KEYS", 4)
        patch.setattr(ordering, "TOTALS_BLOCK", 4)
        patch.setattr(ordering, "FRAME_BLOCK", 1)
        patch.setattr(indexing, "DOCUMENTS_PER_SEGMENT", 3)
        patch.setattr(graph, "TARGETS_PER_PART", 3)
        patch.setattr(graph, "MAX_BROADCAST_NODES", 1)
        patch.setattr(scoring, "MODELS_PER_BATCH", 2)
        yield


@contextmanager
def stopped_before_commit(number: int):
    """Simulate a crash just before a job's ``number``-th commit, after its data is written."""
    original_create_text = SharedPath.create_text
    attempts = []

    def create_text_or_fail(path, text):
        attempts.append(path)
        if len(attempts) == number:
            raise InterruptedError
        original_create_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "create_text", create_text_or_fail)
        yield
