"""Concurrency helpers that improve cluster utilization for jobs with many short steps."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_num_tasks(
    spark: SparkSession, n_rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Return the task count: one per core, fewer to limit overhead, or more to fit in memory."""
    target_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_task_rows)
    )
    return max(target_tasks, math.ceil(n_rows / max_task_rows), 1)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Map ``func`` over ``items``, keeping order. Threads inherit the job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
