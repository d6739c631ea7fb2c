"""Split an append-only input into incremental loads and track what has been ingested."""

import math
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyloom.sources.merge_table import CommitLog, DeltaTable
from tallyloom.sources.tables import from_rows
from tallyloom.workspace import stage

# Maximum files per load. The file names are pushed down as a filter so the scan skips other files.
FILES_PER_LOAD = 10_000


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_loads: int, remember_at: str | None = None
) -> list[DataFrame]:
    """Split a DataFrame into loads of similar size, ordered by an integer or timestamp column.

    Boundaries are approximate quantiles and can vary between runs unless persisted in the
    ``remember_at`` directory. Later calls then return the same loads, plus ``n_loads`` more if new
    rows have arrived. Raises ``ValueError`` if the row count of the earlier loads has changed.
    """
    arrival = col(arrival_col)
    is_timestamp = dict(df.dtypes)[arrival_col] == "timestamp"
    offset, min_offset = (
        (unix_micros(arrival), -(2**55)) if is_timestamp else (arrival, -(2**63))
    )

    def is_at_or_before(end: int) -> Column:
        # Compare the raw column to allow predicate pushdown, so each load scans only its own range.
        return arrival.isNull() | (
            arrival <= (timestamp_micros(lit(end)) if is_timestamp else end)
        )

    commit_log = CommitLog(df.sparkSession, remember_at) if remember_at else None
    state = commit_log.latest() if commit_log else {}
    bounds = state.get("ends", [])
    is_existing = is_at_or_before(bounds[-1]) if bounds else lit(False)
    fractions = [load / n_loads for load in range(1, n_loads + 1)]
    quantiles = percentile_approx(when(~is_existing, offset), fractions, 1_000)
    aggs = [
        count("*"),
        count_if(is_existing),
        quantiles,
        coalesce(F.max(offset), lit(min_offset)),
    ]
    n_rows, n_existing, splits, max_offset = df.select(*aggs).first()
    if n_existing != state.get("rows", 0):
        raise ValueError(
            f"The loads in {remember_at} held {state['rows']} rows, but now hold {n_existing}. "
            f"New rows need a later {arrival_col} than all earlier ones; else start a new output."
        )
    if n_rows > n_existing or not bounds:
        inner_splits = (splits or [max_offset] * n_loads)[:-1]
        bounds = [
            *bounds,
            *(min(max([split, *bounds[-1:]]), max_offset) for split in inner_splits),
            max_offset,
        ]
        if commit_log:
            commit_log.append({"ends": bounds, "rows": n_rows})
    later_loads = (
        df.filter(~is_at_or_before(start) & is_at_or_before(end))
        for start, end in pairwise(bounds)
    )
    return [df.filter(is_at_or_before(bounds[0])), *later_loads]


class ProcessedFiles:
    """Tracks which files have been ingested into a table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._names = DeltaTable(spark, path, "file_name string")

    def unseen_loads(self, files: DataFrame, n_loads: int = 1) -> Iterator[list[str]]:
        """Split unprocessed file names into ``n_loads`` lists, or more to fit ``FILES_PER_LOAD``.

        Only the ``file_name`` column of ``files`` is read.
        """
        names = files.select("file_name").distinct()
        new_files = stage(names.join(self._names.read(), "file_name", "left_anti"))
        load_size = min(math.ceil(new_files.count() / n_loads), FILES_PER_LOAD)
        sorted_names = (
            row.file_name for row in new_files.orderBy("file_name").toLocalIterator()
        )
        while load := list(islice(sorted_names, max(load_size, 1))):
            yield load

    def add(self, names: Sequence[str]) -> None:
        """Mark the given files as processed."""
        if names:
            rows = [[name] for name in names]
            self._names.append(from_rows(self._spark, rows, "file_name string"))
            self._names.expire()
