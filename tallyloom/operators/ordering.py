"""Row numbers, running totals and sliding windows over groups too large for one task.

A standard window processes each group in a single task. Here, rows are range-partitioned, sorted
and materialized once. Each range is then processed independently, using a small summary of the
preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallyloom.operators.skew import skew_join
from tallyloom.workspace import stage

SortKeys = Sequence[Column | str]

# Block sizes that bound the rows per window partition, for running totals and sliding frames.
TOTALS_BLOCK = 262_144
FRAME_BLOCK = 4_096


def _materialize_sorted(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Sort and stage ``df``. ``_row`` increases globally and is consecutive per ``_range``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    return stage(sorted_df.withColumns(id_cols))


def sum_before(value_col: str, window: WindowSpec) -> Column:
    """Sum ``value_col`` over the preceding rows of an ordered window; 0 for the first row."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(value_col)


def number_rows(
    df: DataFrame,
    order_by: SortKeys,
    within: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number in the given order, globally or ``within`` groups.

    If ``size`` is set, also add a column of that name with the group's row count.
    """
    rows = _materialize_sorted(df, [*within, *order_by]).withColumn(
        "_part", struct("_range", *within)
    )
    group_window = Window.partitionBy(*(f"_part.{key}" for key in within))
    offsets = (
        rows.groupBy("_part")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            "_part",
            (sum_before("_rows", group_window.orderBy("_first")) - col("_first")).alias(
                "_shift"
            ),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    # Without groups, broadcasting is safe: there is one offset per shuffle partition at any scale.
    joined = (
        skew_join(rows, offsets, ["_part"])
        if within
        else rows.join(broadcast(offsets), "_part")
    )
    size_cols = [col("_size").alias(size)] if size else []
    return joined.select(
        *df.columns, (col("_row") + col("_shift")).alias(name), *size_cols
    )


def number_rows_and_matches(
    df: DataFrame, order_by: SortKeys, condition: Column
) -> DataFrame:
    """Add zero-based row numbers: ``position`` for all rows and ``match_no`` for matching rows.

    The rows are shuffled once. Each partition is then sorted twice: with matching rows first, and
    then by ``order_by`` alone.
    """
    row_id = monotonically_increasing_id()
    rows = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(~condition, *order_by)
        .withColumn("_match", row_id)
        .sortWithinPartitions(*order_by)
        .withColumn("_match", when(condition, col("_match")))
        .withColumns({"_range": spark_partition_id(), "_row": row_id})
    )
    id_cols = ("_row", "_match")
    ranges = rows.groupBy("_range").agg(
        *(count(c).alias(f"_count{c}") for c in id_cols),
        *(F.min(c).alias(c) for c in id_cols),
    )
    starts = {c: sum_before(f"_count{c}", Window.orderBy("_range")) for c in id_cols}
    offsets = ranges.select(
        "_range", *((starts[c] - col(c)).alias(f"_shift{c}") for c in id_cols)
    )
    # Broadcasting is safe: there is one row per shuffle partition, regardless of data size.
    return rows.join(broadcast(offsets), "_range").select(
        *df.columns,
        expr("_row + _shift_row as position"),
        expr("_match + _shift_match as match_no"),
    )


def split_large_groups(
    df: DataFrame, order_by: SortKeys, within: Sequence[str], max_rows: int
) -> DataFrame:
    """Add ``part``, which splits oversized groups into ordered chunks of up to ``max_rows`` rows.

    Only oversized groups are sorted; ``part`` is null for the rest. ``df`` is read more than once,
    so stage it first.
    """
    keyed = df.withColumns({"_group": struct(*within), "part": lit(None).cast("long")})
    hot_keys = stage(keyed.groupBy("_group").count().filter(col("count") > max_rows))
    if hot_keys.isEmpty():
        return keyed.drop("_group")
    hot_rows = skew_join(keyed, hot_keys, ["_group"], "left_semi").drop(
        "_group", "part"
    )
    numbered = number_rows(hot_rows, order_by, within, name="part")
    chunked = numbered.withColumn("part", expr(f"part div {max_rows:d}"))
    return (
        skew_join(keyed, hot_keys, ["_group"], "left_anti")
        .drop("_group")
        .unionByName(chunked)
    )


def running_totals(
    df: DataFrame,
    order_by: SortKeys,
    value_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<col>`` and the group total ``total_<col>``.

    The value columns must not contain nulls.
    """
    rows = _materialize_sorted(df, [*within, *order_by]).withColumn(
        "_part", struct(expr(f"_row div {TOTALS_BLOCK}").alias("_block"), *within)
    )
    window = Window.partitionBy(*(f"_part.{key}" for key in within))
    offsets = (
        rows.groupBy("_part")
        .agg(*(F.sum(c).alias(c) for c in value_cols))
        .select(
            "_part",
            *(
                sum_before(c, window.orderBy("_part._block")).alias(f"_before_{c}")
                for c in value_cols
            ),
            *(F.sum(c).over(window).alias(f"total_{c}") for c in value_cols),
        )
    )
    frame = (
        Window.partitionBy("_part")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.join(offsets, "_part").select(
        *df.columns,
        *(
            (col(f"_before_{c}") + F.sum(c).over(frame)).alias(f"running_{c}")
            for c in value_cols
        ),
        *(f"total_{c}" for c in value_cols),
    )


def with_sliding_window(
    df: DataFrame,
    position_col: str,
    within: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    preceding: int = 0,
    following: int = 0,
) -> DataFrame:
    """Add window ``columns`` with bounded frames, ordered by the integer ``position_col``.

    Positions must be unique within a series. Each series is split into blocks, and rows near a
    boundary are replicated to the adjacent block so that every frame is complete.
    """
    block_size = max(FRAME_BLOCK, 4 * (preceding + following))
    pos = col(position_col)
    blocks = sequence(
        floor((pos - following) / block_size), floor((pos + preceding) / block_size)
    )
    window = Window.partitionBy("_block", *within).orderBy(position_col)
    return (
        df.withColumn("_block", explode(blocks))
        .withColumns(dict(columns(window)))
        .filter(col("_block") == floor(pos / block_size))
        .drop("_block")
    )


def top_per_group(
    df: DataFrame, within: Sequence[str], order_by: SortKeys, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based ``rank``.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``k`` rows before the shuffle.
    For a larger ``k``, fall back to range-partitioned row numbering.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= k)
    numbered = number_rows(df, order_by, within, name="rank").filter(col("rank") < k)
    return numbered.withColumn("rank", (col("rank") + 1).cast("int"))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Sequence[tuple[int, int]],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return an array of exact ``quantiles`` for each group.

    Each quantile is the smallest value with at least the given fraction of rows at or below it.
    Fractions are ``(numerator, denominator)`` pairs so that comparisons use integer arithmetic.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*within, value_col).count()
    running = col("running_count")
    total = col("total_count")
    quantiles = [
        F.min(when(running * den >= total * num, col(value_col)))
        for num, den in fractions
    ]
    cumulative_counts = running_totals(counts, [value_col], ["count"], within)
    return cumulative_counts.groupBy(*within).agg(array(*quantiles).alias("quantiles"))
