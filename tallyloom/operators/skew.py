"""Joins and group aggregates that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyloom.workspace import stage

SALT_COLUMN = "_salt"

# A key is salted once it has more rows than this.
ROWS_PER_SALT = 50_000
# Cap on the broadcast list of hot keys. Any key beyond it has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
MAX_SALTS = 8_192


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on the size of its input files.

    The estimate assumes that filters and aggregates keep every row and that joins are Cartesian.
    Only rows produced by a generator are not counted, so ``stage`` such a table first.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def select_hot_keys(
    sizes: DataFrame, keys: Sequence[str], size: str, *extra_cols: str
) -> DataFrame:
    """From per-key ``sizes``, select up to ``MAX_HOT_KEYS`` oversized keys with their salt counts.

    The key is packed into a struct, in which nulls compare as equal: a null key can be hot too.
    """
    row_count = col(size)
    n_salts = least(ceil(row_count / ROWS_PER_SALT), lit(MAX_SALTS))
    largest = (
        sizes.filter(row_count > ROWS_PER_SALT)
        .orderBy(row_count.desc(), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return largest.select(
        struct(*keys).alias("_hot_key"), n_salts.alias("_n_salts"), *extra_cols
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    tagged = df.join(broadcast(hot_keys), struct(*keys) == col("_hot_key"), "left")
    return tagged.withColumn(SALT_COLUMN, salt).drop("_hot_key", "_n_salts")


def salt_hot_keys(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row of a hot key one of that key's salts, and all other rows salt 0.

    The salt is a hash of the row, so it is stable across task retries. Identical rows share a salt:
    pre-aggregate them, or include an ID column.
    """
    salt = pmod(xxhash64(*df.columns), col("_n_salts"))
    return _with_salt(df, hot_keys, keys, coalesce(salt, lit(0)))


def replicate_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row of a hot key once per salt, to match the salted side of a join."""
    return _with_salt(
        df, hot_keys, keys, expr("explode(sequence(0L, coalesce(_n_salts, 1) - 1))")
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if it fits; if its estimated size is too large, it is staged and
    measured. If it still does not fit, hot keys are salted, which costs a second pass over
    ``facts`` unless ``hot_keys`` is given in the format of ``select_hot_keys``. ``how`` is
    ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    can_broadcast = fits_broadcast(lookup)
    if not can_broadcast:
        lookup = stage(lookup)
        can_broadcast = fits_broadcast(lookup)
    if can_broadcast:
        return facts.join(broadcast(lookup), list(keys), how)
    if hot_keys is None:
        hot_keys = stage(
            select_hot_keys(
                facts.groupBy(*keys).agg(count("*").alias("_rows")), keys, "_rows"
            )
        )
    joined = salt_hot_keys(facts, hot_keys, keys).join(
        replicate_hot_keys(lookup, hot_keys, keys), [*keys, SALT_COLUMN], how
    )
    return joined.drop(SALT_COLUMN)


def with_group_total(
    df: DataFrame, keys: Sequence[str], name: str, agg_expr: Column
) -> DataFrame:
    """Add column ``name`` with ``agg_expr`` evaluated over each row's group.

    Ordinary groups use a window. Hot groups use partial aggregation instead; their rows are
    salted across many tasks and get the result from the broadcast list of hot keys.
    """
    if fits_broadcast(df):
        return df.withColumn(name, agg_expr.over(Window.partitionBy(*keys)))
    groups = df.groupBy(*keys).agg(count("*").alias("_rows"), agg_expr.alias(name))
    salted = salt_hot_keys(df, select_hot_keys(groups, keys, "_rows", name), keys)
    window_total = agg_expr.over(Window.partitionBy(*keys, SALT_COLUMN))
    return salted.select(*df.columns, coalesce(name, window_total).alias(name))
