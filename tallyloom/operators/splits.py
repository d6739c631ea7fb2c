"""Training and test splits that do not depend on how rows are ordered or partitioned."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros, when

from tallyloom.functions.numeric import seeded_uniform
from tallyloom.operators.ordering import SortKeys, exact_quantiles, number_rows

# Default test fraction and random seed.
TEST_SIZE = 0.2
SEED = 42


def _validate_test_size(test_size: float) -> None:
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")


def random_split_by_key(
    key: str, test_size: float = TEST_SIZE, seed: int = SEED
) -> Column:
    """Assign ``test`` with probability ``test_size``, else ``train``. Equal keys share a split."""
    _validate_test_size(test_size)
    return when(seeded_uniform(seed, key) < test_size, "test").otherwise("train")


def chronological_split(
    df: DataFrame, order_by: SortKeys, within: Sequence[str], test_size: float, gap: int
) -> DataFrame:
    """Add a ``split`` column that divides each series into ``train``, ``gap``, then ``test``."""
    _validate_test_size(test_size)
    test_fraction = Fraction(test_size).limit_denominator()
    n_test = expr(
        f"_n_rows * {test_fraction.numerator} div {test_fraction.denominator}"
    )
    position_from_end = col("_n_rows") - col("_place")
    split = (
        when(position_from_end <= n_test, "test")
        .when((n_test > 0) & (position_from_end <= n_test + gap), "gap")
        .otherwise("train")
    )
    numbered = number_rows(df, order_by, within, name="_place", size="_n_rows")
    return numbered.select(*df.columns, split.alias("split"))


def compute_time_cutoffs(df: DataFrame, n_periods: int) -> list[Column]:
    """Return the last ``timestamp_utc`` of each of ``n_periods`` periods with equal row counts.

    Rows with the same timestamp stay in one period: each cutoff is the earliest timestamp with
    the required fraction of rows at or before it.
    """
    times = df.select(unix_micros("timestamp_utc").alias("time"))
    fractions = [(period, n_periods) for period in range(1, n_periods + 1)]
    cutoffs = exact_quantiles(times, "time", fractions).first().quantiles
    return [timestamp_micros(lit(cutoff).cast("long")) for cutoff in cutoffs]
