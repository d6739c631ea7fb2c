"""Numeric column expressions with precise handling of nulls, ties and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    lit,
    log10,
    positive,
    rint,
    shiftrightunsigned,
    try_multiply,
    when,
    xxhash64,
)

# Score magnitude above which the logistic saturates, and decimal places in prediction files.
LOGISTIC_SATURATION_LIMIT = 20.0
SCORE_DECIMALS = 5


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), positive(value))


def logistic(score: Column) -> Column:
    """Apply the logistic function, returning exactly 0 or 1 past ``LOGISTIC_SATURATION_LIMIT``."""
    return (
        when(score > LOGISTIC_SATURATION_LIMIT, 1.0)
        .when(score < -LOGISTIC_SATURATION_LIMIT, 0.0)
        .otherwise(1 / (1 + exp(-score)))
    )


def format_score(score: Column | str) -> Column:
    """Format a score for the prediction files, rounding half to even."""
    return call_function("format_number", score, lit("0." + "0" * SCORE_DECIMALS))


def round_score(score: Column | str) -> Column:
    """Round a score to the value read back from prediction files. Infinities are unchanged."""
    return coalesce(format_score(score).try_cast("double"), score)


def pmi(joint: str, left: str, right: str, total: Column) -> Column:
    """Compute pointwise mutual information from counts: ``log10(joint * total / (left * right))``.

    ``left * right / joint`` is first split into an exact quotient and remainder, so equal ratios
    produce the same double and tie, even when the product exceeds double precision.
    """
    divisor = col(joint)
    long_product = try_multiply(left, right)
    decimal_product = col(left).cast("decimal(19,0)") * col(right).cast("decimal(18,0)")
    quotient = coalesce(
        call_function("div", long_product, divisor).cast("double"),
        ((decimal_product - decimal_product % divisor) / divisor).cast("double"),
    )
    remainder = coalesce(
        long_product % divisor, (decimal_product % divisor).cast("long")
    )
    return log10(total / (quotient + remainder / divisor))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles independently of the order in which partial aggregates are merged.

    Each value is split into two integer parts that sum exactly; bits below 2**-56 are dropped.
    """
    high_scale, low_scale = 2.0**26, 2.0**30
    scaled = value * high_scale
    high = rint(scaled)
    return (
        F.sum(high) + F.sum(rint((scaled - high) * low_scale)) / low_scale
    ) / high_scale


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *keys), 11) / 2.0**53
