"""Estimates from mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    count,
    exists,
    grouping,
    inline_outer,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tallyloom.functions.text import drop_first, tokens
from tallyloom.operators.ordering import exact_quantiles
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import stage

# Task sketches are merged in this many groups first, so that no task has to merge them all.
MERGE_GROUPS = 256

_LARGEST_EXACT_DOUBLE = 2**53


def estimate_vocabulary_sizes(lines: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Count tokens and estimate distinct words and bigrams, per ``work_name`` and overall.

    Theta sketches are exact up to ``2 ** log2_entries`` values. Beyond that, the standard error
    is the inverse square root of that number: 0.8 percent by default.
    """
    merge_group = pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group")
    word_pairs = arrays_zip("words", drop_first("words", 1))
    occurrences = lines.select(
        "work_name", merge_group, tokens("line").alias("words")
    ).select(
        "work_name", "merge_group", inline_outer(word_pairs).alias("word", "next_word")
    )
    bigram = concat("word", lit(" "), "next_word")
    sketches = occurrences.groupBy("work_name", "merge_group").agg(
        count("word").alias("n_tokens"),
        theta_sketch_agg("word", log2_entries).alias("distinct_tokens"),
        theta_sketch_agg(bigram, log2_entries).alias("distinct_bigrams"),
    )
    sketch_cols = ["distinct_tokens", "distinct_bigrams"]
    merged = sketches.rollup("work_name").agg(
        when(grouping("work_name") == 1, "corpus").otherwise("work").alias("scope"),
        F.sum("n_tokens").alias("n_tokens"),
        *(
            theta_sketch_estimate(theta_union_agg(c, log2_entries)).alias(c)
            for c in sketch_cols
        ),
    )
    # A rollup of empty input has no grand total row; this placeholder supplies one with zeros.
    placeholder = lines.sparkSession.range(1).selectExpr("'corpus' as scope")
    count_cols = ["n_tokens", *sketch_cols]
    return (
        merged.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("scope", coalesce("work_name", lit("")).alias("work_name"))
        .agg(*(coalesce(F.max(name), lit(0)).alias(name) for name in count_cols))
    )


def approx_integer_percentiles(
    df: DataFrame, key: str, value: str, percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Return ``n_values``, ``largest`` and ``quantiles`` (within ``rank_error``) per ``key``.

    Spark's sketch stores doubles, which lose integer precision from 2**53 on. Groups with quantiles
    that large fall back to exact ranking, so every result is a value present in the data.
    """
    fractions = [percent / 100 for percent in percents]
    estimates = df.groupBy(key).agg(
        count(value).alias("n_values"),
        F.max(value).alias("largest"),
        percentile_approx(value, fractions, math.ceil(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    is_imprecise = exists(
        "quantiles", lambda q: F.abs(q.cast("double")) >= _LARGEST_EXACT_DOUBLE
    )
    estimates = stage(estimates)
    if estimates.filter(is_imprecise).isEmpty():
        return estimates
    affected = skew_join(
        df, estimates.filter(is_imprecise).select(key), [key], "left_semi"
    )
    exact = exact_quantiles(
        affected, value, [(percent, 100) for percent in percents], [key]
    )
    corrected = estimates.drop("quantiles").join(exact, key)
    return estimates.filter(~is_imprecise).unionByName(corrected)
