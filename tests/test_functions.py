"""Tests for column expressions."""

import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_seconds

from tallyloom.functions import numeric, text, times
from tallyloom.sources.tables import from_rows
from tests import brute_force


def evaluate(spark, data_type, values, expression) -> list:
    df = from_rows(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(st.characters(max_codepoint=0x2200)), min_size=20))
def test_tokens_and_fields_match_reference_on_arbitrary_text(spark, lines):
    for split_fn, reference_fn in [
        (text.tokens, brute_force.words),
        (text.fields, brute_force.fields),
    ]:
        assert evaluate(spark, "string", lines, split_fn("x")) == list(
            map(reference_fn, lines)
        )


def test_bigrams_of_short_lines(spark):
    bigrams = evaluate(
        spark, "array<string>", [[], ["a"], ["a", "a", "b"]], text.bigrams("x")
    )
    assert bigrams == [[], [], [("a", "a"), ("a", "b")]]


def test_format_score_rounds_half_to_even(spark):
    scores = [0.0, 1 / 64, 3 / 64, -1 / 64, -1e-6, 1_234_567.5, 1e15]
    formatted = evaluate(spark, "double", scores, numeric.format_score("x"))
    assert formatted == [f"{score:.5f}" for score in scores]


def test_logistic_saturates_beyond_cutoff(spark):
    low, midpoint, at_cutoff, high = evaluate(
        spark, "double", [-20.5, 0.0, 20.0, 1e300], numeric.logistic(col("x"))
    )
    assert (low, midpoint, high) == (0, 0.5, 1) and at_cutoff < 1


@pytest.mark.parametrize("right", [123_457, 123_456_789_011])
def test_equal_ratios_give_equal_pmi_at_any_scale(spark, right):
    counts = [(7 * k, 999_999_999_989 * k, right) for k in range(1, 200)]
    counts_df = from_rows(spark, counts, "joint bigint, a bigint, b bigint")
    ((value,),) = (
        counts_df.select(numeric.pmi("joint", "a", "b", lit(1e15))).distinct().collect()
    )
    assert math.isclose(value, math.log10(7e15 / (999_999_999_989 * right)))


def test_deterministic_sum_ignores_row_order(spark):
    values = [Random(seed).uniform(-1, 1) * 10 ** -(seed % 7) for seed in range(2_000)]
    sum_expr = numeric.deterministic_sum(col("x"))
    (unsorted_sum,) = evaluate(spark, "double", values, sum_expr)
    assert evaluate(spark, "double", sorted(values), sum_expr) == [unsorted_sum]
    assert math.isclose(unsorted_sum, math.fsum(values), rel_tol=1e-13)


def test_timestamps_stay_distinct_across_dst_fall_back(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Paris"})
    epoch_seconds = [1_351_384_200.9, 1_351_387_800.0, math.nan, None]
    round_trip = evaluate(
        spark, "double", epoch_seconds, unix_seconds(times.from_epoch("x"))
    )
    assert round_trip == [1_351_384_200, 1_351_387_800, None, None]
