"""Test that partitioned ordering operators match standard window functions over entire groups."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    floor,
    lead,
    row_number,
    when,
)

from tallyloom.operators import ordering
from tallyloom.sources.tables import from_rows
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

with_and_without_groups = pytest.mark.parametrize(
    "within", [[], ["team"]], ids=["all", "groups"]
)


@pytest.fixture
def rows(spark):
    rng = Random(7)
    teams = ["hot"] * 6 + ["a", "b", None]
    records = [(row_id, rng.choice(teams), rng.randint(-5, 5)) for row_id in range(300)]
    return from_rows(
        spark, [*records, (-1, "single", 0)], "id bigint, team string, value bigint"
    )


@with_and_without_groups
def test_row_numbers_and_group_sizes(rows, within):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*within)
    expected = rows.select(
        "*", row_number().over(window.orderBy(*order_by)) - 1, count("*").over(window)
    )
    assert_same_rows(ordering.number_rows(rows, order_by, within, size="n"), expected)


@with_and_without_groups
def test_running_totals(rows, within):
    window = Window.partitionBy(*within)
    total = F.sum("value")
    expected = rows.select("*", total.over(window.orderBy("id")), total.over(window))
    assert_same_rows(ordering.running_totals(rows, ["id"], ["value"], within), expected)


@with_and_without_groups
def test_window_frames_span_block_boundaries(rows, within):
    def build_window_columns(window):
        return {
            "behind": collect_list("id").over(window.rowsBetween(-3, 0)),
            "ahead": lead("id", 2).over(window),
        }

    numbered_df = ordering.number_rows(rows, [*within, "id"])
    expected = numbered_df.withColumns(
        build_window_columns(Window.partitionBy(*within).orderBy("id"))
    )
    assert_same_rows(
        ordering.with_sliding_window(
            numbered_df, "position", within, build_window_columns, 3, 2
        ),
        expected,
    )


def test_only_large_groups_are_split(rows):
    window = Window.partitionBy("team")
    row_index = row_number().over(window.orderBy("id")) - 1
    expected = rows.select(
        "*", when(count("*").over(window) > 20, floor(row_index / 20))
    )
    split_df = ordering.split_large_groups(rows, ["id"], ["team"], 20)
    assert_same_rows(split_df.select(*rows.columns, "part"), expected)


def test_top_per_group_is_unchanged_above_window_group_limit_threshold(rows, configure):
    def collect_top_rows():
        return ordering.top_per_group(rows, ["team"], ["value", "id"], 5).toArrow()

    baseline = collect_top_rows()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert baseline.num_rows == 21
    assert_same_rows(collect_top_rows(), baseline)


def test_exact_quantiles_do_not_split_ties(spark):
    values_df = from_rows(spark, [[v] for v in (1, 2, 2, 2, 9, None)], "value int")
    quantiles_df = ordering.exact_quantiles(
        values_df, "value", [(numerator, 5) for numerator in range(1, 6)]
    )
    assert quantiles_df.first().quantiles == [1, 2, 2, 2, 9]


def test_empty_input_returns_empty_output(rows):
    empty_df = rows.filter("id > 1000")
    assert ordering.number_rows(empty_df, ["id"]).isEmpty()
    assert ordering.running_totals(empty_df, ["id"], ["value"], ["team"]).isEmpty()
