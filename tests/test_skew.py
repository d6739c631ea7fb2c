"""Test that skew handling distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyloom.operators import skew
from tallyloom.operators.graph import prepared
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    pandas_df = df.withColumn("task", spark_partition_id()).toPandas()
    return pandas_df["task"].value_counts(normalize=True).max()


@pytest.fixture(params=["0", "null"], ids=["hot_value", "hot_null"])
def facts(spark, request):
    return spark.range(900).selectExpr(
        f"if(id < 800, {request.param}, id % 20) as key", "id"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, facts, how):
    lookup_df = spark.range(12).selectExpr("id % 10 as key", "id as value")
    assert_same_rows(
        skew.skew_join(facts, lookup_df, ["key"], how),
        facts.join(lookup_df, "key", how),
    )


def test_salted_join_balances_partitions(spark, facts):
    lookup_df = spark.range(10).selectExpr("id as key", "id as value")
    assert largest_partition_share(facts.join(lookup_df, "key", "left")) > 0.85
    assert largest_partition_share(skew.skew_join(facts, lookup_df, ["key"])) < 0.45


def test_group_totals_match_window_sum_and_balance_partitions(facts):
    totals_df = skew.with_group_total(facts, ["key"], "total", F.sum("id"))
    assert_same_rows(
        totals_df, facts.select("*", F.sum("id").over(Window.partitionBy("key")))
    )
    assert largest_partition_share(totals_df) < 0.45


def test_hot_key_count_is_capped(facts):
    assert (
        skew.select_hot_keys(facts.groupBy("key").count(), ["key"], "count").count()
        == 4
    )


def test_hub_edges_are_distributed_across_partitions(spark):
    with prepared(
        spark.range(900).selectExpr("'hub' as src", "'n' || id as dst")
    ) as graph:
        assert largest_partition_share(graph.links.where("dst is not null")) < 0.45
