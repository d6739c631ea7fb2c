"""Test the physical plan properties that determine whether a job scales."""

import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyloom.operators.graph import prepared
from tallyloom.operators.pagerank import build_uniform_restart
from tallyloom.plans import (
    datasets,
    ledger,
    market,
    market_sql,
    prices,
    search,
    spam_quality,
    text,
)
from tallyloom.sources.adjacency import parse_adjacency
from tallyloom.sources.index_files import read_postings
from tallyloom.sources.inputs import load
from tallyloom.sources.tables import from_rows
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        text.top_followers_per_word,
        search.term_frequencies,
        search.search_or,
        ledger.minute_activity_grid,
        prices.price_gaps,
        market.hourly_market_rollup,
        datasets.clock_window_features,
        datasets.time_split,
        spam_quality.spam_cross_auc,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, small, as_if_large, plan_of, job
):
    forbidden_pattern = (
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop|SinglePartition"
    )
    assert not re.findall(forbidden_pattern, plan_of(job(spark, small)))


def test_time_slice_filters_are_pushed_down(spark, small, plan_of, tmp_path):
    plan = plan_of(market.features_time_slice(spark, small))
    assert (
        "GreaterThanOrEqual(unix_timestamp" in plan
        and "LessThanOrEqual(timestamp_utc" in plan
    )
    assert "price_open" not in plan and "n_inputs" not in plan

    market.market_features(spark, small, output=str(tmp_path))
    stored_slice_df = market.features_time_slice(spark, small, features=str(tmp_path))
    assert "GreaterThanOrEqual(timestamp_utc" in plan_of(stored_slice_df)
    assert_matches_sql(stored_slice_df, market_sql.FEATURE_SLICE_SQL, small)


def test_term_filter_is_pushed_down_to_index_scan(spark, small, plan_of, tmp_path):
    search.inverted_index_build(spark, small, output=str(tmp_path))
    terms_df = from_rows(spark, [["the"], ["and"]], "term string")
    assert "In(term" in plan_of(read_postings(spark, str(tmp_path), terms_df))


def test_window_group_limit_is_applied_before_shuffle(spark, small, plan_of):
    assert "row_number(), 10, Partial" in plan_of(text.pmi_top_neighbours(spark, small))


@pytest.mark.parametrize("job", [text.top_followers_per_word, search.term_frequencies])
def test_hot_key_detection_reuses_exchange(spark, odd, as_if_large, plan_of, job):
    result_df = job(spark, odd)
    result_df.collect()
    assert "ReusedExchange" in plan_of(result_df)


def test_graph_propagation_shuffles_only_node_state(spark, odd, as_if_large, plan_of):
    with prepared(parse_adjacency(load(spark, odd, "peer_adjacency"))) as graph:
        propagated_df = graph.follow(build_uniform_restart(graph))
        propagated_df.collect()
        shuffle_inputs = re.findall(
            r"Exchange\nInput .*?: (.*)\n.*ENSURE_REQUIREMENTS", plan_of(propagated_df)
        )
    assert shuffle_inputs and not any("share#" in columns for columns in shuffle_inputs)


def count_candidate_files(table_dir, column: str, value) -> tuple[int, int]:
    """Return the number of files whose min/max range covers the value, and the total file count."""
    ranges = [
        pc.min_max(pq.read_table(file)[column]).as_py()
        for file in table_dir.glob("part-*")
    ]
    non_null_ranges = [bounds for bounds in ranges if bounds["min"] is not None]
    return sum(
        bounds["min"] <= value <= bounds["max"] for bounds in non_null_ranges
    ), len(ranges)


def test_output_layout_enables_file_skipping(spark, medium, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    search.inverted_index_build(spark, medium, output=f"{tmp_path}/index")
    assert count_candidate_files(tmp_path / "index", "term", "perfect") == (1, 8)
    features_df = market.market_features(spark, medium, output=f"{tmp_path}/features")
    (timestamp,) = features_df.selectExpr(
        "percentile_approx(unix_timestamp, 0.3)"
    ).first()
    assert count_candidate_files(
        tmp_path / "features", "unix_timestamp", timestamp
    ) in {(1, 8), (2, 8)}


def test_large_term_list_is_semi_joined_before_exploding_postings(
    spark, small, plan_of, tmp_path
):
    search.inverted_index_build(spark, small, output=str(tmp_path))
    terms_df = from_rows(
        spark, [["the"], *([f"no{n}"] for n in range(501))], "term string"
    )
    postings_df = read_postings(spark, str(tmp_path), terms_df)
    assert re.search(
        "(?s)Generate.*LeftSemi", plan_of(postings_df).partition("\n\n")[0]
    )
    assert {row.term for row in postings_df.collect()} == {"the"}
