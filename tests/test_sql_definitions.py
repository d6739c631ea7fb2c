"""Test that every job expressible in SQL matches its reference query's columns, types and rows."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyloom.plans import (
    datasets,
    datasets_sql,
    graph,
    graph_sql,
    ledger,
    ledger_sql,
    market,
    market_sql,
    prices,
    prices_sql,
    search,
    search_sql,
    spam,
    spam_quality,
    spam_quality_sql,
    spam_sql,
    text,
    text_sql,
)
from tallyloom.streaming import backfill, backfill_sql
from tests.comparing import assert_matches_sql
from tests.conditions import large_data_paths

DEFINITIONS = {
    text.word_count: text_sql.TOP_WORDS_SQL,
    text.perfect_followers: text_sql.FOLLOWERS_SQL,
    text.vocabulary_ranked: text_sql.RANKED_VOCABULARY_SQL,
    text.bigram_frequency: text_sql.TOP_BIGRAMS_SQL,
    text.bigram_stripes: text_sql.STRIPES_SQL,
    text.top_followers_per_word: text_sql.TOP_FOLLOWERS_SQL,
    text.bigram_pmi: text_sql.TOP_COLLOCATIONS_SQL,
    text.cooccurrence_pmi_pairs: text_sql.PAIR_PMI_SQL,
    text.cooccurrence_pmi_stripes: text_sql.SYMMETRIC_PMI_SQL,
    text.pmi_top_neighbours: text_sql.TOP_PARTNERS_SQL,
    search.line_documents: search_sql.LINE_DOCUMENTS_SQL,
    search.term_frequencies: search_sql.TERM_FREQUENCIES_SQL,
    search.inverted_index_build: search_sql.INVERTED_INDEX_SQL,
    search.boolean_search_report: search_sql.SEARCH_REPORT_SQL,
    search.search_and: search_sql.ALL_TERMS_HITS_SQL,
    search.search_or: search_sql.ANY_TERM_HITS_SQL,
    search.search_df_normalized: search_sql.RARITY_HITS_SQL,
    graph.graph_degrees: graph_sql.DEGREES_SQL,
    graph.edge_list_to_adjacency: graph_sql.ADJACENCY_LINES_SQL,
    graph.graph_merge_crawl: graph_sql.MERGED_LINKS_SQL,
    graph.pagerank: graph_sql.TOP_PAGERANK_SQL,
    graph.personalized_pagerank: graph_sql.TOP_PERSONALIZED_SQL,
    graph.pagerank_all_nodes: graph_sql.FULL_PAGERANK_SQL,
    graph.pagerank_mass_trace: graph_sql.MASS_TRACE_SQL,
    graph.pagerank_crawl_shift: graph_sql.RANK_SHIFT_SQL,
    graph.personalized_pagerank_sets: graph_sql.TOP_PER_SOURCE_SET_SQL,
    spam.spam_instances_ingest: spam_sql.CHECKED_INSTANCES_SQL,
    spam.spam_feature_stats: spam_sql.FEATURE_STATISTICS_SQL,
    spam.spam_score: spam_sql.PREDICTIONS_SQL,
    spam.spam_ensemble_average: spam_sql.AVERAGED_PREDICTIONS_SQL,
    spam.spam_ensemble_vote: spam_sql.VOTED_PREDICTIONS_SQL,
    spam_quality.spam_judgments_resolve: spam_quality_sql.RESOLVED_JUDGMENTS_SQL,
    spam_quality.spam_roc_auc: spam_quality_sql.AUC_PER_JUDGMENT_SQL,
    spam_quality.spam_cross_auc: spam_quality_sql.AUC_PER_DATASET_SQL,
    spam_quality.spam_roc_curve: spam_quality_sql.ROC_CURVE_SQL,
    spam_quality.spam_confusion: spam_quality_sql.CONFUSION_SQL,
    spam_quality.spam_calibration: spam_quality_sql.CALIBRATION_SQL,
    ledger.minute_activity: ledger_sql.MINUTE_ACTIVITY_SQL,
    ledger.minute_activity_grid: ledger_sql.ACTIVITY_GRID_SQL,
    prices.price_csv_ingest: prices_sql.VALID_CSV_BARS_SQL,
    prices.price_quality_report: prices_sql.FAULT_COUNTS_SQL,
    prices.price_gaps: prices_sql.GAPS_SQL,
    prices.price_bars_upsert: prices_sql.CURRENT_BARS_SQL,
    market.market_features: market_sql.FEATURES_SQL,
    market.features_time_slice: market_sql.FEATURE_SLICE_SQL,
    market.features_late_refresh: market_sql.REFRESHED_FEATURES_SQL,
    market.feature_join_coverage: market_sql.JOIN_COVERAGE_SQL,
    market.hourly_market_rollup: market_sql.HOURLY_CANDLES_SQL,
    datasets.direction_labels: datasets_sql.LABELS_SQL,
    datasets.label_balance: datasets_sql.LABEL_SHARES_SQL,
    datasets.rolling_features: datasets_sql.ROLLING_FEATURES_SQL,
    datasets.clock_window_features: datasets_sql.CLOCK_FEATURES_SQL,
    datasets.feature_label_correlation: datasets_sql.INPUT_CORRELATIONS_SQL,
    datasets.time_split: datasets_sql.TIME_SPLIT_SQL,
    backfill.stream_word_counts: backfill_sql.RUNNING_WORD_COUNTS_SQL,
    backfill.stream_bigram_frequency: backfill_sql.RUNNING_BIGRAMS_SQL,
    backfill.stream_query_alerts: backfill_sql.ALERTS_SQL,
    backfill.stream_link_degrees: backfill_sql.LINK_DEGREES_SQL,
    backfill.stream_minute_activity: backfill_sql.LIVE_ACTIVITY_SQL,
    backfill.stream_market_features: backfill_sql.LIVE_FEATURES_SQL,
    backfill.stream_price_momentum: backfill_sql.LATEST_MOMENTUM_SQL,
    backfill.stream_spam_scoring: backfill_sql.SPAM_PREDICTIONS_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", DEFINITIONS, ids=lambda job: job.__name__
)


def run_selected_comparisons(request, spark, input_dir: str) -> dict[Callable, Future]:
    """Run the requesting class's selected comparisons concurrently, as a single job leaves cores idle."""
    selected_items = [item for item in request.session.items if item.cls is request.cls]
    jobs = [item.callspec.params["job"] for item in selected_items]

    def compare(job) -> None:
        assert_matches_sql(job(spark, input_dir), DEFINITIONS[job], input_dir)

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, job) for job in jobs}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, small):
        return run_selected_comparisons(request, spark, small)

    @parametrize_jobs
    def test_result(self, comparisons, job):
        comparisons[job].result()


class TestOddRowsOnThePathsForLargeData:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, odd):
        with large_data_paths(spark):
            return run_selected_comparisons(request, spark, odd)

    @parametrize_jobs
    def test_result(self, comparisons, job):
        comparisons[job].result()
