"""Check jobs against hand-computed results on small input tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import exp, log10, nan
from statistics import correlation, mean, stdev

import pytest

from tallyloom.plans import (
    datasets,
    graph,
    ledger,
    market,
    prices,
    search,
    spam,
    spam_quality,
    text,
)
from tallyloom.streaming import backfill
from tests.building import from_epoch_seconds, make_numbered_rows, write_tables
from tests.comparing import assert_same_rows


def bar(
    bar_id: int,
    epoch_seconds: float | None,
    close: float | None,
    market_name: str = "m",
) -> tuple:
    return bar_id, market_name, epoch_seconds, close, close, close, close, 1.0


def transaction(
    epoch_seconds: int, n_inputs: int | None, amount_btc: float, delay: int = 0
) -> tuple:
    return (
        epoch_seconds,
        n_inputs,
        2,
        int(amount_btc * 1e8),
        amount_btc,
        from_epoch_seconds(epoch_seconds),
        from_epoch_seconds(epoch_seconds + delay),
    )


# Documents have ten lines, so the first is "a b a / b c" and the second "a / c a b".
LINES = ["A b, a!", "b c", *[None] * 8, "a", "c a b"]
TABLES = {
    "corpus_lines": [(10 * index, "play", line) for index, line in enumerate(LINES)],
    "documents": [(5, "Sea sea salt"), (7, "sea"), (9, None)],
    "search_queries": list(
        enumerate([["a", "b"], ["c", "c"], ["c", "z"], [], ["a", None]], 1)
    ),
    # Node d is a dangling node: it has an adjacency line but no outgoing edges.
    "peer_adjacency": make_numbered_rows(["a b b c", "b c", "c a d", "d"]),
    "peer_edges": [
        ("a", "b", from_epoch_seconds(9)),
        ("a", "b", from_epoch_seconds(3)),
        ("d", "e", None),
        ("x y", "a", from_epoch_seconds(1)),
    ],
    "spam_instances": make_numbered_rows(
        ["p spam 1 1", "q ham 1 2", "r ham 2", "s spam"], "set"
    ),
    "spam_judgments": [
        ("f", line) for line in ("p spam", "q ham", "q 1", "r ham", "s 0")
    ],
    # Model x scores p, q, r, s as 2, -1, -2, 0, and model y as 0, 3, 3, 0. p and q are spam.
    "spam_weights": [("x", 1, 1.0), ("x", 2, -2.0), ("y", 2, 3.0)],
    # Minute 1 is duplicated, minute 3 is not minute-aligned, and minutes 2 and 4 are missing.
    "price_bars": [
        bar(1, 0.0, 100.0),
        bar(2, 60.0, 102.0),
        bar(3, 60.0, 104.0),
        bar(4, 190.5, nan),
        bar(5, 300.0, 104.1),
        bar(6, None, 0.0),
        bar(7, 360.0, 90.0),
    ],
    "chain_transactions": [
        transaction(5, 1, 2.0),
        transaction(59, 3, 4.0, delay=601),
        transaction(61, None, 1.0),
        transaction(185, 5, 8.0),
    ],
}
FIRST = (2, 6.0, 2.0, 2.0)
SECOND = (1, 1.0, 0.0, 2.0)
QUIET = (0, 0.0, 0.0, 0.0)
BAR_ACTIVITY = [
    (1, *FIRST),
    (2, *SECOND),
    (3, *SECOND),
    *((n, *QUIET) for n in (4, 5, 6, 7)),
]
ACTIVITY = "bar_id tx_count tx_volume_btc avg_inputs avg_outputs"
MINUTES = [
    (from_epoch_seconds(0), *FIRST),
    (from_epoch_seconds(60), 1, 1.0, None, 2.0),
    (from_epoch_seconds(180), 1, 8.0, 5.0, 2.0),
]
BIGRAMS = [
    ("a", "b", 2, 1.0),
    ("b", "a", 1, 0.5),
    ("b", "c", 1, 0.5),
    ("c", "a", 1, 1.0),
]


def make_case(
    job, expected: list[tuple], columns: str = "*", where: str = "true", **options
):
    return pytest.param(
        (job, options, where, columns.split(), expected), id=job.__name__
    )


CASES = [
    make_case(
        text.vocabulary_ranked,
        [("a", 4, 3, 1, 4 / 9), ("b", 3, 3, 2, 7 / 9), ("c", 2, 2, 3, 1.0)],
    ),
    make_case(
        text.top_followers_per_word,
        [("a", 1, "b", 2, 1.0), ("b", 1, "a", 1, 0.5), ("c", 1, "a", 1, 1.0)],
        top=1,
        min_count=1,
    ),
    make_case(
        text.pmi_top_neighbours,
        [("a", 1, "b", 0.0, 2), ("a", 2, "c", log10(3 / 4), 1)],
        where="x = 'a'",
        min_count=1,
    ),
    make_case(
        search.line_documents,
        [(0, 0, 10, 5, "A b, a!\nb c" + "\n" * 8), (1, 100, 2, 4, "a\nc a b")],
    ),
    make_case(
        search.term_frequencies, [("sea", 5, 2, 2), ("sea", 7, 1, 2), ("salt", 5, 1, 1)]
    ),
    make_case(
        search.search_and, [(1, 0, 4, 1), (1, 1, 3, 2), (2, 0, 2, 1), (2, 1, 2, 2)]
    ),
    make_case(
        search.search_or,
        [(3, 0, 1, 1), (3, 1, 1, 2), (5, 0, 2, 1), (5, 1, 2, 2)],
        where="query_id > 2",
    ),
    make_case(search.search_df_normalized, [(1, 1, 0, 1.5)], terms=["b c"], top=1),
    make_case(search.search_phrase, [(1, 0, "play", 0), (1, 110, "play", 1)]),
    make_case(
        graph.personalized_pagerank,
        # The first iteration leaves 0.15 on a, and sends two thirds of 0.85 to b and one third to c.
        [
            ("a", 0.15 + 0.85**2 / 6),
            ("b", 0.85 * 0.1),
            ("c", 0.85 * (0.05 + 0.85 * 2 / 3)),
            ("d", 0.85**2 / 6),
        ],
        sources=["a"],
        iterations=2,
    ),
    make_case(
        graph.pagerank_mass_trace,
        [
            ("all", 1, 0.25, 1.0, 0.85 * 7 / 24),
            ("unlisted", 1, 0.0, 0.7875, 0.85 * 5 / 12),
        ],
        iterations=1,
    ),
    make_case(
        graph.pagerank_crawl_shift,
        [("c", 0.409375, 0.319), ("d", 0.196875, 0.149), ("e", None, 0.234)],
        where="node_id > 'b'",
        iterations=1,
    ),
    make_case(
        graph.graph_merge_crawl,
        [
            ("a", "b", "confirmed", from_epoch_seconds(3), from_epoch_seconds(9)),
            ("a", "c", "old", None, None),
            ("d", "e", "new", None, None),
        ],
        where="src not in ('b', 'c')",
    ),
    make_case(
        graph.graph_ranking_run,
        [
            ("pagerank", 1, "b", 0.35625),
            ("pagerank", 2, "e", 0.35625),
            ("personalized", 1, "e", 0.425),
            ("personalized", 2, "d", 0.075),
        ],
        sources=["d", "absent"],
        iterations=1,
        top=2,
    ),
    make_case(spam.spam_feature_stats, [(1, 1, 1, 1, 0.5), (2, 0, 2, 2, 0.5)]),
    make_case(
        spam_quality.spam_cross_auc,
        [("x", 0.75), ("y", 0.5), ("average", 1.0), ("vote", 0.75)],
        "scorer auc",
    ),
    make_case(
        spam_quality.spam_roc_curve,
        [("y", 1, 3.0, 1, 1, 0.5, 0.5), ("y", 2, 0.0, 2, 2, 1.0, 1.0)],
        where="model_name = 'y'",
        dataset="set",
    ),
    make_case(
        spam_quality.spam_confusion,
        [("x", "set", 1, 0, 1, 2, 1.0, 0.5), ("y", "set", 1, 1, 1, 1, 0.5, 0.5)],
    ),
    make_case(
        spam_quality.spam_calibration,
        [("y", 5, 2, 0.5, 0.5), ("y", 9, 2, 1 / (1 + exp(-3)), 0.5)],
        where="model_name = 'y'",
    ),
    make_case(
        ledger.minute_activity, MINUTES, ACTIVITY.replace("bar_id", "window_start")
    ),
    make_case(
        ledger.minute_activity_grid,
        [
            (from_epoch_seconds(60), *SECOND),
            (from_epoch_seconds(120), *QUIET),
            (from_epoch_seconds(86_340), *QUIET),
        ],
        where="unix_seconds(minute_utc) in (60, 120, 86340, 86400)",
    ),
    make_case(prices.price_quality_report, [("m", 7, 1, 1, 1, 1, 1, 0, 0)]),
    make_case(
        prices.price_gaps,
        [
            ("m", from_epoch_seconds(120), from_epoch_seconds(180), 1),
            ("m", from_epoch_seconds(240), from_epoch_seconds(300), 1),
        ],
    ),
    make_case(
        prices.price_bars_upsert,
        [
            (from_epoch_seconds(0), 1),
            (from_epoch_seconds(60), 3),
            (from_epoch_seconds(180), 4),
            (from_epoch_seconds(300), 5),
            (from_epoch_seconds(360), 7),
        ],
        "minute_utc bar_id",
    ),
    make_case(market.market_features, BAR_ACTIVITY, ACTIVITY),
    make_case(
        market.features_time_slice,
        [(2, 1), (3, 1), (4, 0)],
        "bar_id tx_count",
        start="1970-01-01 00:01:00",
        end="1970-01-01 00:03:10",
    ),
    make_case(
        market.features_late_refresh,
        [(*row, row[0] == 1) for row in BAR_ACTIVITY],
        f"{ACTIVITY} refreshed",
    ),
    make_case(market.feature_join_coverage, [("m", date(1970, 1, 1), 6, 3, 3, 1)]),
    make_case(
        market.hourly_market_rollup,
        [("m", from_epoch_seconds(0), 5, 100.0, 104.1, 90.0, 90.0, 5.0, 4, 15.0)],
    ),
    make_case(
        datasets.direction_labels,
        # Bar 3 has no valid future close, and bar 4 has no valid close of its own.
        [(1, 102.0, 1), (2, 104.0, 1), (4, 104.1, 0), (5, 90.0, 0)],
        "bar_id future_price label",
        horizon=1,
    ),
    make_case(
        datasets.label_balance,
        [("m", 1, threshold, 4, 2, 0.5) for threshold in (0.0005, 0.001, 0.002)],
    ),
    make_case(
        datasets.rolling_features,
        # Window frames cover only the labelled bars 1, 2, 4 and 5.
        [
            (1, "m", from_epoch_seconds(0), 1, 100.0, 2, 6.0, 100.0, 1.0, 6.0, 2),
            (
                2,
                "m",
                from_epoch_seconds(60),
                1,
                102.0,
                1,
                1.0,
                101.0,
                102 / 101,
                3.5,
                2,
            ),
            (
                5,
                "m",
                from_epoch_seconds(300),
                0,
                104.1,
                0,
                0.0,
                103.05,
                104.1 / 103.05,
                1 / 3,
                1,
            ),
        ],
        horizon=1,
        preceding=2,
    ),
    make_case(
        datasets.clock_window_features,
        [
            ("m", from_epoch_seconds(0), 100.0, 100.0, 1.0, 2.0, 2, 1),
            ("m", from_epoch_seconds(300), 104.1, 104.1, 1.0, 8 / 3, 1, 0),
        ],
        where="label is not null",
        horizon=1,
        preceding=2,
    ),
    make_case(backfill.stream_word_counts, [("a", 4), ("b", 3), ("c", 2)]),
    make_case(backfill.stream_bigram_frequency, BIGRAMS),
    make_case(
        backfill.stream_query_alerts,
        [(1, 0, 3), (1, 110, 2), (2, 10, 2), (2, 110, 2)],
        "query_id line_id score",
    ),
    make_case(
        backfill.stream_link_degrees,
        [("a", 1, 0), ("b", 0, 1), ("d", 1, 0), ("e", 0, 1)],
    ),
    make_case(backfill.stream_minute_activity, MINUTES),
    make_case(backfill.stream_market_features, BAR_ACTIVITY, ACTIVITY),
    make_case(
        backfill.stream_price_momentum,
        [("m", 6, 7, from_epoch_seconds(360), 90.0, 100.02, 90 / 100.02)],
    ),
    make_case(
        backfill.stream_spam_scoring,
        [("p", 2.0, "spam"), ("q", -1.0, "ham"), ("r", -2.0, "ham"), ("s", 0.0, "ham")],
        "docid score label",
        model="x",
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def assert_job_result(job, options, where, columns, expected) -> None:
        assert_same_rows(
            job(spark, data_dir, **options).filter(where).select(*columns), expected
        )

    items = (
        item for item in request.session.items if "worked_case" in item.fixturenames
    )
    selected_cases = [item.callspec.params["worked_case"] for item in items]
    with ThreadPoolExecutor(4) as pool:
        return {
            case[0]: pool.submit(assert_job_result, *case) for case in selected_cases
        }


@pytest.mark.parametrize("worked_case", CASES)
def test_job_matches_hand_computed_result(comparisons, worked_case):
    comparisons[worked_case[0]].result()


def test_time_split_leaves_gap_before_test_set(spark, tables):
    bars = [bar(n, 60.0 * n, 1.0) for n in range(16)] + [bar(99, 0.0, 1.0, "short")]
    splits = ["train"] * 3 + ["gap"] * 10 + ["test"] * 3
    result_df = datasets.time_split(spark, tables(price_bars=bars)).select(
        "bar_id", "split"
    )
    assert_same_rows(result_df, [*enumerate(splits), (99, "train")])


def test_feature_label_correlation_on_three_labelled_bars(spark, tables):
    closes, labels = [1.0, 2.0, 6.0], [1, 1, 0]
    bars = [bar(n, 60.0 * n, close) for n, close in enumerate(closes + [3.0] * 10)]
    data_dir = tables(price_bars=bars, chain_transactions=[])
    result_df = datasets.feature_label_correlation(spark, data_dir)
    expected = [
        (
            "price_close",
            3,
            mean(closes),
            stdev(closes),
            1.5,
            6.0,
            correlation(closes, labels),
        ),
        ("tx_count", 3, 0.0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(
        result_df.filter("feature in ('price_close', 'tx_count')"), expected
    )
