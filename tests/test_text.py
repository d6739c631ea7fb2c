"""Tests for text jobs: known-input results, report output and approximation accuracy."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tallyloom import Inputs
from tallyloom.operators import sketches
from tallyloom.plans import text
from tallyloom.sources.inputs import load_text
from tests import brute_force
from tests.building import read_part_lines
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def corpus(tmp_path):
    path = tmp_path / "play.txt"
    path.write_text("A b a c\na b\n\nb\nc, a\n")
    return Inputs(corpus=str(path))


def test_word_count_report_is_sorted_and_overwrites_previous_output(
    spark, corpus, tmp_path
):
    text.word_count(spark, corpus, output=str(tmp_path / "out"))
    text.word_count(spark, corpus, output=str(tmp_path / "out"), top=2)
    assert read_part_lines(tmp_path / "out") == ["token,count", "a,4", "b,3"]


def test_perfect_followers_accepts_custom_word(spark, corpus):
    assert to_sorted_rows(text.perfect_followers(spark, corpus, word="a")) == [("b", 2)]


def test_pairs_and_stripes_write_the_same_report(spark, corpus, tmp_path):
    text.bigram_frequency(spark, corpus, output=str(tmp_path / "pairs"))
    text.bigram_stripes(spark, corpus, output=str(tmp_path / "stripes"))
    single_follower = ["b,a,1.0,1", "c,a,1.0,1"]
    multi_follower = [f"a,b,{2 / 3},2", f"a,c,{1 / 3},1"]
    expected = ["w1,w2,rel_freq,count", *single_follower, *multi_follower]
    assert (
        read_part_lines(tmp_path / "pairs")
        == read_part_lines(tmp_path / "stripes/top")
        == expected
    )


def test_stripes_exceeding_max_entries_are_split_across_rows(spark, corpus):
    stripes_df = text.bigram_stripes(spark, corpus, max_entries=1).filter("w1 = 'a'")
    assert_same_rows(
        stripes_df, [("a", 0, 3, [("b", 2, 2 / 3)]), ("a", 1, 3, [("c", 1, 1 / 3)])]
    )


def test_cooccurrence_and_bigram_pmi_scores(spark, corpus):
    expected_pairs = [
        ("a", "b", 0.0, 2),
        ("a", "c", 0.0, 2),
        ("b", "c", math.log10(3 / 4), 1),
    ]
    assert_same_rows(
        text.cooccurrence_pmi_pairs(spark, corpus, min_count=1), expected_pairs
    )
    high_pmi = math.log10(5 / 2)
    low_pmi = math.log10(5 / 3)
    expected_bigrams = [
        ("b", "a", high_pmi, 1),
        ("c", "a", high_pmi, 1),
        ("a", "b", low_pmi, 2),
    ]
    assert_same_rows(
        text.bigram_pmi(spark, corpus, min_count=1, top=3), expected_bigrams
    )


def test_report_is_sorted_across_part_files(spark, odd, as_if_large, tmp_path):
    text.cooccurrence_pmi_stripes(spark, odd, output=str(tmp_path))
    scores = [
        float(line.split(",")[2])
        for line in read_part_lines(tmp_path)
        if line != "x,y,pmi,count"
    ]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_vocabulary_estimates_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    lines_by_group = defaultdict(list)
    for row in brute_force.read_table_rows(folder, "corpus_lines"):
        for group_key in (("work", row["work_name"]), ("corpus", "")):
            lines_by_group[group_key].append(brute_force.words(row["line"]))
    estimates = text.approx_vocabulary_size(spark, folder).collect()
    assert sorted((row.scope, row.work_name) for row in estimates) == sorted(
        lines_by_group
    )
    for row in estimates:
        lines = lines_by_group[row.scope, row.work_name]
        n_words = len({word for line in lines for word in line})
        n_bigrams = len({pair for line in lines for pair in pairwise(line)})
        assert row.n_tokens == sum(map(len, lines))
        assert row.distinct_tokens == pytest.approx(n_words, rel=0.05)
        assert row.distinct_bigrams == pytest.approx(n_bigrams, rel=0.05)


def test_vocabulary_estimates_are_invariant_to_duplicates_and_partitioning(
    spark, small
):
    def estimate_cardinality(df):
        return sketches.estimate_vocabulary_sizes(df, log2_entries=6).drop("n_tokens")

    df = load_text(spark, small)
    assert_same_rows(
        estimate_cardinality(df.union(df).repartition(5)), estimate_cardinality(df)
    )


@pytest.mark.parametrize(
    "folder, one_in", [("odd", 10_000), ("medium", 10_000), ("medium", 1_000)]
)
def test_frequent_pair_estimates_are_within_error_bound(spark, request, folder, one_in):
    folder = request.getfixturevalue(folder)
    exact = Counter(
        pair
        for row in brute_force.read_table_rows(folder, "corpus_lines")
        for pair in combinations(sorted(set(brute_force.words(row["line"])[:40])), 2)
    )
    threshold = exact.total() / one_in
    result_df = text.approx_frequent_pairs(spark, folder, one_in=one_in)
    approx = {(x, y): count for x, y, count in result_df.collect()}
    assert approx and approx.keys() >= {
        pair for pair, count in exact.items() if count >= threshold
    }
    for pair, estimate in approx.items():
        assert exact[pair] >= threshold / 2 >= abs(estimate - exact[pair])


@pytest.mark.parametrize(
    "line, pairs", [("b a", [("a", "b", 1)]), ("alone", []), (None, [])]
)
def test_frequent_pairs_handles_empty_partitions(
    spark, tables, as_if_large, line, pairs
):
    input_dir = tables(corpus_lines=[(1, "work", line)])
    assert to_sorted_rows(text.approx_frequent_pairs(spark, input_dir)) == pairs
