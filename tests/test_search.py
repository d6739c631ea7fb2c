"""Test building and querying the stored inverted index."""

import pytest

from tallyloom import Inputs
from tallyloom.operators import search as retrieval
from tallyloom.plans import search, search_sql
from tallyloom.sources.index_files import read_index
from tallyloom.sources.tables import SCHEMAS, from_rows
from tests import brute_force
from tests.building import read_part_lines, read_run_report
from tests.comparing import assert_matches_sql, assert_same_rows


def test_builds_index_and_report_from_text_files(spark, tables, tmp_path):
    (tmp_path / "corpus").mkdir()
    (tmp_path / "corpus/1.txt").write_text("A b a c\na b\n\n")
    (tmp_path / "corpus/2.txt").write_text("b\nc, a")
    index_dir = str(tmp_path / "index")
    corpus = Inputs(corpus=str(tmp_path / "corpus"))
    index_df = search.inverted_index_build(
        spark, corpus, output=index_dir, lines_per_document=2
    )
    assert_same_rows(
        index_df,
        [
            ("a", 2, [(0, 3), (2, 1)]),
            ("b", 2, [(0, 2), (1, 1)]),
            ("c", 2, [(0, 1), (2, 1)]),
        ],
    )
    assert read_run_report(tmp_path / "index") == {
        "top_terms": {"a": 2, "b": 2, "c": 2}
    }

    queries_only_dir = tables(search_queries=[(1, ["a", "b"]), (2, ["z"])])
    report_dir = tmp_path / "report"
    search.boolean_search_report(
        spark, queries_only_dir, index=index_dir, output=str(report_dir), top=2
    )
    assert read_part_lines(report_dir) == [
        "query_id,mode,hits,rank,doc_id,score",
        "1,and,1,1,0,5",
        "1,or,3,1,0,5",
        "1,or,3,2,1,1",
        "2,and,0,0,,",
        "2,or,0,0,,",
    ]


def test_stored_index_caps_postings_per_row_and_matches_corpus_search(
    spark, odd, as_if_large, tmp_path
):
    search.inverted_index_build(spark, odd, output=str(tmp_path))
    assert (
        read_index(spark, str(tmp_path)).selectExpr("max(size(postings))").first()[0]
        == 3
    )
    hits_df = search.search_df_normalized(spark, odd, index=str(tmp_path))
    assert_matches_sql(hits_df, search_sql.RARITY_HITS_SQL, odd)


def test_missing_index_raises_file_not_found(spark, small, tmp_path):
    with pytest.raises(FileNotFoundError, match="No inverted index"):
        search.boolean_search_report(spark, small, index=str(tmp_path / "absent"))


def test_rejects_unknown_search_mode(spark):
    with pytest.raises(ValueError, match="mode"):
        retrieval.find_hits(spark.range(1), spark.range(1), "xor")


def test_finds_rarest_term_per_query(spark):
    postings_df = spark.range(100).selectExpr("if(id < 2, 'rare', 'the') as term")
    rows = [(1, ["the", "rare"]), (2, ["the", "none"])]
    queries_df = from_rows(spark, rows, SCHEMAS["search_queries"])
    rarest_terms_df = retrieval.find_rarest_terms(
        postings_df, retrieval.explode_query_terms(queries_df)
    )
    assert_same_rows(
        rarest_terms_df.select("query_id", "term"), [(1, "rare"), (2, "none")]
    )


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_phrase_search_matches_brute_force_scan(spark, request, as_if_large, folder):
    folder = request.getfixturevalue(folder)
    queries = [
        row
        for row in brute_force.read_table_rows(folder, "search_queries")
        if row["terms"]
    ]
    expected = [
        (query["query_id"], row["line_id"], row["work_name"], offset)
        for row in brute_force.read_table_rows(folder, "corpus_lines")
        for tokens in [brute_force.words(row["line"])]
        for offset in range(len(tokens))
        for query in queries
        if tokens[offset : offset + len(query["terms"])] == query["terms"]
    ]
    assert_same_rows(search.search_phrase(spark, folder), expected)
