"""Tests for the corpus pipeline and for behaviour shared by all queries."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tallyloom import cli
from tallyloom.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    document_rows,
    edge_case_rows,
    generate_prose,
    read_rows,
    write_corpus,
)
from tests.test_executor_loss import simulate_executor_loss

DOCUMENT_QUERIES = [
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.document_fingerprints,
    queries.token_file_round_trip,
    queries.simhash_groups,
    queries.personal_data_report,
    queries.language_predictions,
    queries.source_mix,
    queries.toxicity_scores,
]
CLASHING_NAMES = (
    "score spans label fingerprint member row row_key copies size count position stratum weight "
    "token_ids decoded features found held_out extra_0 odd.name"
).split()


@pytest.fixture(scope="module")
def clashing_corpus(spark, odd_corpus, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("clashing")
    extra_columns = [
        create_map(lit(name), lit(1)).alias(name) for name in CLASHING_NAMES
    ]
    for name in ("documents.parquet", "labels.parquet"):
        df = spark.read.parquet(f"{odd_corpus}/{name}")
        df.select("*", *extra_columns).write.parquet(f"{corpus_dir}/{name}")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [*DOCUMENT_QUERIES, queries.embedding_neighbours, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_extra_columns_do_not_affect_results(spark, odd_corpus, clashing_corpus, query):
    assert_same_rows(query(spark, clashing_corpus), query(spark, odd_corpus))


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_handles_all_null_rows(spark, tmp_path, query):
    corpus_dir = write_corpus(tmp_path, [(None,) * 5] * 2, [(None,) * 3])
    assert [row.doc_id for row in query(spark, corpus_dir).collect()] == [None, None]


def test_stages_preserve_extra_columns(spark, clashing_corpus, tmp_path):
    assert corpus_pipeline.run(spark, clashing_corpus, str(tmp_path)).count() > 0
    schema = spark.read.parquet(f"{clashing_corpus}/documents.parquet").schema
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert stage_df.schema == schema
        for row in stage_df.collect():
            assert row[:5] in edge_case_rows()
            assert list(row[5:]) == [{column: 1} for column in CLASHING_NAMES]


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [generate_prose(seed, 100) for seed in range(60)]
    # The email address is synthetic test data.
    texts[3] += " write to sam@mail.example.com"
    rows = document_rows([*texts, texts[6], "12345"])
    corpus_dir = write_corpus(
        tmp_path, [*rows, (99, generate_prose(1, 50, "бвгдежз"), None, "src0", 0)]
    )
    result = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out").collect()
    language_filtered, deduplicated, redacted, mixed = (
        spark.read.parquet(f"{tmp_path}/out/{name}").orderBy("doc_id").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert language_filtered == rows[:61]
    assert deduplicated == rows[:60]
    assert [row.doc_id for row in set(redacted) - set(deduplicated)] == [3]
    assert redacted[3].text.endswith("write to [EMAIL]")
    assert redacted[3].n_chars == len(redacted[3].text)
    assert set(mixed) <= set(redacted)
    source_counts = Counter(row.source for row in mixed)
    assert [source_counts[f"src{n}"] for n in range(3)] == pytest.approx(
        [37.5, 15, 7.5], abs=1
    )
    assert sorted(row.doc_id for row in result) == [row.doc_id for row in mixed]
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in result)


def test_language_filter_retains_sample_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    n_retained = corpus_pipeline.keep_known_languages(spark, docs, medium).count()
    assert n_retained >= 0.995 * len(read_rows(medium, "documents", "doc_id"))


@pytest.mark.parametrize("query", [corpus_pipeline.run, queries.token_file_round_trip])
def test_recovers_from_executor_loss_before_each_write(
    spark, odd_corpus, monkeypatch, query
):
    expected = query(spark, odd_corpus).toArrow()
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert_same_rows(query(spark, odd_corpus), expected)


def test_query_runs_from_cli(spark, odd_corpus, tmp_path):
    jobs = {name: getattr(queries, name) for name in queries.__all__}
    cli.main(["document_fingerprints", odd_corpus, "--save", f"{tmp_path}/out"], jobs)
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(edge_case_rows())


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.quality_scores,
        queries.document_fingerprints,
        queries.language_predictions,
        queries.toxicity_scores,
    ],
)
def test_inference_is_single_pass_and_prunes_columns(spark, odd_corpus, query):
    plan = executed_plan(query(spark, odd_corpus))
    assert "Exchange" not in plan and plan.count("Arrow") == 1
    assert "struct<doc_id:bigint,text:string>" in plan


def test_deduplication_shuffles_text_once(spark, odd_corpus, as_if_large):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    plan = executed_plan(corpus_pipeline.drop_near_duplicates(spark, docs, odd_corpus))
    # The other exchange is for the keys of the retained rows.
    assert plan.count("Exchange") == 2


def test_mixing_does_not_shuffle_text(spark, small, as_if_large):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    plan = executed_plan(corpus_pipeline.mix_sources(spark, docs, small))
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert plan.count("regexp_extract_all") == 1
