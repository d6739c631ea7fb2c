"""Test multi-job pipelines against their individual jobs and against full rebuilds."""

import random

import pytest
import yaml

from tallyloom import Inputs
from tallyloom.operators.features import build_training_rows, with_labels
from tallyloom.plans import price_study, search, text, text_study
from tallyloom.sources.merge_table import read_stored
from tests.building import build_block, read_run_report, encode_transaction
from tests.comparing import assert_same_rows
from tests.conditions import stopped_before_commit

WEEK_SECONDS = 7 * 86_400
HEADER = "Timestamp,Open,High,Low,Close,Volume"


def test_text_study_reports_match_individual_jobs(spark, small, tmp_path):
    reports_df = text_study.text_study_run(
        spark, small, output=str(tmp_path), terms=["the and", "qqq"]
    )

    def collect_report(name: str) -> list[tuple]:
        return [
            row[1:]
            for row in reports_df.filter(reports_df.report == name)
            .orderBy("rank")
            .collect()
        ]

    for name, job in (("bigrams", text.bigram_frequency), ("pmi", text.bigram_pmi)):
        ranked_rows = enumerate(job(spark, small).collect(), 1)
        assert collect_report(name) == [
            (n, f"{a} {b}", count, value) for n, (a, b, value, count) in ranked_rows
        ]
    index_rows = search.inverted_index_build(spark, small).collect()
    terms = sorted((-row.df, row.term) for row in index_rows)
    assert collect_report("terms") == [
        (n, term, -neg_doc_freq, None)
        for n, (neg_doc_freq, term) in enumerate(terms[:10], 1)
    ]
    hits_df = search.search_and(
        spark, Inputs(), terms=["the and"], index=f"{tmp_path}/index"
    )
    top_hits = hits_df.orderBy("rank").take(10)
    assert collect_report("and:the and") == [
        (h.rank, str(h.doc_id), hits_df.count(), h.score) for h in top_hits
    ]
    assert collect_report("or:qqq") == [(0, None, 0, None)]


@pytest.fixture
def raw(tmp_path):
    """Return raw inputs (block files and 30 weekly price files) and a function that adds a price file."""
    (tmp_path / "blocks").mkdir()
    (tmp_path / "prices").mkdir()
    (tmp_path / "blocks/blk0.dat").write_bytes(
        build_block(3 * WEEK_SECONDS + 60, encode_transaction(1, [10**8]))
    )
    (tmp_path / "blocks/blk1.dat").touch()
    rng = random.Random(0)

    def add_price_file(file_name: str, week: int) -> None:
        close_prices = [rng.choice(["", *range(95, 105)]) for _ in range(25)]
        lines = [
            f"{week * WEEK_SECONDS + 60 * n},1,1,1,{close},1"
            for n, close in enumerate(close_prices)
        ]
        (tmp_path / "prices" / file_name).write_text(
            "\n".join([HEADER, *lines, "cut,line"])
        )

    for week in range(30):
        add_price_file(f"{week * 7 % 30}.csv", week)
    return (
        Inputs(blocks=f"{tmp_path}/blocks", prices=f"{tmp_path}/prices"),
        add_price_file,
    )


def assert_equals_rebuild(spark, updated_df, source, output_dir) -> None:
    price_study.price_stage_report(spark, source, output=f"{output_dir}-rebuilt")
    features_df = spark.read.parquet(f"{output_dir}-rebuilt/features")
    assert_same_rows(
        read_stored(spark, f"{output_dir}/features").select(features_df.columns),
        features_df,
    )
    outlook = price_study.ModelingConfig().outlook()
    rebuilt_df = build_training_rows(with_labels(features_df, outlook), outlook)
    assert_same_rows(
        updated_df.drop("copy_no"),
        rebuilt_df.select(updated_df.drop("copy_no").columns),
    )


def test_incremental_updates_match_rebuild_and_skip_unaffected_weeks(
    spark, raw, tmp_path
):
    (source, add_price_file), output_dir = raw, f"{tmp_path}/tables"
    with stopped_before_commit(3):
        price_study.price_study_update(spark, source, output=output_dir)
    initial_df = price_study.price_study_update(
        spark, source, output=output_dir, loads=2
    )
    assert_equals_rebuild(spark, initial_df, source, output_dir)
    files_before = set(initial_df.inputFiles())

    add_price_file("late.csv", 3)
    (tmp_path / "blocks/more").mkdir()
    (tmp_path / "blocks/more/blk0.dat").write_bytes(
        build_block(3 * WEEK_SECONDS + 61, encode_transaction(1, [10**8]))
    )
    updated_df = price_study.price_study_update(spark, source, output=output_dir)
    assert_equals_rebuild(spark, updated_df, source, output_dir)
    assert updated_df.selectExpr("max(copy_no)", "max(tx_count_1h_max)").first() == (
        1,
        2,
    )
    assert len(files_before & set(updated_df.inputFiles())) > 20
    rerun_df = price_study.price_study_update(spark, source, output=output_dir)
    assert set(rerun_df.inputFiles()) == set(updated_df.inputFiles())


def test_modeling_stage_reads_updated_features(spark, small, tmp_path):
    training_df = price_study.price_study_update(
        spark, small, output=str(tmp_path), loads=1
    )
    paths = {
        name: f"{tmp_path}/{name}" for name in price_study.StudyPaths.__annotations__
    }
    paths["features_parquet"] = f"{tmp_path}/features"
    (tmp_path / "study.yml").write_text(
        yaml.safe_dump({"paths": paths, "modeling": {}})
    )
    metrics_df = price_study.price_model_run(spark, f"{tmp_path}/study.yml")
    assert (
        sum(row.value for row in metrics_df.filter("metric != 'auc'").collect())
        == training_df.count()
        > 0
    )


def test_stage_report_matches_hand_computed_counts(spark, tables, tmp_path):
    close_prices = ["", 1, 9, *[5] * 10]
    lines = [
        HEADER,
        *(f"{60 * n},1,1,1,{close},1" for n, close in enumerate(close_prices)),
        "cut",
    ]
    content = build_block(
        70, encode_transaction(1, [1]), encode_transaction(1, [2])
    ) + build_block(9_000, encode_transaction(0, []))
    input_dir = tables(
        block_files=[("a", None, content), ("b", None, b"")],
        price_csv_lines=[
            ("p", line_number, line) for line_number, line in enumerate(lines)
        ],
    )
    counts_df = price_study.price_stage_report(spark, input_dir, output=str(tmp_path))
    assert [row.value for row in counts_df.collect()] == [
        2,
        2,
        3,
        1,
        13,
        1,
        2,
        13,
        1,
        2,
        1,
        2,
    ]
    assert read_run_report(tmp_path, "block_files")["rows"] == [
        {"file_name": "a"},
        {"file_name": "b"},
    ]
    assert read_run_report(tmp_path, "modeling")["schema"]["label"] == "int"
    rejected_df = spark.read.parquet(f"{tmp_path}/_report/rejected_lines")
    assert_same_rows(rejected_df, [("p", 14, "cut", "field_count")])
