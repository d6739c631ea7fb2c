"""Tests for reading and writing raw files."""

import pytest

from tallyloom import Inputs
from tallyloom.plans import prices, spam, spam_quality, spam_quality_sql, spam_sql
from tallyloom.sources import reports, spam_files, works
from tallyloom.sources.inputs import load
from tallyloom.sources.tables import SCHEMAS, from_rows, write_table
from tallyloom.sources.text_files import read_numbered_lines
from tests import odd_tables
from tests.building import read_part_lines, make_numbered_rows, read_run_report
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows


def test_line_numbers_are_consecutive_across_splits_and_files(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a b+%.txt": [f"line {n}" * (n % 4) for n in range(500)],
        "b.txt": ["", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    (tmp_path / "empty.txt").touch()
    rows = read_numbered_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines)
    ]
    assert [
        (r.file_name.rpartition("/")[2], r.line_no, r.line) for r in rows
    ] == expected
    assert [row.line_id for row in rows] == list(range(502))


@pytest.mark.parametrize(("lines_per_volume", "volumes"), [(None, 1), (2, 3)])
def test_works_round_trip(spark, monkeypatch, tmp_path, lines_per_volume, volumes):
    monkeypatch.setattr(works, "LINES_PER_PASSAGE", 3)
    names = ["", "a", "a/b", "a b+%2F=*", "_hidden", "é山", ".."]
    lines = [
        "\N{BYTE ORDER MARK}first",
        None,
        "\N{BYTE ORDER MARK}",
        " \t padded ",
        "🌙",
    ]
    rows = [
        (-n, name, line) for name in names for n, line in enumerate(reversed(lines))
    ]
    corpus_df = from_rows(spark, rows, SCHEMAS["corpus_lines"])
    works.write_works(corpus_df, str(tmp_path), lines_per_volume)
    assert len(list(tmp_path.glob("*/part-*"))) == volumes * len(names)
    expected = [(name, n, line or "") for name in names for n, line in enumerate(lines)]
    assert_same_rows(works.read_works(spark, str(tmp_path)), expected)


def test_price_ingest_loads_valid_bars_and_quarantines_invalid_lines(spark, tmp_path):
    header = "Timestamp,Open,High,Low,Close,Volume"
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.csv").write_text(
        f"{header}\n60,1,2,3,4,NaN\n\n{header}\n-5,1,1,1,1,1\n"
    )
    (raw_dir / "b.csv").write_text(
        f"{header},Volume_(Currency),Weighted_Price\n120.5,1,2,3,4,5,6,7\n"
    )
    (raw_dir / "c.csv").write_text("60,1,2,3,4,5\n")
    bars_df = prices.price_csv_ingest(
        spark, Inputs(prices=str(raw_dir)), output=str(tmp_path / "out")
    )
    six_column_bar = (60.0, 60 * 10**6, 1.0, 2.0, 3.0, 4.0, None, None, None)
    eight_column_bar = (120.5, 120 * 10**6, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)
    assert_same_rows(bars_df.drop("file_name"), [six_column_bar, eight_column_bar])
    reasons = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).select("status")
    )
    assert reasons == [
        ("field_count",),
        ("no_header",),
        ("not_a_number",),
        ("out_of_range",),
    ]
    assert read_run_report(tmp_path / "out") == {"valid_lines": 2, "rejected_lines": 4}
    assert len(read_run_report(tmp_path / "out", "bars")["rows"]) == 2


def test_price_columns_are_resolved_by_name_per_file(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    (raw_dir / "more").mkdir(parents=True)
    first_csv = "Close,Timestamp,trades,fee,file_name\n4,60.5,12,1,x\n\nNaN,120,,2,y\n"
    second_csv = 'Timestamp, Weighted_Price,fee,a.note\n180, 7,0.5,"calm, dry"\n'
    (raw_dir / "a.csv").write_text(first_csv)
    (raw_dir / "more/a.csv").write_text(second_csv)
    bars_df = prices.ingest_prices_by_name(
        spark, str(raw_dir), output=str(tmp_path / "out")
    )
    inferred_types = {
        "a.note": "string",
        "fee": "double",
        "file_name_csv": "string",
        "trades": "bigint",
    }
    assert dict(bars_df.dtypes[-4:]) == inferred_types
    assert_same_rows(
        bars_df.select(
            *"file_name timestamp_utc price_close weighted_price fee `a.note`".split()
        ),
        [
            ("a.csv", 60 * 10**6, 4.0, None, 1.0, None),
            ("a.csv", 120 * 10**6, None, None, 2.0, None),
            ("a.csv", 180 * 10**6, None, 7.0, 0.5, "calm, dry"),
        ],
    )
    assert read_run_report(tmp_path / "out") == {"rows": 3}


def test_models_are_written_as_sorted_text_and_read_from_all_part_files(
    spark, odd, as_if_large, configure, tmp_path
):
    weights_df = load(spark, odd, "spam_weights")
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    spam_files.write_model_set(weights_df.orderBy("weight"), str(tmp_path))
    assert_same_rows(spam_files.read_model_set(spark, str(tmp_path)), weights_df)
    model_dirs = {name: f"{tmp_path}/model_name={name}" for name in odd_tables.WEIGHTS}
    stored_weights = [
        line.split("\t") for line in read_part_lines(tmp_path / "model_name=model_x")
    ]
    assert len(list((tmp_path / "model_name=model_x").glob("part-*"))) > 1
    assert [(int(f), float(w)) for f, w in stored_weights] == sorted(
        odd_tables.WEIGHTS["model_x"].items()
    )
    averaged_df = spam.spam_ensemble_average(
        spark, Inputs(tables=odd, models=model_dirs)
    )
    assert_matches_sql(averaged_df, spam_sql.AVERAGED_PREDICTIONS_SQL, odd)


def test_predictions_preserve_docids_with_commas(spark, tmp_path):
    df = from_rows(
        spark, [('a,"b', 1 / 64, "spam")], "docid string, score double, label string"
    )
    spam_files.write_predictions(df, str(tmp_path))
    assert read_part_lines(tmp_path) == ['a,"b,0.01562,spam']
    assert_same_rows(
        spam_files.read_predictions(spark, str(tmp_path)), [('a,"b', 0.01562, "spam")]
    )


def test_stored_predictions_are_evaluated_against_judgment_files(
    spark, odd, tmp_path, caplog
):
    predictions_dir = str(tmp_path / "predictions")
    judgments_path = tmp_path / "judged.txt"
    spam.spam_score(spark, odd, output=predictions_dir)
    assert "lines are skipped" in caplog.text

    def compute_model_aucs():
        source = Inputs(judgments=str(judgments_path))
        return spam_quality.spam_roc_auc(spark, source, predictions=predictions_dir)

    judgments_path.write_text(
        "\n".join(line or "" for _, line in odd_tables.TABLES["spam_judgments"])
    )
    assert_matches_sql(compute_model_aucs(), spam_quality_sql.AUC_PER_JUDGMENT_SQL, odd)
    judgments_path.write_text("stranger spam\n")
    assert_same_rows(
        compute_model_aucs(), [(name, 0, 0, 0.0) for name in odd_tables.WEIGHTS]
    )
    assert "3 models have no judged docid" in caplog.text


def test_ensemble_files_are_evaluated_as_named_prediction_sets(
    spark, tables, tmp_path, caplog
):
    pages = make_numbered_rows(["p spam 1", "p spam 1", "q ham 2", "r ham 1"], "set")
    weights = [(name, 1, 1.0) for name in ("model_x", "model_y")]
    judgments = [("f", "p spam"), ("f", "q ham")]
    data_dir = tables(
        spam_instances=pages, spam_weights=weights, spam_judgments=judgments
    )
    prediction_dirs = {"vote": f"{tmp_path}/votes"}
    spam.spam_ensemble_vote(spark, data_dir, output=prediction_dirs["vote"])
    assert_same_rows(
        spam_quality.spam_roc_auc(spark, data_dir, named=prediction_dirs),
        [("vote", 2, 1, 1.0)],
    )
    with pytest.raises(ValueError, match="outside model_name"):
        spam_quality.spam_roc_auc(spark, data_dir, predictions=prediction_dirs["vote"])

    label_files = {
        "both": "p 1 extra\nr ham\nr SPAM\nq\n",
        "one": "q ham\n",
        "none": "z spam\n",
    }
    for name, text in label_files.items():
        (tmp_path / name).write_text(text)
    label_paths = [(name, f"{tmp_path}/{name}") for name in label_files]
    report_df = spam_quality.evaluate_prediction_folders(
        spark, prediction_dirs, labels=label_paths
    )
    assert_same_rows(
        report_df.drop("prediction_set"),
        [
            ("both", 4, 1, 2, 2, 0.5),
            ("one", 4, 3, 0, 1, None),
            ("none", 4, 4, 0, 0, 0.0),
        ],
    )
    assert "1 pairs of sets share no docid" in caplog.text
    with pytest.raises(ValueError, match="no name twice"):
        spam_quality.evaluate_prediction_folders(
            spark, prediction_dirs, labels=label_paths * 2
        )
    with pytest.raises(FileNotFoundError, match="absent"):
        spam_quality.evaluate_prediction_folders(
            spark, prediction_dirs, labels={"a": f"{tmp_path}/absent"}
        )


@pytest.mark.parametrize("job", [spam.spam_train, spam.spam_score])
def test_all_lines_with_invalid_features_are_reported(spark, tables, tmp_path, job):
    invalid_rows = make_numbered_rows([f"page{n} spam {n}x" for n in range(40)], "set")
    data_dir = tables(
        spam_instances=[*invalid_rows, (999, "set", "ok spam 1")],
        spam_weights=[("m", 1, 1.0)],
    )
    job(spark, data_dir, output=str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/_report/bad_features")
    assert_same_rows(report_df, [(line_id, line) for line_id, _, line in invalid_rows])


def test_rejected_instances_preserve_raw_line(spark, tmp_path):
    (tmp_path / "pages.txt").write_text("d1 spam 1 2\nlonely\nd2 ham 3.5\n")
    source = Inputs(instances={"pages": str(tmp_path / "pages.txt")})
    spam.spam_instances_ingest(spark, source, output=str(tmp_path / "out"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        [(1, "pages", "short", "lonely"), (2, "pages", "bad_feature", "d2 ham 3.5")],
    )


def test_append_metrics_preserves_existing_entries(spark, tmp_path):
    metrics = [
        reports.Metric("one", "fit", "auc", 0.5),
        reports.Metric("two", "fit", "auc", None),
    ]
    for metric in metrics:
        reports.append_metrics(spark, [metric], str(tmp_path))
    logged_df = reports.read_metrics(spark, str(tmp_path)).filter(
        "timestamp is not null"
    )
    assert_same_rows(logged_df.drop("timestamp"), metrics)


def test_write_table_supports_single_file_output(spark, tmp_path):
    assert write_table(spark.range(100), str(tmp_path), files=1).count() == 100
    assert len(list(tmp_path.glob("part-*"))) == 1


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="price_bars"):
        load(spark, tmp_path, "price_bars")
    with pytest.raises(ValueError, match="needs search_queries"):
        load(spark, Inputs(corpus=str(tmp_path)), "search_queries")
