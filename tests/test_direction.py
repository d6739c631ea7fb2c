"""Evaluate price models on held-out rows and check logged metrics against their predictions."""

import math
from random import Random

import numpy as np
import pytest
import yaml

from tallyloom.operators.classifiers import BoostedTrees, fit, predict, staged_predict
from tallyloom.operators.features import MODEL_INPUTS
from tallyloom.plans import datasets, datasets_sql, direction, price_study
from tallyloom.sources.reports import read_metrics
from tests import brute_force
from tests.building import (
    build_block,
    make_numbered_rows,
    encode_transaction,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)


def trending_closes(n_bars: int, seed: int) -> list[float]:
    """Generate close prices from a slow, noisy sine wave, so that momentum predicts a rise."""
    rng = Random(seed)
    return [100 + 2 * math.sin(i / 40) + rng.gauss(0, 0.1) for i in range(n_bars)]


@pytest.fixture(scope="module")
def waves(tmp_path_factory):
    bars = [
        (1_000 * seed + i, market, 60.0 * i, 1, 1, 1, None if i % 97 == 5 else close, 1)
        for seed, market in enumerate(["north", "south"])
        for i, close in enumerate(trending_closes(1_000, seed))
    ]
    return write_tables(
        tmp_path_factory.mktemp("waves"), price_bars=bars, chain_transactions=[]
    )


def model_rows(data_dir):
    return run_sql(datasets_sql.ROLLING_FEATURES_SQL, data_dir).to_pandas()


def compute_auc(predictions) -> float:
    return brute_force.roc_auc(predictions.probability, predictions.label)


def read_logged_metrics(spark, path) -> dict[tuple[str, str], float]:
    return {
        (m.run_id, m.metric): m.value for m in read_metrics(spark, str(path)).collect()
    }


def get_split_timestamp(features_pdf, quintile: int):
    return sorted(features_pdf.timestamp_utc)[
        math.ceil(len(features_pdf) * quintile / 5) - 1
    ]


def test_boosted_trees_match_or_beat_momentum_on_test_set(spark, medium, tmp_path):
    predictions_df = direction.direction_model(
        spark, medium, metrics_log=str(tmp_path), run_id="r"
    )
    result_pdf = predictions_df.toPandas()
    features_pdf = model_rows(medium)
    assert sorted(zip(result_pdf.bar_id, result_pdf.label)) == sorted(
        zip(features_pdf.bar_id, features_pdf.label)
    )
    assert (result_pdf.prediction == (result_pdf.probability > 0.5)).all()

    test_pdf = result_pdf[result_pdf.split == "test"].merge(
        features_pdf[["bar_id", "price_momentum"]]
    )
    momentum_auc = brute_force.roc_auc(test_pdf.price_momentum, test_pdf.label)
    assert compute_auc(test_pdf) >= max(momentum_auc, 1 - momentum_auc) - 0.03
    assert read_logged_metrics(spark, tmp_path) == pytest.approx(
        {
            ("r", "auc"): compute_auc(test_pdf),
            ("r", "training_set_size"): len(features_pdf) - len(test_pdf),
            ("r", "test_set_size"): len(test_pdf),
        }
    )


def test_logistic_baseline_minimizes_log_loss(spark, medium):
    features_pdf = model_rows(medium)
    result_pdf = (
        direction.direction_logistic_baseline(spark, medium)
        .toPandas()
        .merge(features_pdf)
    )
    assert len(result_pdf) == len(features_pdf)
    assert (
        (result_pdf.split == "train")
        == (result_pdf.timestamp_utc <= get_split_timestamp(features_pdf, 4))
    ).all()

    train_pdf = result_pdf[result_pdf.split == "train"]
    features = train_pdf[list(MODEL_INPUTS)].to_numpy(float)
    labels = train_pdf.label.to_numpy()
    design_matrix = np.column_stack(
        [(features - features.mean(0)) / features.std(0), np.ones(len(train_pdf))]
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        reference_probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * reference_probs * (1 - reference_probs) @ design_matrix
        )
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (labels - reference_probs)
        )

    def log_loss(probability):
        return -np.mean(np.log(np.where(labels == 1, probability, 1 - probability)))

    assert log_loss(train_pdf.probability) == pytest.approx(
        log_loss(reference_probs), abs=0.0005
    )


def test_walk_forward_avoids_label_leakage(spark, waves, tmp_path):
    result_pdf = direction.direction_walk_forward(
        spark, waves, metrics_log=str(tmp_path)
    ).toPandas()
    features_pdf = model_rows(waves)
    metrics = read_logged_metrics(spark, tmp_path)
    for fold in range(1, 5):
        start = get_split_timestamp(features_pdf, fold)
        end = get_split_timestamp(features_pdf, fold + 1)
        run_id = f"walk_forward_fold_{fold}"
        predictions_pdf = result_pdf[result_pdf.fold == fold]
        test_pdf = features_pdf[
            features_pdf.timestamp_utc.between(start, end, inclusive="right")
        ]
        is_label_known = features_pdf.timestamp_utc + np.timedelta64(10, "m") <= start
        assert sorted(predictions_pdf.bar_id) == sorted(test_pdf.bar_id)
        assert metrics[run_id, "training_set_size"] == is_label_known.sum()
        assert metrics[run_id, "auc"] == pytest.approx(compute_auc(predictions_pdf))
    assert metrics["walk_forward_fold_4", "auc"] > 0.9


def test_tuning_selects_one_best_trial_and_is_deterministic(spark, waves, tmp_path):
    def tune():
        options = {
            "depths": (1, 3),
            "tree_counts": (1, 4),
            "metrics_log": str(tmp_path),
        }
        return direction.direction_tuning(spark, waves, **options).collect()

    trials, features_pdf = tune(), model_rows(waves)
    n_train = (features_pdf.timestamp_utc <= get_split_timestamp(features_pdf, 4)).sum()
    assert {(t.n_train, t.n_valid) for t in trials} == {
        (n_train, len(features_pdf) - n_train)
    }
    assert [t.auc for t in trials if t.best] == [max(t.auc for t in trials)]
    assert len({run_id for run_id, _ in read_logged_metrics(spark, tmp_path)}) == 4
    assert tune() == trials


def test_staged_predictions_match_model_with_fewer_trees(spark, waves):
    features_df = datasets.rolling_features(spark, waves)
    small_model, large_model = (
        fit(features_df, MODEL_INPUTS, BoostedTrees(n, 2), "bar_id").model
        for n in (2, 4)
    )
    expected_df = predict(small_model, features_df).select("label", "probability")
    assert_same_rows(
        staged_predict(large_model, features_df, [2]).drop("n_trees"), expected_df
    )


def test_saved_model_scores_latest_unlabelled_bars(spark, waves, tmp_path):
    scores = direction.direction_batch_scoring(spark, waves, output=str(tmp_path))
    saved_model_scores = direction.direction_batch_scoring(
        spark, waves, model=str(tmp_path / "model")
    )
    assert to_sorted_rows(saved_model_scores) == to_sorted_rows(scores)
    scores = scores.toPandas()
    latest_pdf = scores[scores.bar_id % 1_000 >= 990]
    assert (
        len(latest_pdf) == 20
        and latest_pdf.label.isna().all()
        and latest_pdf.probability.notna().all()
    )
    assert compute_auc(scores.dropna()) > 0.95


def test_feature_importance_ranks_predictive_feature_first(spark, waves):
    ranked_pdf = (
        direction.direction_feature_importance(spark, waves).orderBy("rank").toPandas()
    )
    assert sorted(ranked_pdf.feature) == sorted(MODEL_INPUTS)
    assert ranked_pdf.feature[0] == "price_momentum" and ranked_pdf.auc_drop[0] > 0.1
    assert ranked_pdf.importance.sum() == pytest.approx(1)
    assert (
        not ranked_pdf[ranked_pdf.origin == "ledger"][["importance", "auc_drop"]]
        .to_numpy()
        .any()
    )


def test_empty_ledger_does_not_improve_auc(spark, waves):
    result_df = direction.direction_ledger_ablation(spark, waves)
    auc_by_feature_set = dict(result_df.select("inputs", "auc").collect())
    assert auc_by_feature_set["ledger"] == 0.5 and auc_by_feature_set["price"] > 0.9
    assert auc_by_feature_set["all"] == pytest.approx(auc_by_feature_set["price"])


def test_single_class_training_set_gives_null_probability(spark, tables):
    flat_bars = [(i, "flat", 60.0 * i, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(40)]
    data_dir = tables(price_bars=flat_bars, chain_transactions=[])
    result_df = direction.direction_logistic_baseline(spark, data_dir)
    assert (
        to_sorted_rows(result_df.select("probability", "prediction"))
        == [(None, 0)] * 30
    )


def test_constant_features_have_null_correlation(spark, waves):
    summary_df = datasets.feature_label_correlation(spark, waves)
    assert_matches_sql(summary_df, datasets_sql.INPUT_CORRELATIONS_SQL, waves)


@pytest.fixture
def study(tmp_path):
    paths = {
        name: str(tmp_path / name) for name in price_study.StudyPaths.__annotations__
    }
    config = {"paths": paths, "modeling": {"run_id": "r"}}
    (tmp_path / "study.yml").write_text(yaml.safe_dump(config))
    lines = [
        f"{60 * i},1,1,1,{close},1" for i, close in enumerate(trending_closes(800, 0))
    ]
    header = "Timestamp,Open,High,Low,Close,Volume"
    (tmp_path / "market_prices").write_text(
        "\n".join([header, *reversed(lines), "", lines[0]])
    )
    return tmp_path


def test_pipeline_runs_end_to_end_and_is_reproducible(spark, study):
    (study / "raw_blocks").mkdir()
    (study / "raw_blocks/blk0.dat").write_bytes(
        build_block(90, encode_transaction(1, [10**8]))
    )
    first_run = price_study.price_prediction_run(
        spark, str(study / "study.yml")
    ).collect()
    second_run = price_study.price_prediction_run(
        spark, str(study / "study.yml")
    ).collect()
    metrics = {row.metric: row.value for row in first_run}
    assert (
        first_run == second_run
        and read_metrics(spark, str(study / "metrics_log")).count() == 6
    )
    assert (
        metrics["training_set_size"] + metrics["test_set_size"] == 791
        and metrics["auc"] > 0.9
    )
    active_bars_df = spark.read.parquet(str(study / "features_parquet")).where(
        "tx_count > 0"
    )
    assert to_sorted_rows(active_bars_df.select("unix_timestamp", "tx_volume_btc")) == [
        (60.0, 1.0)
    ]


def test_pipeline_raises_on_missing_input_or_config(spark, study):
    with pytest.raises(FileNotFoundError, match="raw_blocks"):
        price_study.price_prediction_run(spark, str(study / "study.yml"))
    assert not (study / "metrics_log").exists()
    (study / "study.yml").write_text("paths: {}")
    with pytest.raises(ValueError, match="raw_blocks"):
        price_study.price_prediction_run(spark, str(study / "study.yml"))


def test_random_split_has_expected_ratio_and_ignores_row_order(spark, medium, tables):
    split_df = datasets.random_split(spark, medium)
    split_pdf = split_df.toPandas()
    for bars in [
        split_pdf,
        *(bars for _, bars in split_pdf.groupby("market") if len(bars) >= 100),
    ]:
        assert abs((bars.split == "test").sum() - 0.2 * len(bars)) <= 2 * math.sqrt(
            len(bars)
        )
    reversed_rows = [
        tuple(row.values()) for row in brute_force.read_table_rows(medium, "price_bars")
    ][::-1]
    assert_same_rows(
        datasets.random_split(spark, tables(price_bars=reversed_rows)), split_df
    )
    assert to_sorted_rows(
        datasets.random_split(spark, medium, seed=1)
    ) != to_sorted_rows(split_df)


def test_keyed_split_assigns_duplicate_docids_to_same_split(spark, tables):
    lines = [f"page{n % 500} spam {n}" for n in range(1_500)] + [
        None,
        "short",
        "page0 spam x",
    ]
    result_pdf = datasets.keyed_split(
        spark, tables(spam_instances=make_numbered_rows(lines, "set"))
    ).toPandas()
    pages_pdf = result_pdf[["docid", "split"]].drop_duplicates()
    assert (len(result_pdf), len(pages_pdf)) == (1_500, 500)
    assert abs((pages_pdf.split == "test").sum() - 100) <= 2 * math.sqrt(500)
