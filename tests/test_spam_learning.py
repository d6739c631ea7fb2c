"""Test training against sequential SGD, and evaluation against brute-force pairwise AUC."""

import statistics
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyloom import Inputs
from tallyloom.operators import evaluation, scoring, sgd
from tallyloom.plans import spam, spam_quality, spam_studies
from tallyloom.sources.tables import from_rows
from tallyloom.streaming import backfill
from tests import brute_force
from tests.building import read_part_lines, make_numbered_rows
from tests.comparing import assert_same_rows, to_sorted_rows


def group_weights_by_dataset(weights_df) -> dict[str, dict[int, float]]:
    models = defaultdict(dict)
    for dataset, feature, weight in weights_df.collect():
        models[dataset][feature] = weight
    return models


def train_sequential(instances, passes=10):
    return brute_force.train_averaged_sgd(instances, len(instances), passes)


def expected_weights(input_dir, shard_size, passes):
    return [
        (name, feature, weight)
        for name, instances in brute_force.instances_by_dataset(input_dir).items()
        if name != "test"
        for feature, weight in brute_force.train_averaged_sgd(
            instances, shard_size, passes
        ).items()
    ]


def test_training_from_text_file_matches_hand_computed_weights(spark, tmp_path):
    (tmp_path / "pages.txt").write_text("d1 spam 1 2\nd2 ham 2 3\n")
    source = Inputs(instances={"pages": str(tmp_path / "pages.txt")})
    spam.spam_train(spark, source, output=str(tmp_path / "out"), passes=1)
    stored_weights = [
        line.split("\t") for line in read_part_lines(tmp_path / "out/model_name=pages")
    ]
    assert [feature for feature, _ in stored_weights] == ["1", "2", "3"]
    assert [float(weight) for _, weight in stored_weights] == pytest.approx(
        [0.001, -5e-7, -0.0010005]
    )


def test_dataset_without_features_produces_no_weights(spark, tables):
    input_dir = tables(spam_instances=[(1, "bare", "a spam"), (2, "other", "b spam 7")])
    assert_same_rows(spam.spam_train(spark, input_dir, passes=1), [("other", 7, 0.001)])


def test_single_shard_matches_sequential_sgd(spark, odd):
    assert_same_rows(
        spam.spam_train(spark, odd, passes=3), expected_weights(odd, 1_000, 3)
    )


def test_sharded_sgd_matches_reference_on_sample_data(spark, medium):
    assert_same_rows(
        spam.spam_sgd_sharded(spark, medium), expected_weights(medium, 256, 10)
    )


def test_sharded_sgd_matches_reference_with_skewed_features(spark, odd, as_if_large):
    weights_df = spam.spam_sgd_sharded(spark, odd, shard_size=1, passes=2)
    assert_same_rows(weights_df, expected_weights(odd, 1, 2))


def test_weights_depend_on_seed_but_not_partitioning(
    spark, small, request, monkeypatch
):
    def train(seed):
        weights_df = spam.spam_train(
            spark, small, passes=3, shuffle=True, seed=seed, shard_size=8
        )
        return to_sorted_rows(weights_df)

    baseline_weights = train(1)
    assert train(2) != baseline_weights
    monkeypatch.setattr(sgd, "MAX_INSTANCES_PER_TASK", 5)
    request.getfixturevalue("as_if_large")
    assert train(1) == baseline_weights


def test_retraining_removes_stale_models(spark, tables, tmp_path):
    for dataset in ("gone", "kept"):
        input_dir = tables(spam_instances=[(1, dataset, "page spam 7")])
        spam.spam_train(spark, input_dir, output=str(tmp_path), passes=1)
    assert [path.name for path in tmp_path.glob("model*")] == ["model_name=kept"]


def test_scoring_supports_many_models(spark, tables):
    weights = [(f"m{n:04}", n % 3, float(n)) for n in range(1_001)]
    input_dir = tables(
        spam_instances=[(1, "set", "page spam 1 1 2")], spam_weights=weights
    )
    expected = [
        (name, weight * [0, 2, 1][feature]) for name, feature, weight in weights
    ]
    assert_same_rows(
        spam.spam_score(spark, input_dir).select("model_name", "score"), expected
    )
    average = spam.spam_ensemble_average(spark, input_dir).first().score
    assert average == pytest.approx(statistics.mean(score for _, score in expected))


def test_roc_curve_and_auc_round_scores_consistently(spark, tables):
    input_dir = tables(
        spam_instances=make_numbered_rows(["junk unknown 1", "fine unknown 2"], "test"),
        spam_weights=[("vote", 1, 0.000025), ("vote", 2, 0.00002)],
        spam_judgments=[("f", "junk spam"), ("f", "fine ham")],
    )
    assert spam_quality.spam_roc_auc(spark, input_dir).first().auc == 1
    roc_df = spam_quality.spam_roc_curve(spark, input_dir).select(
        "threshold", "tpr", "fpr"
    )
    assert_same_rows(roc_df, [(0.00003, 1.0, 0.0), (0.00002, 1.0, 1.0)])
    with pytest.raises(ValueError, match="Rename the models"):
        spam_quality.spam_cross_auc(spark, input_dir)


def test_sharded_holdout_auc_is_comparable_to_sequential_sgd(spark, medium):
    datasets = brute_force.instances_by_dataset(medium)
    models = group_weights_by_dataset(spam.spam_train(spark, medium, shard_size=8))
    assert sorted(models) == ["group_x", "group_y", "group_z"]
    for name, weights in models.items():
        holdout = [
            instance
            for other_name in models
            if other_name != name
            for instance in datasets[other_name]
        ]
        baseline_auc = brute_force.model_auc(train_sequential(datasets[name]), holdout)
        assert brute_force.model_auc(weights, holdout) >= baseline_auc - 0.02


def test_experiment_metrics_match_stored_models(spark, medium, tmp_path):
    result_df = spam_studies.spam_experiment_run(spark, medium, output=str(tmp_path))
    instances = brute_force.instances_by_dataset(medium)["group_x"]
    labels = [label for label, _ in instances]

    def score_with_stored_model(dataset):
        stored_weights = (
            line.split("\t")
            for line in read_part_lines(tmp_path / f"models/model_name={dataset}")
        )
        return brute_force.margins(
            {int(f): float(w) for f, w in stored_weights}, instances
        )

    x, y, z = map(score_with_stored_model, ["group_x", "group_y", "group_z"])
    experiments = {
        "x_on_x": x,
        "z_on_x": z,
        "vote_xy_on_x": np.sum([x > 0, y > 0], axis=0),
    }
    expected = [
        (name, len(instances), sum(labels), brute_force.roc_auc(scores, labels))
        for name, scores in experiments.items()
    ]
    assert_same_rows(result_df, expected)
    assert min(auc for *_, auc in expected) > 0.7
    for name in experiments:
        assert len(read_part_lines(tmp_path / f"predictions/experiment={name}")) == len(
            instances
        )


def test_newly_trained_models_are_evaluated_on_judged_holdout_instances(spark, tables):
    lines_by_dataset = {
        "right": ["a spam 1", "b ham 2"],
        "wrong": ["a ham 1", "b spam 2"],
        "test": [
            "junk unknown 1",
            "fine unknown 2",
            "blank unknown",
            "unjudged unknown 1",
        ],
    }
    lines = [
        (name, line)
        for name, dataset_lines in lines_by_dataset.items()
        for line in dataset_lines
    ]
    input_dir = tables(
        spam_instances=[(line_id, *line) for line_id, line in enumerate(lines)],
        spam_judgments=[
            ("f", line) for line in ("junk spam", "fine ham", "blank 0", "a 0", None)
        ],
    )
    auc_by_model = {"right": 1.0, "wrong": 0.0, "average": 0.5, "vote": 0.75}
    expected = [(name, 1, 2, auc) for name, auc in auc_by_model.items()]
    assert_same_rows(
        spam_quality.spam_holdout_auc(spark, input_dir, passes=1), expected
    )


def test_shuffle_study_writes_report_and_leaves_no_checkpoints(spark, medium, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    trials = spam_studies.spam_shuffle_study(
        spark, medium, output=str(tmp_path)
    ).collect()
    assert (
        set(checkpoint_dir.iterdir()) == checkpoints_before
        and len(read_part_lines(tmp_path)) == 11
    )

    instances = brute_force.instances_by_dataset(medium)["group_y"]
    aucs = [trial.auc for trial in trials]
    baseline_auc = brute_force.model_auc(
        train_sequential(instances, passes=5), instances
    )
    assert [(t.trial, t.n_instances) for t in trials] == [
        (n, len(instances)) for n in range(1, 11)
    ]
    assert aucs == pytest.approx([baseline_auc] * 10, abs=0.05) and len(set(aucs)) > 1
    assert trials[0][-2:] == pytest.approx(
        (statistics.mean(aucs), statistics.stdev(aucs))
    )


def test_stream_scores_each_batch_before_training_on_it(spark, medium):
    scores = backfill.stream_spam_learning(spark, medium).toPandas()
    assert len(scores) == sum(
        map(len, brute_force.instances_by_dataset(medium).values())
    )
    assert (scores[scores.batch == 0].score == 0).all()
    assert (scores.truth.isna() == (scores.dataset == "test")).all()
    later_batch_scores = scores[scores.batch > 0].dropna()
    assert brute_force.roc_auc(later_batch_scores.score, later_batch_scores.truth) > 0.7


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.1, 0), ("b", 0.3, 1)]
    labelled_df = from_rows(spark, rows, "model string, score double, label int")
    expected = [("a", 2, 2, 0.875), ("b", 1, 0, None)]
    assert_same_rows(
        evaluation.roc_auc(evaluation.with_class_counts(labelled_df), ["model"]),
        expected,
    )
    assert_same_rows(
        evaluation.approximate_roc_auc(labelled_df, ["model"], 0.002), expected
    )


def test_approx_auc_handles_outliers_ties_and_class_imbalance(spark):
    labelled_df = spark.range(200_000).selectExpr(
        "int(id % 500 = 0) as label",
        "case when id % 997 = 0 then 1e300 when id % 3 = 0 then 0"
        " else (randn(1) + label) / 1e6 end as score",
    )
    exact = evaluation.roc_auc(evaluation.with_class_counts(labelled_df)).first()
    estimate = evaluation.approximate_roc_auc(labelled_df, [], 0.002).first()
    assert tuple(estimate) == pytest.approx(tuple(exact), abs=0.002)


def test_approx_auc_of_stored_models_matches_reference(spark, odd):
    labels_df = spam_quality.spam_judgments_resolve(spark, odd).select("docid", "label")
    predictions = (
        spam.spam_score(spark, odd).drop("label").join(labels_df, "docid").toPandas()
    )
    estimates = spam_quality.approx_roc_auc(spark, odd).collect()
    assert len(estimates) == 3
    for name, n_positive, n_negative, auc in estimates:
        model_predictions = predictions[predictions.model_name == name]
        assert (n_positive, n_positive + n_negative) == (
            model_predictions.label.sum(),
            len(model_predictions),
        )
        assert auc == pytest.approx(
            brute_force.roc_auc(model_predictions.score, model_predictions.label),
            abs=0.002,
        )


def test_ensemble_member_without_weights_votes_ham_and_is_logged(spark, tables, caplog):
    input_dir = tables(
        spam_instances=[(1, "set", "page spam 7")], spam_weights=[("model_x", 7, 1.0)]
    )
    assert to_sorted_rows(spam.spam_ensemble_vote(spark, input_dir)) == [
        (1, "page", 0.0, "ham")
    ]
    assert "have no weights: ['model_y']" in caplog.text


def test_rejects_invalid_options(spark):
    with pytest.raises(ValueError, match="method"):
        scoring.combine_scores([lit(1)], "median")
    with pytest.raises(ValueError, match="positive"):
        sgd.Training(passes=0)
