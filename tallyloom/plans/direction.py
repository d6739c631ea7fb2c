"""Train, evaluate and apply classifiers that predict a price rise.

A single model is trained across all markets. ``features`` is the output path of
``market_features`` or ``features_late_refresh``; if omitted, features are built from the source
tables. Metrics are appended to the CSV log at ``metrics_log``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain, product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyloom.concurrency import map_concurrently
from tallyloom.operators import classifiers, splits
from tallyloom.operators.classifiers import (
    BoostedTrees,
    Logistic,
    fit,
    predict,
    prediction_auc,
)
from tallyloom.operators.features import (
    LEDGER_INPUTS,
    MODEL_INPUTS,
    PRICE_INPUTS,
    ForecastConfig,
    build_training_rows,
    with_rolling_inputs,
)
from tallyloom.operators.splits import SEED, TEST_SIZE
from tallyloom.plans.datasets import BAR_KEY_COLUMNS, load_labelled_bars
from tallyloom.plans.market import market_features
from tallyloom.sources.inputs import Source
from tallyloom.sources.reports import Metric, RunReport, append_metrics
from tallyloom.sources.tables import from_rows, write_table
from tallyloom.workspace import new_staging_path, scratch, stage

__all__ = [
    "direction_model",
    "direction_logistic_baseline",
    "direction_walk_forward",
    "direction_tuning",
    "direction_batch_scoring",
    "direction_feature_importance",
    "direction_ledger_ablation",
]

# Number of backtest periods, each with the same row count; the last is used for validation.
PERIODS = 5


class EvaluationResult(NamedTuple):
    """Train and test row counts and the test ROC-AUC of a fitted model."""

    n_train: int
    n_test: int
    auc: float | None

    def metrics(self, run_id: str) -> list[Metric]:
        """Convert the result to metrics log records."""
        return [
            Metric(run_id, "evaluation", "auc", self.auc),
            Metric(run_id, "data_split", "training_set_size", float(self.n_train)),
            Metric(run_id, "data_split", "test_set_size", float(self.n_test)),
        ]


def _log(
    spark: SparkSession, runs: Mapping[str, EvaluationResult], metrics_log: str | None
) -> None:
    metrics = [
        metric for run_id, result in runs.items() for metric in result.metrics(run_id)
    ]
    append_metrics(spark, metrics, metrics_log or new_staging_path(spark, "metrics"))


def _load_model_rows(
    spark: SparkSession, source: Source, features: str | None
) -> DataFrame:
    config = ForecastConfig()
    return stage(
        build_training_rows(load_labelled_bars(spark, source, config, features), config)
    )


def _split_by_time(rows: DataFrame) -> DataFrame:
    is_train = col("timestamp_utc") <= splits.compute_time_cutoffs(rows, PERIODS)[-2]
    return rows.withColumn("split", when(is_train, "train").otherwise("test"))


def _fit_and_evaluate(
    rows: DataFrame,
    method: BoostedTrees | Logistic,
    feature_cols: Sequence[str] = MODEL_INPUTS,
) -> tuple[DataFrame, EvaluationResult]:
    """Fit on the training split and return predictions for all rows and the test result.

    ``rows`` must have a ``split`` column.
    """
    fitted = fit(rows.filter("split = 'train'"), feature_cols, method, key="position")
    predictions = predict(fitted.model, rows)
    test_metrics = prediction_auc(predictions.filter("split = 'test'")).first()
    return predictions, EvaluationResult(
        fitted.n_rows, test_metrics.n_rows, test_metrics.auc
    )


def evaluate_random_split(
    labelled: DataFrame,
    config: ForecastConfig,
    key: str,
    test_size: float,
    seed: int,
    report: RunReport,
) -> tuple[DataFrame, EvaluationResult]:
    """Fit boosted trees on a random split by ``key`` and return predictions and the test result."""
    split = splits.random_split_by_key(key, test_size, seed)
    rows = stage(build_training_rows(labelled, config).withColumn("split", split))
    report.facts(rows_per_label=dict(sorted(rows.groupBy("label").count().collect())))
    return _fit_and_evaluate(rows, BoostedTrees(seed=seed, one_class=True))


def direction_model(
    spark: SparkSession,
    source: Source,
    *,
    features: str | None = None,
    metrics_log: str | None = None,
    run_id: str = "boosted_trees",
    horizon: int = ForecastConfig.horizon,
    threshold: float = ForecastConfig.threshold,
    preceding: int = ForecastConfig.preceding,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Fit boosted trees on a random split of the stored features and log the test ROC-AUC.

    The rolling windows of adjacent bars mostly overlap, so a random split leaks data and
    inflates the score. Use ``direction_walk_forward`` for a reliable estimate.
    """
    if features is None:
        features = new_staging_path(spark, "features")
        market_features(spark, source, output=features)
    config = ForecastConfig(horizon, threshold, preceding)
    labelled = load_labelled_bars(spark, source, config, features)
    metrics_log = metrics_log or new_staging_path(spark, "metrics")
    report = RunReport(spark, metrics_log)
    predictions, result = evaluate_random_split(
        labelled, config, "bar_id", test_size, seed, report
    )
    _log(spark, {run_id: result}, metrics_log)
    return predictions.select(
        "bar_id", "market", "label", "split", "probability", "prediction"
    )


def direction_logistic_baseline(
    spark: SparkSession,
    source: Source,
    *,
    features: str | None = None,
    metrics_log: str | None = None,
    run_id: str = "logistic_baseline",
) -> DataFrame:
    """Fit a logistic regression on all but the last period as a baseline for the tree models."""
    rows = _split_by_time(_load_model_rows(spark, source, features))
    predictions, result = _fit_and_evaluate(rows, Logistic())
    _log(spark, {run_id: result}, metrics_log)
    return predictions.select(
        "bar_id", "market", "split", "label", "probability", "prediction"
    )


def direction_walk_forward(
    spark: SparkSession,
    source: Source,
    *,
    features: str | None = None,
    metrics_log: str | None = None,
    run_id: str = "walk_forward",
    periods: int = PERIODS,
) -> DataFrame:
    """Backtest boosted trees, training each fold only on labels known before its test period."""
    rows = _load_model_rows(spark, source, features)
    cutoffs = splits.compute_time_cutoffs(rows, periods)
    folds = range(1, periods)
    timestamp = col("timestamp_utc")

    def run_fold(fold: int) -> tuple[int, DataFrame]:
        train_df = rows.filter(col("future_time") <= cutoffs[fold - 1])
        fitted = fit(train_df, MODEL_INPUTS, BoostedTrees(), key="position")
        test_df = rows.filter(
            (timestamp > cutoffs[fold - 1]) & (timestamp <= cutoffs[fold])
        )
        return fitted.n_rows, predict(fitted.model, test_df).withColumn(
            "fold", lit(fold)
        )

    training_sizes, fold_predictions = zip(
        *map_concurrently(spark, run_fold, folds), strict=True
    )
    columns = [*BAR_KEY_COLUMNS, "fold", "label", "probability"]
    predictions = stage(
        reduce(DataFrame.unionByName, fold_predictions).select(*columns)
    )
    test_metrics = {
        row.fold: (row.n_rows, row.auc)
        for row in prediction_auc(predictions, ["fold"]).collect()
    }
    runs = {
        f"{run_id}_fold_{fold}": EvaluationResult(
            n_train, *test_metrics.get(fold, (0, None))
        )
        for fold, n_train in zip(folds, training_sizes, strict=True)
    }
    _log(spark, runs, metrics_log)
    return predictions


@scratch()
def direction_tuning(
    spark: SparkSession,
    source: Source,
    *,
    features: str | None = None,
    metrics_log: str | None = None,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (10, 20),
) -> DataFrame:
    """Grid search tree depth and tree count, validating on the last period.

    Ties are broken in favour of the smaller model.
    """
    rows = _split_by_time(_load_model_rows(spark, source, features))
    train_df = rows.filter("split = 'train'")
    validation_df = rows.filter("split = 'test'")
    depths, tree_counts, n_valid = (
        sorted(set(depths)),
        sorted(set(tree_counts)),
        validation_df.count(),
    )

    def evaluate_depth(depth: int) -> list[EvaluationResult]:
        fitted = fit(
            train_df,
            MODEL_INPUTS,
            BoostedTrees(max(tree_counts), depth),
            key="position",
        )
        aucs = {}
        if fitted.model:
            predictions = classifiers.staged_predict(
                fitted.model, validation_df, tree_counts
            )
            aucs = dict(
                prediction_auc(predictions, ["n_trees"]).drop("n_rows").collect()
            )
        return [
            EvaluationResult(fitted.n_rows, n_valid, aucs.get(n)) for n in tree_counts
        ]

    param_grid = list(product(depths, tree_counts))
    results = dict(
        zip(
            param_grid,
            chain(*map_concurrently(spark, evaluate_depth, depths)),
            strict=True,
        )
    )
    runs = {
        f"tuning_depth_{depth}_trees_{n}": results[depth, n] for depth, n in param_grid
    }
    _log(spark, runs, metrics_log)
    best_params = max(
        param_grid, key=lambda p: -1 if results[p].auc is None else results[p].auc
    )
    records = [
        (*params, *result, params == best_params) for params, result in results.items()
    ]
    schema = "max_depth int, n_trees int, n_train bigint, n_valid bigint, auc double, best boolean"
    return from_rows(spark, records, schema)


@scratch()
def direction_batch_scoring(
    spark: SparkSession,
    source: Source,
    *,
    features: str | None = None,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score every bar with a saved model, including the latest bars that have no label yet.

    If no ``model`` path is given, a model is fitted on all labelled bars and saved to ``model/``.
    Scores are written to ``predictions/``.
    """
    output = output or new_staging_path(spark, "direction")
    config = ForecastConfig()
    labelled = stage(load_labelled_bars(spark, source, config, features))
    if model is None:
        rows = stage(build_training_rows(labelled, config))
        fitted = fit(rows, MODEL_INPUTS, BoostedTrees(one_class=True), key="position")
        if fitted.model:
            model = f"{output}/model"
            fitted.model.write().overwrite().save(model)
    pipeline_model = PipelineModel.load(model) if model else None
    predictions = predict(pipeline_model, with_rolling_inputs(labelled, config))
    scores = predictions.select(*BAR_KEY_COLUMNS, "label", "probability", "prediction")
    return write_table(scores, f"{output}/predictions")


@scratch()
def direction_feature_importance(
    spark: SparkSession, source: Source, *, features: str | None = None
) -> DataFrame:
    """Compute boosted tree feature importances and each feature's effect on holdout ROC-AUC.

    ``importance`` is the feature's share of the total split gain. ``auc_drop`` is the decrease in
    the last period's ROC-AUC when the feature is replaced with its training median. High
    importance with no AUC drop indicates overfitting.
    """
    rows = _split_by_time(_load_model_rows(spark, source, features))
    train_df = rows.filter("split = 'train'")
    test_df = rows.filter("split = 'test'")
    model = fit(train_df, MODEL_INPUTS, BoostedTrees(), key="position").model
    gains = (
        classifiers.split_gains(model) if model else dict.fromkeys(MODEL_INPUTS, 0.0)
    )
    auc_drops = (
        classifiers.ablation_auc_drops(model, train_df, test_df) if model else {}
    )
    records = [
        (
            name,
            "price" if name in PRICE_INPUTS else "ledger",
            rank,
            gains[name],
            auc_drops.get(name),
        )
        for rank, name in enumerate(sorted(gains, key=gains.get, reverse=True), 1)
    ]
    schema = (
        "feature string, origin string, rank int, importance double, auc_drop double"
    )
    return from_rows(spark, records, schema)


@scratch()
def direction_ledger_ablation(
    spark: SparkSession,
    source: Source,
    *,
    features: str | None = None,
    metrics_log: str | None = None,
) -> DataFrame:
    """Measure the value of ledger features by comparing price-only, ledger-only and full models."""
    rows = _split_by_time(_load_model_rows(spark, source, features))
    feature_sets = {"price": PRICE_INPUTS, "ledger": LEDGER_INPUTS, "all": MODEL_INPUTS}

    def evaluate_feature_set(name: str) -> EvaluationResult:
        return _fit_and_evaluate(rows, BoostedTrees(), feature_sets[name])[1]

    results = dict(
        zip(
            feature_sets,
            map_concurrently(spark, evaluate_feature_set, list(feature_sets)),
            strict=True,
        )
    )
    _log(
        spark,
        {f"ablation_{name}": result for name, result in results.items()},
        metrics_log,
    )
    records = [(name, *result) for name, result in results.items()]
    return from_rows(
        spark, records, "inputs string, n_train bigint, n_valid bigint, auc double"
    )
