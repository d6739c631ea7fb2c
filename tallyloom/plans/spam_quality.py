"""Evaluate spam models against assessor judgments.

An evaluation case is an instance whose docid has a judgment; the instance's own label is ignored.
Unless a job specifies otherwise, a page is labeled spam if any judgment marks it as spam.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit

from tallyloom.functions.numeric import round_score
from tallyloom.operators import evaluation, scoring
from tallyloom.operators.sgd import Training
from tallyloom.operators.skew import skew_join
from tallyloom.plans.spam import (
    HOLDOUT_DATASET,
    load_instances,
    spam_score,
    train_per_dataset,
)
from tallyloom.sources import spam_files
from tallyloom.sources.filesystem import require_paths
from tallyloom.sources.inputs import Source, load
from tallyloom.sources.reports import RunReport, write_report
from tallyloom.sources.text_files import read_lines
from tallyloom.workspace import new_staging_path, scratch, stage

__all__ = [
    "spam_judgments_resolve",
    "spam_roc_auc",
    "evaluate_prediction_folders",
    "approx_roc_auc",
    "spam_cross_auc",
    "spam_holdout_auc",
    "spam_roc_curve",
    "spam_confusion",
    "spam_calibration",
]

NamedPaths = Mapping[str, str] | Sequence[tuple[str, str]]


def spam_judgments_resolve(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve raw judgments to one label per page, and flag pages with conflicting judgments."""
    judgments = spam_files.parse_judgments(load(spark, source, "spam_judgments"))
    return evaluation.resolve_judgments(judgments)


def _score_judged_instances(
    spark: SparkSession,
    source: Source,
    dataset: str | None = None,
    weights: DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return judged instances with ``dataset``, ``label`` and ``scores``, plus the model names."""
    if weights is None:
        weights = load(spark, source, "spam_weights")
    instances = load_instances(spark, source).drop("label")
    if dataset is not None:
        instances = instances.filter(col("dataset") == dataset)
    labels = spam_judgments_resolve(spark, source).select("docid", "label")
    # Score first to avoid shuffling feature arrays when the join is too large to broadcast.
    model_names = scoring.get_model_names(weights)
    scored = stage(scoring.score(instances, weights, model_names))
    return skew_join(scored, labels, ["docid"], "inner"), model_names


def _build_cases(
    scored: DataFrame, model_names: Sequence[str], key: str = "model_name"
) -> DataFrame:
    exploded = scored.select(
        "dataset", "label", scoring.explode_scores(model_names, key=key)
    )
    return evaluation.with_class_counts(exploded)


def _fill_missing_models(auc_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    return evaluation.fill_missing_keys(
        auc_df, "model_name", model_names, ["n_positive", "n_negative"]
    )


def _validate_paths(
    spark: SparkSession, what: str, named: NamedPaths
) -> dict[str, str]:
    paths = dict(named)
    if not paths or len(paths) < len(named):
        raise ValueError(f"Give at least one set of {what}, and no name twice: {named}")
    require_paths(spark, what, *paths.values())
    return paths


def _read_named_predictions(
    spark: SparkSession, folders: Mapping[str, str]
) -> DataFrame:
    prediction_dfs = (
        spam_files.read_predictions(spark, path).withColumn("model_name", lit(name))
        for name, path in folders.items()
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def _join_judgments(prediction_counts: DataFrame, judgments: DataFrame) -> DataFrame:
    """Return prediction counts with ``positives`` and ``negatives`` (null for unjudged docids)."""
    return skew_join(prediction_counts, judgments.drop("label"), ["docid"]).selectExpr(
        "model_name",
        "score",
        "count",
        "count * n_positive as positives",
        "count * (n_judgments - n_positive) as negatives",
    )


def _compute_auc_per_model(cases: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute class counts and ROC-AUC per model. Models with no cases get an AUC of 0."""
    auc_df = evaluation.roc_auc(
        cases.filter("positives is not null").drop("count"), ["model_name"]
    )
    auc_or_zero = expr("if(n_positive + n_negative = 0, 0D, auc)")
    return _fill_missing_models(auc_df, model_names).withColumn("auc", auc_or_zero)


def spam_roc_auc(
    spark: SparkSession,
    source: Source,
    *,
    predictions: str | None = None,
    named: NamedPaths | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute ROC-AUC for prediction files, treating each judgment of a page as a separate case.

    ``predictions`` is the output path of ``spam_score``. ``named`` maps names to other prediction
    folders, such as ensemble outputs. If neither is given, ``spam_score`` runs first. A model with
    no judged docids gets an AUC of 0 and a warning in the run report in ``output``.
    """
    if named:
        folders = _validate_paths(spark, "predictions", named)
        predictions_df, model_names = _read_named_predictions(spark, folders), list(
            folders
        )
    elif predictions:
        predictions_df = spam_files.read_predictions(
            spark, predictions, by="model_name"
        )
        model_names = [
            row.model_name
            for row in predictions_df.select("model_name").distinct().collect()
        ]
        if None in model_names:
            raise ValueError(
                f"{predictions} has files outside model_name=<name>/; use named"
            )
    else:
        staging_path = new_staging_path(spark, "predictions")
        spam_score(spark, source, output=staging_path)
        predictions_df = spam_files.read_predictions(
            spark, staging_path, by="model_name"
        )
        model_names = scoring.get_model_names(load(spark, source, "spam_weights"))
    prediction_counts = predictions_df.groupBy("model_name", "docid", "score").count()
    auc_df = stage(
        _compute_auc_per_model(
            _join_judgments(prediction_counts, spam_judgments_resolve(spark, source)),
            model_names,
        )
    )
    unmatched = auc_df.filter("n_positive + n_negative = 0").select("model_name")
    report = RunReport(spark, output or new_staging_path(spark, "roc_auc"))
    report.problems("unmatched", unmatched, "models have no judged docid")
    return auc_df


@scratch()
def evaluate_prediction_folders(
    spark: SparkSession,
    predictions: NamedPaths,
    *,
    labels: NamedPaths,
    output: str | None = None,
) -> DataFrame:
    """Compute ROC-AUC for each named prediction folder against each named label file.

    Each prediction-label pair with the same docid counts as one case. The report has one row per
    prediction set and label set, including the count of predictions with no matching label.
    """
    output = output or new_staging_path(spark, "evaluation")
    folders = _validate_paths(spark, "predictions", predictions)
    label_files = _validate_paths(spark, "labels", labels)
    predictions_df = _read_named_predictions(spark, folders)
    prediction_counts = stage(
        predictions_df.groupBy("model_name", "docid", "score").count()
    )

    def evaluate(label_set: str) -> DataFrame:
        judgments = spam_files.parse_judgments(
            read_lines(spark, label_files[label_set])
        )
        cases = stage(
            _join_judgments(prediction_counts, evaluation.resolve_judgments(judgments))
        )
        counts = cases.groupBy("model_name").agg(
            expr("sum(count) as n_predictions"),
            expr("sum(if(positives is null, count, 0)) as n_unmatched"),
        )
        return (
            _compute_auc_per_model(cases, list(folders))
            .join(counts, "model_name", "left")
            .fillna(0, ["n_predictions", "n_unmatched"])
            .withColumns(
                {"prediction_set": col("model_name"), "label_set": lit(label_set)}
            )
        )

    key_columns = ["prediction_set", "label_set"]
    metrics = reduce(DataFrame.unionByName, map(evaluate, label_files)).select(
        *key_columns, "n_predictions", "n_unmatched", "n_positive", "n_negative", "auc"
    )
    stored = write_report(
        metrics.repartition(1).sortWithinPartitions(*key_columns), output
    )
    unmatched = stored.filter("n_positive + n_negative = 0").select(*key_columns)
    RunReport(spark, output).problems(
        "unmatched", unmatched, "pairs of sets share no docid"
    )
    return stored


def approx_roc_auc(
    spark: SparkSession, source: Source, *, error: float = 0.002
) -> DataFrame:
    """Estimate each model's ROC-AUC within ``error``, without sorting the predictions."""
    scored, model_names = _score_judged_instances(spark, source)
    auc_df = evaluation.approximate_roc_auc(
        _build_cases(scored, model_names), ["model_name"], error
    )
    return _fill_missing_models(auc_df, model_names)


def _build_cases_with_ensembles(
    scored: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    methods = scoring.ENSEMBLE_METHODS
    if conflicting_names := sorted(set(model_names) & set(methods)):
        raise ValueError(
            f"Rename the models {conflicting_names}: the ensembles go by these names"
        )
    ensemble_scores = array(
        *(scoring.combine_scores("scores", method) for method in methods)
    )
    with_ensembles = scored.withColumn("scores", concat("scores", ensemble_scores))
    return _build_cases(with_ensembles, [*model_names, *methods], "scorer")


def spam_cross_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ROC-AUC per dataset for each model and for the averaging and voting ensembles."""
    cases = _build_cases_with_ensembles(*_score_judged_instances(spark, source))
    return evaluation.roc_auc(cases, ["scorer", "dataset"])


def spam_holdout_auc(
    spark: SparkSession,
    source: Source,
    *,
    rate: float = Training.rate,
    passes: int = Training.passes,
) -> DataFrame:
    """Train new models and compute ROC-AUC for them and their ensembles on judged holdout pages."""
    weights = train_per_dataset(load_instances(spark, source), Training(rate, passes))
    cases = _build_cases_with_ensembles(
        *_score_judged_instances(spark, source, HOLDOUT_DATASET, weights)
    )
    return evaluation.roc_auc(cases, ["scorer"])


def spam_roc_curve(
    spark: SparkSession, source: Source, *, dataset: str = HOLDOUT_DATASET
) -> DataFrame:
    """Compute each model's full ROC curve for threshold tuning, on the holdout set by default."""
    cases = _build_cases(*_score_judged_instances(spark, source, dataset))
    return evaluation.roc_curve(
        cases.withColumn("score", round_score("score")), ["model_name"]
    )


def spam_confusion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each model and dataset."""
    metrics = evaluation.confusion_metrics(
        _build_cases(*_score_judged_instances(spark, source)), ["model_name", "dataset"]
    )
    return metrics.withColumnsRenamed(
        {"precision": "spam_precision", "recall": "spam_recall"}
    )


def spam_calibration(
    spark: SparkSession, source: Source, *, bands: int = 10
) -> DataFrame:
    """Compare each model's predicted probabilities with the observed spam rate in each bin."""
    rates = evaluation.calibration(
        _build_cases(*_score_judged_instances(spark, source)), ["model_name"], bands
    )
    return rates.withColumnRenamed("positive_rate", "spam_rate")
