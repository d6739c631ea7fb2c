"""Spam experiments that train, apply and evaluate models in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from tallyloom.operators import evaluation, scoring, sgd
from tallyloom.operators.sgd import Training
from tallyloom.plans.spam import load_instances, report_bad_features, train_per_dataset
from tallyloom.sources import spam_files
from tallyloom.sources.inputs import Source
from tallyloom.sources.reports import write_report
from tallyloom.workspace import new_staging_path, scratch, stage

__all__ = ["spam_experiment_run", "spam_shuffle_study"]


def _compute_auc_from_labels(
    labelled: DataFrame, key: str, key_values: list[str]
) -> DataFrame:
    """Compute ``n_instances, n_positive, auc`` by ``key``, for each of ``key_values``."""
    auc_df = evaluation.roc_auc(evaluation.with_class_counts(labelled), [key])
    metrics = auc_df.selectExpr(
        key, "n_positive + n_negative as n_instances", "n_positive", "auc"
    )
    return evaluation.fill_missing_keys(
        metrics, key, key_values, ["n_instances", "n_positive"]
    )


@scratch()
def spam_experiment_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    x: str = "group_x",
    y: str = "group_y",
    z: str = "group_z",
    rate: float = Training.rate,
    passes: int = Training.passes,
) -> DataFrame:
    """Train one model on each of three datasets and evaluate on dataset ``x``.

    The ``x`` model measures training fit, the ``z`` model cross-dataset generalization, and the
    vote of ``x`` and ``y`` the effect of ensembling. Writes ``models/``, ``predictions/`` and
    ``metrics/``, overwriting existing output.
    """
    output = output or new_staging_path(spark, "spam_experiment")
    instances = load_instances(spark, source).filter(col("dataset").isin(x, y, z))
    report_bad_features(spark, source, output)
    trained = train_per_dataset(instances, Training(rate, passes))
    spam_files.write_model_set(trained, f"{output}/models")
    weights = spam_files.read_model_set(spark, f"{output}/models")

    eval_df = instances.filter(col("dataset") == x).drop("dataset")
    scored = scoring.score(eval_df, weights, scoring.select_models(weights, [x, y, z]))
    experiments = {
        "x_on_x": get("scores", 0),
        "z_on_x": get("scores", 2),
        "vote_xy_on_x": scoring.combine_scores(F.slice("scores", 1, 2), "vote"),
    }
    scores = array(*experiments.values())
    per_experiment = scoring.explode_scores(list(experiments), scores, "experiment")
    results = stage(scored).select("docid", "label", per_experiment)
    predictions = results.withColumn("label", scoring.predict_label(col("score")))
    spam_files.write_predictions(predictions, f"{output}/predictions", by="experiment")
    metrics = _compute_auc_from_labels(results, "experiment", list(experiments))
    return write_report(metrics.repartition(1), f"{output}/metrics")


@scratch()
def spam_shuffle_study(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    dataset: str = "group_y",
    test_dataset: str | None = None,
    trials: int = 10,
    rate: float = Training.rate,
    passes: int = 5,
    seed: int = Training.seed,
) -> DataFrame:
    """Measure sensitivity to training order by retraining on reshuffled data.

    All trials train in parallel and are evaluated on ``test_dataset``, which defaults to the
    training set. Only the report is saved.
    """
    trial_ids = [str(trial) for trial in range(1, trials + 1)]
    instances = load_instances(spark, source)
    train_df = instances.filter(col("dataset") == dataset).withColumn(
        "model_name", explode(lit(trial_ids))
    )
    weights = sgd.train(train_df, Training(rate, passes, shuffle=True, seed=seed))
    eval_df = instances.filter(col("dataset") == (test_dataset or dataset))
    scored = scoring.score(
        eval_df.select("line_id", "label", "features"), weights, trial_ids
    )
    results = scored.select("label", scoring.explode_scores(trial_ids, key="trial"))
    trial_metrics = struct(
        col("trial").cast("int").alias("trial"), "n_instances", "auc"
    )
    summary = _compute_auc_from_labels(results, "trial", trial_ids).agg(
        sort_array(collect_list(trial_metrics)).alias("trials"),
        avg("auc").alias("mean_auc"),
        evaluation.sample_stddev("auc").alias("stdev_auc"),
    )
    report = summary.select(inline("trials"), "mean_auc", "stdev_auc")
    return write_report(report, output or new_staging_path(spark, "shuffle_study"))
