"""Parse, train and apply sparse linear spam models.

Each instance is a line in the format ``docid label f1 f2 ...``. Its score is the sum of the model's
weights for the listed features, and a score above 0 is classified as spam.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.numeric import format_score
from tallyloom.operators import scoring, sgd
from tallyloom.operators.sgd import Training
from tallyloom.sources import spam_files
from tallyloom.sources.inputs import Source, load, repartition_if_small
from tallyloom.sources.reports import RunReport
from tallyloom.sources.tables import write_table
from tallyloom.workspace import new_staging_path, scratch, stage

__all__ = [
    "spam_instances_ingest",
    "spam_feature_stats",
    "spam_train",
    "spam_sgd_sharded",
    "spam_score",
    "spam_ensemble_average",
    "spam_ensemble_vote",
]

# This dataset is always excluded from training.
HOLDOUT_DATASET = "test"


def _report_skipped(skipped: DataFrame, output: str) -> None:
    message = "lines are skipped for a feature that is no integer"
    RunReport(skipped.sparkSession, output).problems("bad_features", skipped, message)


def report_bad_features(spark: SparkSession, source: Source, output: str) -> None:
    """Add all lines with non-integer features to the run report for ``output``."""
    lines = spam_files.get_bad_feature_lines(load(spark, source, "spam_instances"))
    _report_skipped(lines.select("line_id", "line"), output)


def load_instances(spark: SparkSession, source: Source) -> DataFrame:
    """Load the valid instances from all datasets."""
    return spam_files.parse_instances(
        repartition_if_small(load(spark, source, "spam_instances"))
    )


@scratch()
def spam_instances_ingest(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Ingest valid instances into a typed table and quarantine invalid lines.

    Writes ``instances/`` and ``quarantine/``, and returns one row per input line with its status.
    """
    output = output or new_staging_path(spark, "instances")
    lines = repartition_if_small(load(spark, source, "spam_instances"))
    parsed = spam_files.parse_instances(lines).selectExpr(
        "line_id", "dataset", "'ok' as status", "docid", "label", "features"
    )
    rejected = spam_files.rejected_lines(lines).select(
        "line_id", "dataset", "status", "line"
    )
    instances = write_table(parsed, f"{output}/instances")
    quarantine = write_table(rejected, f"{output}/quarantine")
    return instances.unionByName(quarantine.drop("line"), allowMissingColumns=True)


def spam_feature_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feature's spam and ham counts in the training sets, along with model weights."""
    training_instances = load_instances(spark, source).filter(
        col("dataset") != HOLDOUT_DATASET
    )
    return scoring.compute_feature_statistics(
        training_instances, load(spark, source, "spam_weights")
    )


def train_per_dataset(instances: DataFrame, config: Training) -> DataFrame:
    """Train one model per training dataset, using the dataset name as the model name."""
    training_instances = instances.filter(col("dataset") != HOLDOUT_DATASET)
    return sgd.train(
        training_instances.withColumnRenamed("dataset", "model_name"), config
    )


def spam_train(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    rate: float = Training.rate,
    passes: int = Training.passes,
    shuffle: bool = False,
    seed: int = Training.seed,
    shard_size: int = Training.shard_size,
) -> DataFrame:
    """Fit a logistic regression model per training set and write it to ``model_name=<dataset>/``.

    Overwrites all existing models in ``output``.
    """
    output = output or new_staging_path(spark, "models")
    config = Training(rate, passes, shuffle, seed, shard_size)
    weights = train_per_dataset(load_instances(spark, source), config)
    spam_files.write_model_set(weights, output)
    report_bad_features(spark, source, output)
    return weights.withColumnRenamed("model_name", "dataset")


def spam_sgd_sharded(
    spark: SparkSession,
    source: Source,
    *,
    rate: float = Training.rate,
    passes: int = Training.passes,
    shard_size: int = 256,
) -> DataFrame:
    """Train on contiguous shards with simple parameter averaging, reproducible in other tools."""
    config = Training(
        rate, passes, shard_size=shard_size, consecutive=True, mixing="mean"
    )
    weights = train_per_dataset(load_instances(spark, source), config)
    return weights.withColumnRenamed("model_name", "dataset")


def spam_score(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply every model to every instance, writing predictions to ``model_name=<name>/``."""
    weights = load(spark, source, "spam_weights")
    lines = spam_files.parse_all_lines(
        repartition_if_small(load(spark, source, "spam_instances"))
    )
    # Keep invalid lines so they can be reported without a second scan of the input.
    instances = lines.select("line_id", "docid", "status", "bad_line", "features")
    model_names = scoring.get_model_names(weights)
    scored = stage(scoring.score(instances, weights, model_names))
    predictions = (
        scored.filter("status = 'ok'")
        .select("line_id", "docid", scoring.explode_scores(model_names))
        .select(
            "model_name",
            "line_id",
            "docid",
            "score",
            format_score("score").alias("score_text"),
            scoring.predict_label(col("score")).alias("label"),
        )
    )
    output = output or new_staging_path(spark, "predictions")
    spam_files.write_predictions(predictions, output, by="model_name")
    skipped = scored.filter("status = 'bad_feature'").selectExpr(
        "line_id", "bad_line as line"
    )
    _report_skipped(skipped, output)
    return predictions


def _classify_with_ensemble(
    spark: SparkSession,
    source: Source,
    members: Sequence[str] | None,
    method: str,
    output: str | None,
) -> DataFrame:
    weights = load(spark, source, "spam_weights")
    instances = load_instances(spark, source).select("line_id", "docid", "features")
    selected_models = scoring.select_models(weights, members)
    predictions = stage(scoring.classify(instances, weights, selected_models, method))
    spam_files.write_predictions(
        predictions, output or new_staging_path(spark, "predictions")
    )
    return predictions


def spam_ensemble_average(
    spark: SparkSession,
    source: Source,
    *,
    members: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Classify by the mean score of ``members`` (default: all models) and write the predictions."""
    return _classify_with_ensemble(spark, source, members, "average", output)


def spam_ensemble_vote(
    spark: SparkSession,
    source: Source,
    *,
    members: Sequence[str] = ("model_x", "model_y"),
    output: str | None = None,
) -> DataFrame:
    """Classify by majority vote of ``members`` and write the predictions. Ties resolve to ham."""
    return _classify_with_ensemble(spark, source, members, "vote", output)
