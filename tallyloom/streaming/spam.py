"""Spam classification and online learning over a stream of instance lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.operators import scoring, sgd
from tallyloom.sources import spam_files
from tallyloom.sources.batch_table import KeyedTable
from tallyloom.streaming.jobs import StreamJob, foreach_batch
from tallyloom.workspace import stage


class SpamScoring(StreamJob):
    """Classify incoming instances with a saved model and quarantine lines with invalid features."""

    def __init__(
        self, spark: SparkSession, job_dir: str, weights: DataFrame, model: str
    ):
        super().__init__(spark, job_dir)
        self._weights = weights
        self._models = scoring.select_models(weights, [model])
        self._verdicts = self._batch_table(
            "line_id bigint, docid string, score double, label string"
        )
        self._quarantine = self._batch_table(
            "line_id bigint, line string", "quarantine"
        )

    def _classify(self, lines: DataFrame, batch_id: int) -> None:
        instances = spam_files.parse_instances(lines).select(
            "line_id", "docid", "features"
        )
        self._verdicts.write(
            scoring.classify(instances, self._weights, self._models), batch_id
        )
        self._quarantine.write(spam_files.get_bad_feature_lines(lines), batch_id)

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return foreach_batch(lines, self._classify)

    def result(self) -> DataFrame:
        return self._verdicts.read().drop("batch")

    def quarantined(self) -> DataFrame:
        """Return the lines that could not be scored."""
        return self._quarantine.read().drop("batch")


class SpamLearning(StreamJob):
    """Train a model online, scoring each micro-batch before training on it.

    Every score comes from a model that has not yet seen the page (prequential evaluation), so the
    stored scores are out-of-sample. Pages in the ``unlabelled`` dataset are scored but excluded
    from training.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, config: sgd.Training, unlabelled: str
    ):
        super().__init__(spark, job_dir)
        self._training = config
        self._unlabelled = unlabelled
        self._model = KeyedTable(
            spark, f"{job_dir}/model", spam_files.MODEL_SCHEMA, ["feature"]
        )
        self._scores = self._batch_table(
            "line_id bigint, dataset string, docid string, truth int, score double, label string"
        )

    def _learn(self, lines: DataFrame, batch_id: int) -> None:
        model_name = lit("online").alias("model_name")
        is_labelled = col("dataset") != self._unlabelled
        instances = stage(spam_files.parse_instances(lines))
        weights = stage(self._model.read(before=batch_id)).select(model_name, "*")
        pages = instances.withColumn("truth", when(is_labelled, col("label"))).drop(
            "label"
        )
        self._scores.write(scoring.classify(pages, weights, ["online"]), batch_id)
        training_df = instances.filter(is_labelled).select(model_name, "*")
        self._model.write(
            sgd.train(training_df, self._training, initial=weights), batch_id
        )

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return foreach_batch(lines, self._learn)

    def result(self) -> DataFrame:
        return self._scores.read()

    def weights(self) -> DataFrame:
        """Return the current model weights."""
        return self._model.read()
