"""MLlib binary classifiers over numeric feature columns and a ``label`` of 0 or 1."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tallyloom.concurrency import get_num_tasks
from tallyloom.operators.evaluation import with_class_counts, roc_auc

# Training takes hundreds of passes, so partitions must be large enough to amortize task startup
# overhead but small enough to fit in memory.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree settings. ``one_class`` allows training on single-class data."""

    n_trees: int = 20
    max_depth: int = 5
    step: float = 0.1
    seed: int = 42
    one_class: bool = False

    def estimator(self) -> GBTClassifier:
        """Build the MLlib estimator with these settings."""
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.step,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Logistic:
    """Settings for unregularized logistic regression with an intercept."""

    max_iterations: int = 200
    one_class: ClassVar[bool] = False

    def estimator(self) -> LogisticRegression:
        """Build the MLlib estimator with these settings."""
        return LogisticRegression(
            maxIter=self.max_iterations, regParam=0.0, family="binomial"
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted model (None if training was skipped) and the number of training rows."""

    model: PipelineModel | None
    n_rows: int


def fit(
    df: DataFrame,
    feature_cols: Sequence[str],
    classifier: BoostedTrees | Logistic,
    key: str,
) -> FitResult:
    """Fit a classifier on rows with a unique ``key``.

    Rows are repartitioned and sorted by key first to make training reproducible, because MLlib
    samples each partition to choose its split points.
    """
    n_rows, n_positive = df.selectExpr("count(*)", "count_if(label = 1)").first()
    if n_rows == 0 or (n_positive in (0, n_rows) and not classifier.one_class):
        return FitResult(None, n_rows)
    n_tasks = get_num_tasks(
        df.sparkSession, n_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    partitioned = (
        df.select(key, "label", *feature_cols)
        .repartition(n_tasks, key)
        .sortWithinPartitions(key)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return FitResult(
        Pipeline(stages=[assembler, classifier.estimator()]).fit(partitioned), n_rows
    )


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and the positive-class ``probability`` (null if ``model`` is None)."""
    if model is None:
        scored = df.withColumn("probability", lit(None).cast("double"))
    else:
        probability = vector_to_array(col("probability"))[1].alias("probability")
        scored = model.transform(df).select(*df.columns, probability)
    return scored.withColumn("prediction", expr("if(probability > 0.5, 1, 0)"))


def staged_predict(
    model: PipelineModel, df: DataFrame, n_trees: Sequence[int]
) -> DataFrame:
    """Return ``label, n_trees, probability`` using the first n trees, for each n in ``n_trees``.

    Boosting only appends trees, so this is equivalent to training with fewer iterations.
    """
    assembler, gbt_model = model.stages
    scored = assembler.transform(df)
    margin = lit(0.0)
    margins = {}
    for count, (tree, weight) in enumerate(
        zip(gbt_model.trees, gbt_model.treeWeights, strict=True), 1
    ):
        scored = tree.transform(scored).withColumnRenamed(
            "prediction", f"_tree_{count}"
        )
        margin = margins[count] = margin + col(f"_tree_{count}") * weight
    margin_map = map_from_arrays(
        lit(list(n_trees)), array(*(margins[n] for n in n_trees))
    )
    return scored.select(
        "label", explode(margin_map).alias("n_trees", "margin")
    ).selectExpr("label", "n_trees", "1 / (1 + exp(-2 * margin)) as probability")


def prediction_auc(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows, auc`` per group of labelled predictions; AUC is null if none is scored."""
    cases = with_class_counts(predictions).withColumn("score", col("probability"))
    aucs = roc_auc(cases.withColumn("scored", isnotnull("score")), [*keys, "scored"])
    return aucs.groupBy(*keys).agg(
        expr("coalesce(sum(n_positive + n_negative), 0) as n_rows"),
        expr("max(if(scored, auc, null)) as auc"),
    )


def split_gains(model: PipelineModel) -> dict[str, float]:
    """Return the normalized, gain-based feature importances of a boosted tree model."""
    assembler, gbt_model = model.stages
    gains = gbt_model.featureImportances.toArray().tolist()
    return dict(zip(assembler.getInputCols(), gains, strict=True))


def ablation_auc_drops(
    model: PipelineModel, train: DataFrame, test: DataFrame
) -> dict[str, float]:
    """Return the drop in test ROC-AUC when each feature in turn is set to its training median.

    The result is empty unless the test set contains both classes.
    """
    feature_cols = model.stages[0].getInputCols()
    medians = train.select(
        *(percentile_approx(name, 0.5) for name in feature_cols)
    ).first()
    ablated_cols = {
        name: when(col("held") == name, median).otherwise(col(name))
        for name, median in zip(feature_cols, medians, strict=True)
    }
    variants = test.withColumn("held", explode(lit(["", *feature_cols]))).withColumns(
        ablated_cols
    )
    aucs = dict(
        prediction_auc(predict(model, variants), ["held"]).drop("n_rows").collect()
    )
    baseline = aucs.pop("", None)
    return (
        {} if baseline is None else {name: baseline - auc for name, auc in aucs.items()}
    )
