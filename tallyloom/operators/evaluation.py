"""Evaluation metrics for binary classifiers.

Most functions take *cases*: rows with a ``score`` and the counts ``positives`` and ``negatives``.
Multiple judgments of a row are stored as counts, which avoids a prediction-by-judgment fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    stddev_samp,
    when,
)

from tallyloom.functions.numeric import logistic
from tallyloom.operators.ordering import running_totals
from tallyloom.sources.tables import from_rows

CLASSES = ("positives", "negatives")


def resolve_judgments(judgments: DataFrame) -> DataFrame:
    """Return judgment counts, ``label`` (1 if any is positive) and a conflict flag per ``docid``."""
    return judgments.groupBy("docid").agg(
        count("*").alias("n_judgments"),
        count_if("positive").alias("n_positive"),
        F.max("positive").cast("int").alias("label"),
        (F.max("positive") != F.min("positive")).alias("conflicting"),
    )


def with_class_counts(labelled: DataFrame) -> DataFrame:
    """Add ``positives`` and ``negatives`` counts derived from each row's binary ``label``."""
    return labelled.selectExpr("*", "label as positives", "1 - label as negatives")


def _aggregate_by_score(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cases.groupBy(*keys, "score").agg(
        *(F.sum(name).alias(name) for name in CLASSES)
    )


def _auc_expr() -> Column:
    """Build the Mann-Whitney AUC aggregate; needs ``running_negatives`` by ascending score."""
    doubled_u_stat = (
        "sum(cast(positives as decimal(18)) * (2 * running_negatives - negatives))"
    )
    return expr(
        f"try_divide(double({doubled_u_stat}), 2D * sum(positives) * sum(negatives))"
    )


def roc_auc(cases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC-AUC per group, returning ``n_positive, n_negative, auc``.

    Ties count as half. The AUC is null if only one class is present.
    """
    cumulative = running_totals(
        _aggregate_by_score(cases, keys), ["score"], ["negatives"], keys
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        _auc_expr().alias("auc"),
    )


def approximate_roc_auc(
    labelled: DataFrame, keys: Sequence[str], error: float
) -> DataFrame:
    """Approximate ``roc_auc`` for ``score, label`` rows within ``error``, in one pass with no sort.

    Each class is summarized by evenly spaced quantiles, and the AUC is computed from those. The
    bound is on rank error, so extreme scores do not affect it.
    """
    n_points = round(2 / error)
    midpoints = ", ".join(f"{(i + 0.5) / n_points}D" for i in range(n_points))
    sketch = f"percentile_approx(score, array({midpoints}), {4 * n_points}) as points"
    quantiles = labelled.groupBy(*keys, "label").agg(
        count("*").alias("n"), expr(sketch)
    )
    points = with_class_counts(
        quantiles.select(*keys, "label", "n", explode("points").alias("score"))
    )
    by_score = points.groupBy(*keys, "score").agg(
        *(F.sum(name).alias(name) for name in CLASSES),
        expr("max(n * positives) as n_positive"),
        expr("max(n * negatives) as n_negative"),
    )
    score_window = Window.partitionBy(*keys).orderBy("score")
    return (
        by_score.withColumn("running_negatives", F.sum("negatives").over(score_window))
        .groupBy(*keys)
        .agg(
            *(F.max(n).alias(n) for n in ("n_positive", "n_negative")),
            _auc_expr().alias("auc"),
        )
    )


def roc_curve(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per group and distinct score, numbered by descending threshold."""
    points = _aggregate_by_score(cases, keys).withColumn("points", lit(1))
    return running_totals(
        points, [desc("score")], ["points", *CLASSES], keys
    ).selectExpr(
        *keys,
        "running_points as point_no",
        "score as threshold",
        "running_positives as tp",
        "running_negatives as fp",
        "try_divide(running_positives, total_positives) as tpr",
        "try_divide(running_negatives, total_negatives) as fpr",
    )


def confusion_metrics(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, precision and recall per group; ``score > 0`` is positive."""
    confusion_matrix = cases.groupBy(*keys).agg(
        expr("sum(if(score > 0, positives, 0)) as tp"),
        expr("sum(if(score > 0, negatives, 0)) as fp"),
        expr("sum(if(score > 0, 0, positives)) as fn"),
        expr("sum(if(score > 0, 0, negatives)) as tn"),
    )
    return confusion_matrix.selectExpr(
        "*", "try_divide(tp, tp + fp) as precision", "try_divide(tp, tp + fn) as recall"
    )


def calibration(labelled: DataFrame, keys: Sequence[str], n_bins: int) -> DataFrame:
    """Compare mean predicted probability with the observed positive rate in equal-width bins."""
    probability = logistic(col("score"))
    bin_index = (
        least(floor(probability * n_bins), lit(n_bins - 1)).cast("int").alias("band")
    )
    return labelled.groupBy(*keys, bin_index).agg(
        count("*").alias("n_cases"),
        avg(probability).alias("mean_probability"),
        avg("label").alias("positive_rate"),
    )


def fill_missing_keys(
    results: DataFrame, key: str, key_values: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Ensure each of ``key_values`` has a row, filling missing ``counts`` columns with 0."""
    expected = from_rows(
        results.sparkSession, [[value] for value in key_values], f"{key} string"
    )
    return expected.join(results, key, "left").fillna(0, list(counts))


def sample_stddev(name: str) -> Column:
    """Return the sample standard deviation, or 0 for a single value."""
    return when(count(name) == 1, 0.0).otherwise(stddev_samp(name))


def label_correlations(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's mean, standard deviation, per-class means and label correlation."""
    unpivoted = df.unpivot("label", list(feature_cols), "feature", "x")
    has_variance = "min(x) < max(x) and min(label) < max(label)"
    # The built-in corr raises an error instead of returning null when either column is constant.
    pearson = "try_divide(covar_pop(x, label), stddev_pop(x) * stddev_pop(label))"
    summaries = unpivoted.groupBy("feature").agg(
        count("*").alias("n_rows"),
        avg("x").alias("mean_value"),
        sample_stddev("x").alias("stdev_value"),
        expr("avg(if(label = 1, x, null)) as mean_if_up"),
        expr("avg(if(label = 0, x, null)) as mean_if_not"),
        expr(f"if({has_variance}, {pearson}, null) as correlation"),
    )
    return fill_missing_keys(summaries, "feature", feature_cols, counts=["n_rows"])
