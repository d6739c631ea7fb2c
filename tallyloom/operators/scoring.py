"""Apply sparse linear models, given as rows of ``model_name, feature, weight``."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyloom.operators.skew import fits_broadcast, skew_join
from tallyloom.sources.spam_files import HAM, SPAM
from tallyloom.sources.tables import from_rows
from tallyloom.workspace import stage

log = logging.getLogger(__name__)

# Number of models pivoted into columns and summed together. Additional batches become extra rows.
MODELS_PER_BATCH = 32

ENSEMBLE_METHODS = ("average", "vote")


def get_model_names(weights: DataFrame) -> list[str]:
    """Return the sorted model names in a weights table."""
    return sorted(
        row.model_name for row in weights.select("model_name").distinct().collect()
    )


def select_models(weights: DataFrame, requested: Sequence[str] | None) -> Sequence[str]:
    """Return the requested model names, or all of them if none are requested.

    Logs a warning for models without weights, which score 0 and usually indicate a typo.
    """
    if not requested:
        return get_model_names(weights)
    known = get_model_names(weights.filter(col("model_name").isin(*requested)))
    if unknown := sorted(set(requested) - set(known)):
        log.warning("These models have no weights: %s", unknown)
    return requested


def score(
    instances: DataFrame, weights: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Replace ``features`` with ``scores``, an array with one score per named model.

    A score is the sum of the model's weights over the instance's features, including duplicates.
    The other columns of ``instances`` must uniquely identify a row. All models share one join.
    When the weights are broadcast, the sums are fully aggregated before the shuffle.
    """
    key_cols = instances.drop("features").columns
    if not model_names:
        log.warning("There is no model to score with")
        return instances.select(
            *key_cols, array().cast("array<double>").alias("scores")
        )

    slots = [(name, *divmod(i, MODELS_PER_BATCH)) for i, name in enumerate(model_names)]
    last_batch = slots[-1][1]
    slot_ids = range(min(len(model_names), MODELS_PER_BATCH))
    slots_df = from_rows(
        weights.sparkSession, slots, "model_name string, batch int, slot int"
    )
    pivoted_weights = (
        weights.join(broadcast(slots_df), "model_name")
        .groupBy("batch", "feature")
        .agg(
            *(
                expr(f"max(if(slot = {n}, weight, null)) as weight_{n}")
                for n in slot_ids
            )
        )
    )
    can_broadcast = fits_broadcast(weights)
    # The skew join for large models reads its left side twice, so stage it to parse it only once.
    exploded = (
        (instances if can_broadcast else stage(instances))
        .withColumn("batch", explode(sequence(lit(0), lit(last_batch))))
        .select(*key_cols, "batch", explode_outer("features").alias("feature"))
    )
    join_keys = ["batch", "feature"]
    if can_broadcast:
        weighted = exploded.join(broadcast(pivoted_weights), join_keys, "left")
    else:
        weighted = skew_join(exploded, pivoted_weights, join_keys)
    sums = array(*(expr(f"coalesce(sum(weight_{n}), 0)") for n in slot_ids)).alias(
        "scores"
    )
    batch_scores = weighted.groupBy(*key_cols, "batch").agg(sums)
    if last_batch == 0:
        return batch_scores.drop("batch")
    scores = flatten(sort_array(collect_list(struct("batch", "scores")))["scores"])
    return batch_scores.groupBy(*key_cols).agg(
        F.slice(scores, 1, len(model_names)).alias("scores")
    )


def combine_scores(scores: Column | str, method: str) -> Column:
    """Combine an array of scores by ``average`` or ``vote`` (+1 per positive score, else -1)."""
    if method == "average":
        return try_divide(
            aggregate(scores, lit(0.0), lambda acc, x: acc + x), size(scores)
        )
    if method == "vote":
        return 2.0 * size(F.filter(scores, lambda value: value > 0)) - size(scores)
    raise ValueError(f"method must be one of {ENSEMBLE_METHODS}, not {method!r}")


def predict_label(score_col: Column) -> Column:
    """Return ``spam`` for a positive score and ``ham`` otherwise, including for a tied vote."""
    return when(score_col > 0, SPAM).otherwise(HAM)


def classify(
    instances: DataFrame,
    weights: DataFrame,
    model_names: Sequence[str],
    method: str = "average",
) -> DataFrame:
    """Replace ``features`` with the ``score`` and ``label`` from one model or an ensemble."""
    scored = score(instances, weights, model_names).withColumn(
        "score", combine_scores("scores", method)
    )
    return scored.drop("scores").withColumn("label", predict_label(col("score")))


def explode_scores(
    names: Sequence[str], scores: Column | str = "scores", key: str = "model_name"
) -> Column:
    """Explode an array of scores into one row per name, with columns ``key`` and ``score``."""
    named_scores = arrays_zip(lit(list(names)).cast("array<string>"), scores)
    return inline(named_scores).alias(key, "score")


def compute_feature_statistics(instances: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each feature's spam and ham instance counts and its mean weight across all models."""
    exploded = instances.select(
        "label", explode(array_distinct("features")).alias("feature")
    )
    label_counts = exploded.groupBy("feature").agg(
        expr("count_if(label = 1) as n_spam"), expr("count_if(label = 0) as n_ham")
    )
    weight_stats = weights.groupBy("feature").agg(
        count("*").cast("int").alias("n_models"), F.sum("weight").alias("weight")
    )
    n_all_models = weights.select(count_distinct("model_name")).scalar()
    return (
        label_counts.join(weight_stats, "feature", "left")
        .withColumn("mean_weight", try_divide("weight", n_all_models))
        .drop("weight")
        .fillna(0, ["n_models", "mean_weight"])
    )
