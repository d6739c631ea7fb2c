"""Text quality classifier: an additive model with pairwise interactions over text features.

Features are extracted on the executors, and the model is fitted to a bounded sample of them.
Scoring sums the model's lookup table entries batch by batch, without a shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyloom.llm.additive_model import AdditiveModel, fit_additive_model, sigmoid
from tallyloom.llm.batches import matrix_to_list_array, map_texts
from tallyloom.llm.corpus import collect_examples, labelled_sample
from tallyloom.llm.text_features import FEATURES, extract_features


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier. Feature indices in ``model`` follow ``FEATURES`` order."""

    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text has label 1. Long texts are not truncated.

        A null text is scored as an empty one, with all features 0. The score is independent of
        other columns and rows, so identical texts get identical scores.
        """
        return map_texts(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.model.log_odds(extract_features(texts))))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 50_000,
    seed: int = 0,
) -> QualityClassifier:
    """Train on the texts in ``docs`` and the 0/1 ``label_col`` in ``labels``, joined on ``doc_id``.

    Null and conflicting labels are ignored, and rows are deduplicated. Other columns of either
    table are not read. If there are no usable labels (e.g. empty tables), every text scores 0.5.

    Args:
        max_documents: the maximum number of labelled documents in the seeded training sample.
    """
    sample = labelled_sample(docs, labels, label_col, max_documents, seed)
    features = map_texts(
        lambda texts: matrix_to_list_array(extract_features(texts)),
        "text",
        "array<double>",
    )
    examples = sample.select("doc_id", "label", features.alias("features"))
    feature_matrix, targets = collect_examples(examples, len(FEATURES), max_documents)
    return QualityClassifier(fit_additive_model(feature_matrix, targets))
