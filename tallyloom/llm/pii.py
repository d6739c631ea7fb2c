"""Detect and redact PII with candidate generators and boosted trees.

High-recall generators produce overlapping candidate spans. Email and IP addresses, card numbers
and international phone numbers are always accepted if they pass format validation. All other
candidates are scored on format and context by boosted trees, with a calibrated threshold per kind.

The trees are compiled to SQL and applied to each document's candidate array, so detection and
redaction run in one pass of built-in functions, with no shuffle and no Python on the executors.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tallyloom.llm.array_expressions import (
    split_into_chunks,
    chunked_substring,
    let,
    prefix_scan,
)
from tallyloom.llm.boosted_trees import BoostedTrees, FeaturePattern, fit_trees
from tallyloom.llm.pii_candidates import PROVEN_KINDS, find_candidate_spans, features


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted trees and the per-kind log-odds thresholds above which a candidate is redacted."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def _min_cost_threshold(
    trees: BoostedTrees, patterns: Sequence[FeaturePattern], miss_cost: float
) -> float:
    """Return the log-odds threshold, midway between scores, that minimizes weighted error cost."""
    gains = Counter()
    for pattern in patterns:
        gains[trees.log_odds(pattern.features)] += (
            miss_cost * pattern.positives - pattern.negatives
        )
    scores = sorted(gains, reverse=True)
    best_gain, threshold, gain = 0.0, math.inf, 0.0
    for score, next_score in zip(
        scores, [*scores[1:], min(scores[-1] - 2, -scores[-1])]
    ):
        gain += gains[score]
        if gain > best_gain:
            best_gain = gain
            threshold = (score + next_score) / 2
    return threshold


def train_span_classifier(
    examples: DataFrame, miss_cost: float = 2.0, max_patterns: int = 20_000
) -> SpanClassifier:
    """Fit the trees on two thirds of the annotated texts and calibrate thresholds on the rest.

    A candidate is positive if an annotated span has the same kind and offsets. Kinds missing from
    the calibration split default to a log-odds threshold of 0 (probability 0.5).

    Args:
        examples: ``text`` and its ``spans`` of ``kind, start, end``; see
            ``generate_synthetic_examples``.
        miss_cost: the cost of a false negative relative to a false positive.
        max_patterns: the maximum number of distinct feature patterns to use, most frequent first.
    """
    candidates = examples.select(
        (pmod(xxhash64("text"), lit(3)) == 0).alias("calibrates"),
        "spans",
        explode(find_candidate_spans(col("text"))).alias("candidate"),
    ).filter(~col("candidate.kind").isin(*PROVEN_KINDS))
    is_positive = expr(
        "exists(spans, span -> span.kind = candidate.kind"
        " AND span.start = candidate.start AND span.end = candidate.end)"
    )
    pattern_counts = (
        candidates.withColumn("features", features(col("candidate")))
        .groupBy("calibrates", "candidate.kind", "features")
        .agg(F.count("*").alias("count"), count_if(is_positive))
        .orderBy(desc("count"), "calibrates", "features")
    )
    training, calibration = [], defaultdict(list)
    for is_calibration, kind, values, count, positives in pattern_counts.take(
        max_patterns
    ):
        split = calibration[kind] if is_calibration else training
        split.append(FeaturePattern(values, count - positives, positives))
    trees = fit_trees(training)
    thresholds = {
        k: _min_cost_threshold(trees, patterns, miss_cost)
        for k, patterns in calibration.items()
    }
    return SpanClassifier(trees, thresholds)


def _preceding_max_ends(spans: Column) -> Column:
    """Return the max end offset before each span (sorted by start), then the overall max."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _drop_covered_spans(spans: Column) -> Column:
    """Sort spans by start and drop unvalidated ones inside an earlier or higher-priority span."""

    def with_sort_keys(span: Column) -> Column:
        keys = [span["start"], -span["end"], ~span["proven"], -span["score"]]
        return struct(
            *(key.alias(f"key_{n}") for n, key in enumerate(keys)), span.alias("span")
        )

    def drop_covered(sorted_spans: Column) -> Column:
        return let(
            _preceding_max_ends(sorted_spans),
            lambda ends: F.filter(
                sorted_spans, lambda s, n: s["proven"] | (s["end"] > ends[n])
            ),
        )

    return let(sort_array(transform(spans, with_sort_keys))["span"], drop_covered)


def with_pii_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``spans`` column with the ``kind, start, end, score, proven`` of PII in ``text``.

    Offsets are zero-based, end-exclusive and in code points. Spans are sorted by start. Validated
    (``proven``) spans of different kinds may overlap. Other spans with identical offsets are
    deduplicated by highest score, with ties broken alphabetically by kind.

    Null or empty texts have no spans, and long texts are not truncated. All rows are preserved,
    including duplicates, and an existing ``spans`` column is overwritten.
    """
    cases = " ".join(
        f"WHEN '{k}' THEN double('{t}')" for k, t in classifier.thresholds.items()
    )
    threshold = f"CASE c.kind {cases} ELSE 0 END" if cases else "0"
    accepted_spans_sql = f"""
        transform(
            filter(
                transform(spans, c -> struct(c.kind, c.start, c.end, c.features IS NULL AS proven,
                    if(c.features IS NULL, double('inf'), {classifier.trees.sql("c.features")})
                    AS log_odds)),
                c -> c.proven OR c.log_odds > {threshold}),
            c -> struct(c.kind, c.start, c.end, 1 / (1 + exp(-c.log_odds)) AS score, c.proven))
    """

    def with_features(candidate: Column) -> Column:
        needs_scoring = ~candidate["kind"].isin(*PROVEN_KINDS)
        return candidate.withField("features", when(needs_scoring, features(candidate)))

    return (
        docs.withColumn(
            "spans",
            transform(find_candidate_spans(col("text").cast("string")), with_features),
        )
        .withColumn("spans", expr(accepted_spans_sql))
        .withColumn("spans", _drop_covered_spans(col("spans")))
    )


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans share one placeholder."""

    def redact(chunks: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            prefix = chunked_substring(chunks, max_ends[index], span["start"])
            segment = format_string("%s[%s]", prefix, upper(span["kind"]))
            return when(span["start"] >= max_ends[index], segment)

        suffix = chunked_substring(chunks, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    redacted = let(
        split_into_chunks(text),
        lambda c: let(_preceding_max_ends(spans), lambda e: redact(c, e)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def redact_documents(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Apply ``with_pii_spans``, redact ``text`` and update ``n_chars`` if present.

    Rows without PII, including those with null text, keep their original values.
    """
    tagged = with_pii_spans(docs, classifier)
    redacted = tagged.withColumn(
        "text", redact_text(col("text").cast("string"), col("spans"))
    )
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars)
