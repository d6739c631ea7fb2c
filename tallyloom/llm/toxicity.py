"""Toxicity scoring from fuzzy lexicon hits and their context.

The lexicon combines known terms with words and stems specific to documents labelled toxic. Labels
also determine each term's maximum edit distance: misspellings match unless clean documents show
them to be ordinary words. A small logistic regression model converts a document's hits, each
weighted by whether its context suggests abuse or quotation, into a probability.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, struct

from tallyloom.llm.additive_model import sigmoid
from tallyloom.llm.batches import (
    matrix_to_list_array,
    byte_slices,
    map_texts,
    sanitize_text,
)
from tallyloom.llm.corpus import collect_examples, labelled_sample
from tallyloom.llm.fuzzy_lexicon import (
    MAX_EDITS,
    MAX_TERM_LENGTH,
    STEM_MARKER,
    FuzzyLexicon,
)
from tallyloom.llm.shingles import mix64, shingle_hashes, split_words
from tallyloom.llm.term_hits import Hits, HitScanner, spelling, extract_spellings
from tallyloom.workspace import scratch, stage

# Common English insults, included even if they never appear in the labelled data.
KNOWN_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)

# The fraction of documents containing a truly toxic term that are toxic.
_TERM_PRECISION = 0.97
# Prior odds that a term is harmless, or toxic within 0, 1 or 2 edits.
_KNOWN_ODDS = (0.02, 0.1, 0.6, 0.3)
_LEARNED_ODDS = (1.0, 2e-3, 2e-4, 2e-5)
_MIN_SEVERITY = 0.02
# Prior weights for the features of ``_document_features``. Training updates them from the labels.
_PRIOR_WEIGHTS = np.array([-3.0, 4.0, 1.0, 0.5, 0.5, 0.0])
_NUM_DEDUP_KEYS = 3
# Cap on the number of occurrences of a term counted per document.
_MAX_REPEATS = 4
# Individual inflections of a word are rare, so prefixes of these lengths pool their evidence.
_STEM_LENGTHS = (4, 5)


def _allowed_edits(term: str) -> int:
    if len(term) < 5 or term.endswith(STEM_MARKER):
        return 0
    return 1 if len(term) < 8 else 2


@dataclass(frozen=True)
class _TermEvidence:
    """Per-term priors and label statistics used to estimate severity.

    Attributes:
        log_prior: ``[term, hypothesis]``, for harmless and for toxic within 0, 1 or 2 edits.
        documents: document counts, indexed by ``[term, edits, repeats - 1, label]``.
        log_ratios: per label, the log-likelihood ratio of one occurrence for the term being toxic.
    """

    log_prior: np.ndarray
    documents: np.ndarray
    log_ratios: np.ndarray

    def severity(self, held_out_label: int | None = None) -> np.ndarray:
        """Return the probability that each variant is toxic, indexed by ``[term, edits]``.

        ``held_out_label`` removes one document with that label from each variant's counts
        (leave-one-out), so that a training document's label does not leak into its own features.
        """
        occurrences = np.arange(1, _MAX_REPEATS + 1) @ self.documents
        log_likelihood = (occurrences @ self.log_ratios).cumsum(axis=1)
        log_posterior = self.log_prior + np.pad(log_likelihood, ((0, 0), (1, 0)))
        toxic_mask = np.arange(MAX_EDITS + 2) > np.arange(MAX_EDITS + 1)[:, None]
        doc_evidence = (
            self.log_ratios * occurrences / np.maximum(self.documents.sum(axis=2), 1)
        )
        held_out_evidence = (
            0 if held_out_label is None else doc_evidence[:, :, held_out_label, None]
        )
        logits = log_posterior[:, None, :] - held_out_evidence * toxic_mask
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return (odds * toxic_mask).sum(axis=2) / odds.sum(axis=2)


def _document_features(hits: Hits, severity: np.ndarray) -> np.ndarray:
    """Compute each text's bias, max hit, diversity, density, proximity and non-abusive mentions."""
    hit_severity = severity.take(hits.variant)
    order = np.lexsort((-hit_severity, hits.place))
    top_hits = order[np.diff(hits.place[order], prepend=-1) != 0]
    text_ids = hits.text[top_hits]
    positions = hits.place[top_hits]
    hit_severity = hit_severity[top_hits]
    scores = hit_severity * hits.abuse[top_hits]

    def sum_by_text(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, len(hits.lengths))

    def max_by_group(
        groups: np.ndarray, values: np.ndarray, n_groups: int
    ) -> np.ndarray:
        result = np.zeros(n_groups)
        np.maximum.at(result, groups, values)
        return result

    term_ids = hits.variant[top_hits] // (MAX_EDITS + 1)
    pairs, pair_indices = np.unique(
        text_ids.astype(np.int64) << 32 | term_ids, return_inverse=True
    )
    diversity = sum_by_text(pairs >> 32, max_by_group(pair_indices, scores, len(pairs)))
    proximity = (
        scores[1:]
        * scores[:-1]
        * (np.diff(text_ids) == 0)
        * np.exp(-np.diff(positions) / 100)
    )
    columns = [
        np.ones(len(hits.lengths)),
        max_by_group(text_ids, scores, len(hits.lengths)),
        np.log1p(diversity),
        np.log1p(100 * sum_by_text(text_ids, scores) / (hits.lengths + 50)),
        np.sqrt(max_by_group(text_ids[1:], proximity, len(hits.lengths))),
        np.log1p(sum_by_text(text_ids, hit_severity * (hits.abuse[top_hits] < 0.5))),
    ]
    return np.column_stack(columns)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the ``severity`` of each term at 0, 1 and 2 edits, and the feature weights."""

    terms: tuple[str, ...]
    severity: np.ndarray
    weights: np.ndarray

    def scanner(self) -> HitScanner:
        """Build a scanner that matches each term at the edit distances meeting ``_MIN_SEVERITY``."""
        max_edits = (self.severity >= _MIN_SEVERITY).sum(axis=1) - 1
        return HitScanner(FuzzyLexicon(self.terms, max_edits))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is toxic.

        A null or empty text has no hits. A word matching several terms counts once, as the most
        severe. The score depends only on the text, so other columns and duplicates have no effect.
        """
        scanner = self.scanner()

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _document_features(scanner.scan(texts), self.severity)
            return pa.array(sigmoid((features * self.weights).sum(axis=1)))

        return map_texts(score_batch, text, "double")


def _near_duplicate_keys(texts: pa.Array) -> pa.Array:
    shingles = shingle_hashes(split_words(texts), 3)
    keys = np.full((_NUM_DEDUP_KEYS, len(texts)), np.iinfo(np.int64).max)
    for seed, min_hashes in enumerate(keys):
        np.minimum.at(
            min_hashes, shingles.owners, mix64(shingles.values + seed).view(np.int64)
        )
    return matrix_to_list_array(keys.T)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates by MinHash, as their ordinary words would otherwise look toxic."""
    keys = map_texts(_near_duplicate_keys, "text", "array<long>").alias("keys")
    signatures = stage(sample.select("doc_id", "label", keys))
    for i in range(_NUM_DEDUP_KEYS):
        first_doc = F.min(struct("doc_id", "keys")).alias("first")
        signatures = (
            signatures.groupBy("label", col("keys")[i])
            .agg(first_doc)
            .select("label", "first.*")
        )
    deduplicated = sample.join(
        broadcast(signatures.select("doc_id").distinct()), "doc_id"
    )
    return deduplicated.select(
        "doc_id", "label", sanitize_text("text").alias("text")
    ).distinct()


def _iter_labelled_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for label in (0, 1):
            label_batch = batch.filter(batch["label"].to_numpy() == label)
            yield from (
                (label, label_batch[rows]) for rows in byte_slices(label_batch["text"])
            )


def _count_documents_by_label(
    sample: DataFrame, count_keys, key_type: str
) -> DataFrame:
    """Aggregate the per-slice document counts from ``count_keys`` into ``key, clean, toxic``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, rows in _iter_labelled_slices(batches):
            keys, counts = count_keys(rows["text"])
            columns = {
                "key": keys,
                "clean": counts * (1 - label),
                "toxic": counts * label,
            }
            yield pa.record_batch(columns)

    partial_counts = sample.mapInArrow(
        count_partition, f"key {key_type}, clean long, toxic long"
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    counts = Counter()
    for text in texts.to_pylist():
        words = extract_spellings(text)
        stems = {
            word[:n] + STEM_MARKER
            for word in words
            for n in _STEM_LENGTHS
            if len(word) >= n
        }
        counts.update(words | stems)
    return pa.array(list(counts), pa.string()), np.array(
        list(counts.values()), np.int64
    )


def _select_candidate_terms(
    sample: DataFrame, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return the terms most associated with toxicity and each label's log-likelihood ratio."""
    doc_counts = stage(_count_documents_by_label(sample, _count_words, "string"))
    sums = doc_counts.select(F.sum("clean"), F.sum("toxic")).first()
    totals = np.array([total or 0 for total in sums])
    base_rates = (totals + 1) / (totals.sum() + 2)
    log_ratios = (
        np.log([1 - _TERM_PRECISION, _TERM_PRECISION] / base_rates) * totals.all()
    )
    score = col("clean") * float(log_ratios[0]) + col("toxic") * float(log_ratios[1])
    is_candidate = (
        (col("toxic") >= 2) & (score > 0) & length("key").between(3, MAX_TERM_LENGTH)
    )
    top_terms = (
        doc_counts.filter(is_candidate).orderBy(score.desc(), "key").take(max_terms)
    )
    return [row["key"] for row in top_terms], log_ratios


def _count_variants(sample: DataFrame, terms: Sequence[str]) -> np.ndarray:
    scanner = HitScanner(FuzzyLexicon(terms, [_allowed_edits(term) for term in terms]))

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hits = scanner.scan(texts)
        pairs, repeats = np.unique(hits.variant << 32 | hits.text, return_counts=True)
        flat_indices = (
            (pairs >> 32) * _MAX_REPEATS + np.minimum(repeats, _MAX_REPEATS) - 1
        )
        return np.unique(flat_indices, return_counts=True)

    doc_counts = np.zeros((len(terms), MAX_EDITS + 1, _MAX_REPEATS, 2))
    for flat_index, clean, toxic in _count_documents_by_label(
        sample, count_batch, "long"
    ).collect():
        doc_counts.reshape(-1, 2)[flat_index] = clean, toxic
    return doc_counts


def _log_prior(terms: Sequence[str], known_terms: set[str]) -> np.ndarray:
    prior = np.full((len(terms), MAX_EDITS + 2), -np.inf)
    for row, term in zip(prior, terms):
        odds = (_KNOWN_ODDS if term in known_terms else _LEARNED_ODDS)[
            : _allowed_edits(term) + 2
        ]
        row[: len(odds)] = np.log(odds)
    return prior


def _build_training_examples(
    sample: DataFrame, scanner: HitScanner, severities: list[np.ndarray]
) -> DataFrame:
    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, rows in _iter_labelled_slices(batches):
            features = _document_features(scanner.scan(rows["text"]), severities[label])
            yield rows.drop_columns("text").append_column(
                "features", matrix_to_list_array(features)
            )

    schema = sample.drop("text").schema.toDDL() + ", features array<double>"
    return sample.mapInArrow(featurize_partition, schema)


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, n_iterations: int = 300
) -> np.ndarray:
    """Fit a logistic regression with a unit Gaussian prior by majorization-minimization."""
    weights = _PRIOR_WEIGHTS
    for _ in range(n_iterations):
        log_odds = features @ weights
        abs_log_odds = np.maximum(np.abs(log_odds), 1e-6)
        # A quadratic upper bound on the loss prevents overshooting (Jaakkola and Jordan 2000).
        hessian_bound = features.T * (
            np.tanh(abs_log_odds / 2) / (2 * abs_log_odds)
        ) @ features + np.eye(len(weights))
        gradient = (labels - sigmoid(log_odds)) @ features + _PRIOR_WEIGHTS - weights
        weights = weights + np.linalg.solve(hessian_bound, gradient)
    return weights


@scratch()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    known_terms: Sequence[str] = KNOWN_TERMS,
    max_terms: int = 2_000,
    max_documents: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict the 0/1 ``column`` of ``labels`` from the texts of ``docs``.

    The tables are joined on ``doc_id``. Null and conflicting labels are ignored, and exact and
    near-duplicates count once. Other columns are not read. If there are no usable labels, as with
    empty tables, the model falls back to the known terms and prior weights.

    Args:
        known_terms: single words assumed to be toxic unless the labels indicate otherwise.
        max_terms: the maximum number of words and stems to learn in addition to ``known_terms``.
        max_documents: the maximum size of the seeded sample of labelled documents to train on.
    """
    sample = stage(
        _deduplicate_sample(labelled_sample(docs, labels, column, max_documents, seed))
    )
    learned_terms, log_ratios = _select_candidate_terms(sample, max_terms)
    known_spellings = set(map(spelling, known_terms))
    terms = sorted(known_spellings.union(learned_terms))
    evidence = _TermEvidence(
        _log_prior(terms, known_spellings), _count_variants(sample, terms), log_ratios
    )

    selected_ids = np.flatnonzero(evidence.severity()[:, 0] >= _MIN_SEVERITY)
    lexicon = tuple(terms[i] for i in selected_ids), evidence.severity()[selected_ids]
    scanner = ToxicityModel(*lexicon, _PRIOR_WEIGHTS).scanner()
    examples = _build_training_examples(
        sample, scanner, [evidence.severity(label)[selected_ids] for label in (0, 1)]
    )
    weights = _fit_weights(
        *collect_examples(examples, len(_PRIOR_WEIGHTS), max_documents)
    )
    return ToxicityModel(*lexicon, weights)
