"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are interleaved, one bit per
language in every slot, so the AND of an n-gram's slots is the bitmask of all languages that contain
it. A text is assigned the language with the most hits, after correcting for each filter's false
positive rate.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, map_from_arrays

from tallyloom.llm.batches import (
    RaggedArray,
    byte_slices,
    code_points,
    map_texts,
    sanitize_text,
)
from tallyloom.llm.corpus import uniform_hash
from tallyloom.llm.shingles import GOLDEN_RATIO_64, mix64, split_words
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import scratch, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_MAX_NGRAM_LENGTH = 4
_NUM_HASHES = 3
_SLOTS_PER_NGRAM = 16
_GRAMS_AT_ONCE = 2**16


def _iter_ngram_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-gram hashes and their word indices, each sorted by word index.

    N-grams are extracted from runs of letters, padded with a space to mark each boundary.
    """
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    letters = code_points(pc.replace_substring_regex(padded, r"[^\pL\pM ]+", " "))
    word_idx = letters.owners
    for start in range(0, len(word_idx), _GRAMS_AT_ONCE):
        chars = letters.values[
            start : start + _GRAMS_AT_ONCE + _MAX_NGRAM_LENGTH - 1
        ].astype(np.uint64)
        is_letter = chars != ord(" ")
        rolling_hash, is_valid = chars, is_letter
        for size in range(1, _MAX_NGRAM_LENGTH + 1):
            positions = np.flatnonzero(is_valid[:_GRAMS_AT_ONCE])
            yield mix64(rolling_hash[positions]), word_idx[start + positions]
            rolling_hash = rolling_hash[:-1] * GOLDEN_RATIO_64 + chars[size:]
            # An n-gram must contain a letter, and may have a space only at its ends.
            if size == 1:
                is_valid = is_letter[:-1] | is_letter[1:]
            else:
                is_valid = is_valid[:-1] & is_letter[size - 1 : -1]


def _bloom_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Compute each n-gram's filter slots by double hashing. ``n_slots`` must be a power of two."""
    base_hash = ngrams.view(np.int64)
    step = base_hash >> 32 | 1
    return [base_hash + probe * step & n_slots - 1 for probe in range(_NUM_HASHES)]


def _sum_by_text(texts: RaggedArray, word_values: np.ndarray) -> np.ndarray:
    return texts.sums(word_values.take(texts.values))


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters for language identification.

    Attributes:
        languages: the language names, in ascending order.
        masks: one language bitmask per slot, packed into bytes.
        false_positives: the false positive rate of each language's filter.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positives: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict the language of a text, returning a struct of ``lang_pred`` and ``score``.

        The score is the fraction of the text's n-grams that are typical of that language. Ties are
        broken by language name. Null texts and texts without letters return ``und`` with score 0,
        as do all texts if no language was learned (e.g. from an empty table). The result depends
        only on the full text, so other columns and duplicate rows do not affect it.
        """
        return map_texts(
            self._identify, text, "struct<lang_pred: string, score: double>"
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Compute the n-gram hit rate per language and text, corrected for false positives."""
        words = split_words(texts)
        hits = np.zeros((len(self.languages), len(words.distinct)), np.int32)
        ngram_counts = np.zeros(len(words.distinct), np.int32)
        for ngrams, word_idx in _iter_ngram_hashes(words.distinct):
            slot_masks = [
                self.masks.take(slots, axis=0)
                for slots in _bloom_slots(ngrams, len(self.masks))
            ]
            membership = np.unpackbits(
                np.bitwise_and.reduce(slot_masks).T, axis=0, count=len(hits)
            )
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            hits[:, word_idx[starts]] += np.add.reduceat(
                membership, starts, axis=1, dtype=np.int32
            )
            ngram_counts[word_idx[starts]] += np.diff(starts, append=len(word_idx))
        text_hits = np.array(
            [_sum_by_text(words.texts, word_hits) for word_hits in hits]
        )
        hit_rate = text_hits / np.maximum(_sum_by_text(words.texts, ngram_counts), 1)
        false_positive_rate = self.false_positives[:, None]
        return np.clip(
            (hit_rate - false_positive_rate) / (1 - false_positive_rate), 0, 1
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        scores = self._shares(texts) if self.languages else np.zeros((1, len(texts)))
        predictions = pa.array(self.languages or [UNDETERMINED]).take(
            scores.argmax(axis=0)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        fields = {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, scores.max(axis=0), 0.0),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates ``lang, gram, count``, counting each distinct word once per text."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in byte_slices(texts):
                vocab, text_words = split_words(texts[rows])
                if not len(vocab):
                    continue
                text_word_keys = pc.unique(
                    text_words.owners * np.int64(len(vocab)) + text_words.values
                )
                doc_freqs = np.bincount(text_word_keys.to_numpy() % len(vocab))
                ngrams, word_idx = map(np.concatenate, zip(*_iter_ngram_hashes(vocab)))
                encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                counts = np.bincount(encoded.indices, doc_freqs[word_idx]).astype(
                    np.int64
                )
                labels = pa.repeat(language, len(counts))
                yield pa.record_batch(
                    {"lang": labels, "gram": encoded.dictionary, "count": counts}
                )


@scratch()
def train_language_filters(
    docs: DataFrame,
    documents_per_language: int = 10_000,
    min_frequency: float = 1e-5,
    min_lead: float = 0.2,
    seed: int = 0,
) -> LanguageFilters:
    """Train filters on ``text`` and ``lang``. Rows with no language or no letters add no n-grams.

    Args:
        documents_per_language: the expected sample size per language. Languages with more
            documents are downsampled by a seeded hash of ``doc_id``.
        min_frequency: the minimum relative frequency an n-gram needs within a language, which
            limits each filter to ``1 / min_frequency`` n-grams.
        min_lead: the minimum ratio of that frequency to the n-gram's highest frequency in any
            language, which excludes quoted foreign words.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    doc_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a language code?"
        )
    sample_rates = map_from_arrays(
        lit([language for language, _ in doc_counts]).cast("array<string>"),
        lit([documents_per_language / n_docs for _, n_docs in doc_counts]).cast(
            "array<double>"
        ),
    )
    sample = labelled.filter(
        uniform_hash(seed, "doc_id") < sample_rates[col("lang")]
    ).drop("doc_id")

    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, gram long, count long"
    )
    counts = stage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    typical_ngrams = (
        skew_join(counts, totals, ["lang"])
        .withColumn("share", col("count") / col("total"))
        .filter(col("share") >= min_frequency)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= min_lead * col("highest"))
    )
    profiles = (
        typical_ngrams.groupBy("lang")
        .agg(collect_list("gram").alias("grams"))
        .toArrow()
    )
    profiles = profiles.sort_by("lang")
    ngrams_by_language = [profile.values.to_numpy() for profile in profiles["grams"]]
    return _build_filters(profiles["lang"].to_pylist(), ngrams_by_language)


def _build_filters(
    languages: Sequence[str], ngrams_by_language: Sequence[np.ndarray]
) -> LanguageFilters:
    n_slots = 2 ** math.ceil(
        math.log2(_SLOTS_PER_NGRAM * max([256, *map(len, ngrams_by_language)]))
    )
    masks = np.zeros((n_slots, math.ceil(len(languages) / 8)), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, ngrams in enumerate(ngrams_by_language):
        slots = np.unique(_bloom_slots(ngrams, n_slots))
        masks[slots, lang_idx // 8] |= 0x80 >> lang_idx % 8
        fill_ratios[lang_idx] = len(slots) / n_slots
    return LanguageFilters(tuple(languages), masks, fill_ratios**_NUM_HASHES)


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose text is in one of ``languages`` (default: any), preserving all columns.

    Texts that are ``und`` or score below ``min_score`` are dropped. If the filters have no trained
    languages and ``languages`` is None, every text that contains a letter is kept.
    """
    if not filters.languages and languages is None:
        return docs.filter(sanitize_text("text").rlike(r"\pL"))
    prediction = filters.identify("text")
    allowed = set(filters.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed))
        & (prediction["score"] >= min_score)
    )
