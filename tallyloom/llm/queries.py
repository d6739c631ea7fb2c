"""Run each operator with its production settings on a folder of ``<name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    transform,
)

from tallyloom.llm import (
    bpe,
    language,
    mixing,
    neighbours,
    pii,
    quality,
    simhash,
    toxicity,
)
from tallyloom.llm.corpus import fold, read_corpus_table
from tallyloom.llm.minhash import MinHash
from tallyloom.llm.pieces import read_tokenizer
from tallyloom.llm.pii_candidates import KINDS, PROVEN_KINDS
from tallyloom.llm.pii_examples import generate_synthetic_examples
from tallyloom.llm.token_files import read_token_files, tokenize, write_token_files
from tallyloom.workspace import new_staging_path, scratch, stage

__all__ = [
    "bpe_round_trip",
    "quality_scores",
    "document_fingerprints",
    "embedding_neighbours",
    "token_file_round_trip",
    "simhash_groups",
    "personal_data_report",
    "language_predictions",
    "source_mix",
    "toxicity_scores",
]

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").filter(fold(5) != 0)


def _verdicts(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", fold(5).eqNullSafe(0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def token_digests() -> list[Column]:
    """Return SHA-256 digests of packed ``token_ids`` and ``decoded`` text, for comparing runs."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    tokenizer = read_tokenizer(spark, WORD_TOKENIZER, tokenizers)
    encoded = bpe.encode(
        _read_documents(spark, folder), tokenizer, packed=True, with_decoded=True
    )
    return encoded.select("doc_id", "n_tokens", *token_digests())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of each document, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, folder)
    classifier = quality.train_quality_classifier(
        docs, _read_training_labels(spark, folder)
    )
    return _verdicts(docs, classifier.score("text"), threshold=0.3)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint for each document."""
    fingerprint = MinHash().fingerprint("text").alias("fingerprint")
    return _read_documents(spark, folder).select("doc_id", fingerprint)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back their offsets, lengths and checksums."""
    output = output or new_staging_path(spark, "token_files")
    tokenizer = read_tokenizer(spark, BYTE_TOKENIZER, tokenizers)
    with scratch():
        tokens = tokenize(_read_documents(spark, folder), tokenizer, END_OF_DOCUMENT)
        write_token_files(stage(tokens, compression="zstd"), output)
    stored = read_token_files(spark, output)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hex-encoded SimHash and near-duplicate group of each document."""
    docs = _read_documents(spark, folder)
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by ``KINDS`` order, then start."""

    def to_entry(span: Column) -> Column:
        order = array_position(lit(list(KINDS)), span["kind"])
        text = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            order.alias("order"), span["start"].alias("start"), text.alias("text")
        )

    return array_join(sort_array(transform(spans, to_entry))["text"], ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the validated spans."""
    classifier = pii.train_span_classifier(generate_synthetic_examples(spark))
    tagged = pii.with_pii_spans(
        _read_documents(spark, folder).select("doc_id", "text"), classifier
    )
    validated_spans = F.filter("spans", lambda span: span["proven"])
    return tagged.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PROVEN_KINDS
        ),
        sha2(_format_spans(validated_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document, holding out a third of them from training."""
    docs = _read_documents(spark, folder)
    filters = language.train_language_filters(docs.filter(fold(3) != 1))
    held_out = fold(3).eqNullSafe(1).alias("held_out")
    predictions = docs.select(
        "doc_id", held_out, filters.identify("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a corpus-sized data mixture, with source weights cycling through 5, 2, 1."""
    docs = _read_documents(spark, folder).select("doc_id", "text", "source")
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), max_repeats=3
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of each document, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, folder)
    model = toxicity.train_toxicity_model(docs, _read_training_labels(spark, folder))
    return _verdicts(docs, model.score("text"), threshold=0.5)
