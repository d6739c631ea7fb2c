"""Tokenize raw documents: filter by language, deduplicate, redact PII, mix sources and encode.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Each stage takes the previous stage's
output and the input table directory. All stages except the last preserve extra columns regardless
of their names, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom import build_session
from tallyloom.llm import bpe, language, mixing, pii, simhash
from tallyloom.llm.corpus import read_corpus_table, apply_preserving_columns
from tallyloom.llm.pieces import read_tokenizer
from tallyloom.llm.pii_examples import generate_synthetic_examples
from tallyloom.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER, token_digests
from tallyloom.workspace import new_staging_path, scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in ``lang``.

    The ``lang`` column supplies the training labels and may be null for any document. If it is
    null for all of them, only texts without letters are dropped.
    """
    return language.filter_by_language(docs, language.train_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ``doc_id`` in each SimHash group.

    Identical rows also count as duplicates. All texts that are null or have no words form a
    single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    classifier = pii.train_span_classifier(generate_synthetic_examples(spark))
    return apply_preserving_columns(
        docs, ["text", "n_chars"], lambda df: pii.redact_documents(df, classifier)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, repeating a document at most three times.

    Upsampled rows keep their ``doc_id``. A null source is treated as a separate source, and null
    text counts as zero words.
    """
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), max_repeats=3
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed ``token_ids``, with digests of the IDs and the decoded text.

    Duplicate rows are encoded separately, and null text produces no token IDs.
    """
    tokenizer = read_tokenizer(spark, WORD_TOKENIZER)
    passthrough_cols = ["doc_id", "lang", "source"]
    encoded_df = bpe.encode(
        docs, tokenizer, passthrough_cols, packed=True, with_decoded=True
    )
    return encoded_df.select(
        *passthrough_cols, "n_tokens", *token_digests(), "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet in a new ``output`` folder.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    output = output or new_staging_path(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        with scratch():
            apply_stage(spark, docs, sf_dir).write.parquet(f"{output}/{stage_name}")
        docs = spark.read.parquet(f"{output}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
