"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import from_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "1234 5678 !!! ...",
    "It's  a test,isn't it?\n\n  We'll see.. e.g., 3.14 ",
    "ΟΔΟΣ İstanbul STRASSE ß ǅ cafe\u0301 \u0301x ﬁn",
    "日本語のテキスト。\u3000 次の文\u00a0 x\u2003 y\u0085 z  w\x1c v\x00u",
    "😀😀 👩\u200d👩\u200d👧 𝒳 emoji",
    "end<|endoftext|>start  <|endoftext|> <|startoftext|> <|ENDOFTEXT|>",
    "a" * 1001 + " " + "ab" * 700 + " " + "!" * 333,
    "the same words " * 4000,
]
# Text fragments whose boundaries tend to expose tokenizer bugs.
FRAGMENTS = [
    *"aab ,.'s\n\t1é\u0301Σ\u00a0\u2003\u3000\x85\x1c",
    "  ",
    "<|endoftext|>",
    "'ll",
]


def generate_prose(seed: int, n_words: int, letters: str = "etaoinshrdlu") -> str:
    """Generate random sentences from a vocabulary determined by ``letters``."""
    word_rng = random.Random(letters)
    rng = random.Random(seed)
    vocabulary = [
        "".join(word_rng.choices(letters, k=word_rng.randint(2, 8))) for _ in range(400)
    ]
    words = rng.choices(vocabulary, k=n_words)
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def document_rows(texts: Sequence[str | None], lang: str | None = "en") -> list[tuple]:
    """Build ``DOCUMENT_SCHEMA`` rows with IDs starting at 0, cycling through three sources."""
    return [
        (n, text, lang, f"src{n % 3}", text and len(text) or 0)
        for n, text in enumerate(texts)
    ]


def edge_case_rows() -> list[tuple]:
    """Build edge-case and prose rows, plus a duplicate row, a duplicate ID and an all-null row."""
    rows = document_rows(
        [*EDGE_CASE_TEXTS, *(generate_prose(seed, 60) for seed in range(20))]
    )
    return [
        *rows,
        rows[-1],
        (20, generate_prose(99, 30), "en", None, None),
        (None,) * 5,
    ]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from the given texts."""
    return from_rows(spark, document_rows(texts), DOCUMENT_SCHEMA)


def write_corpus(
    data_dir: Path, doc_rows: Sequence[tuple], labels=(), embeddings=()
) -> str:
    """Write the ``documents``, ``labels`` and ``embeddings`` tables as Parquet."""
    long = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    tables = {
        "documents": (
            doc_rows,
            dict(doc_id=long, text=string, lang=string, source=string, n_chars=long),
        ),
        "labels": (labels, dict(doc_id=long, quality=int32, toxic=int32)),
        "embeddings": (embeddings, dict(vec_id=long, embedding=pa.list_(pa.float32()))),
    }
    for name, (rows, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
