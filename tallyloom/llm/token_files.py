"""Read and write token ids in a compact binary format.

Ids are replaced by their frequency rank in the corpus, so that most fit in one byte, and are
encoded with ``varint``. A dataset is a directory with three parts:

* ``ranking/``: a Parquet table ``rank, token_id, count``.
* ``shards/``: binary files, range-partitioned by ``doc_id``.
* ``manifest/``: a Parquet table that lists the shards. Spark commits it last, and it lists only
  the files of successful task attempts, so orphaned files from lost executors are never read.

A shard is a sequence of blocks, with all numbers little-endian::

    block  = header, doc_id i64*, has_id u8*, n_tokens i64*, control byte*, data byte*
    header = "TKV1", documents u32, control bytes u32, data bytes u32, CRC-32 of the body u32
"""

import json
import math
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyloom.llm import varint
from tallyloom.llm.batches import (
    RaggedArray,
    byte_slices,
    lengths_to_offsets,
    pack,
    unpack,
    sanitize_text,
)
from tallyloom.llm.corpus import id_range_bucket, get_shuffle_partitions
from tallyloom.llm.pieces import (
    TOKEN_ID,
    PieceEncoder,
    find_split_points,
    supports_piecewise_encoding,
)
from tallyloom.operators.ordering import sum_before
from tallyloom.sources.filesystem import SharedPath

_MAGIC = b"TKV1"
_HEADER = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_PIECES_PER_CALL = 512


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer may not keep all bytes."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    subword_affix = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    if (
        config["normalizer"]
        or subword_affix
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return None
    if not all(byte in model["vocab"] for byte in ByteLevel.alphabet()):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {
        added["id"]: len(added["content"].encode()) for added in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(int)


def _library_encoder(tokenizer_json: str) -> Callable[[pa.Array], RaggedArray]:
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_sizes = _token_sizes(config) if supports_piecewise_encoding(config) else None

    def encode_texts(texts: pa.Array) -> RaggedArray:
        # A batch size of one limits the tokenizer to the single core allocated to the task.
        batches = (
            tokenizer.encode_batch_fast([t], add_special_tokens=False)
            for t in texts.tolist()
        )
        ids = [encoded.ids for (encoded,) in batches]
        return RaggedArray(
            np.fromiter(chain(*ids), TOKEN_ID), lengths_to_offsets(list(map(len, ids)))
        )

    def encode_pieces(pieces: pa.Array) -> RaggedArray:
        """Merge pieces the tokenizer will re-split, encode them, and split ids by byte offset."""
        data, offsets = unpack(pieces)
        can_merge = find_split_points(data)[offsets]
        can_merge[::_PIECES_PER_CALL] = False
        ids = encode_texts(
            pack(RaggedArray(data, offsets[~can_merge])).view(pa.string())
        ).values
        return RaggedArray(
            ids, lengths_to_offsets(token_sizes[ids]).searchsorted(offsets)
        )

    return encode_texts if token_sizes is None else PieceEncoder(encode_pieces)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Tokenize each ``text`` with the ``tokenizers`` library and return ``doc_id, token_ids``.

    ``end_id`` is appended to every document, so it is the only token of a null or empty text. Ids
    are packed into one binary value as little-endian 32-bit integers. ``tokenizer_json`` is the
    serialized tokenizer. Texts are never truncated, duplicate rows and null ids are preserved, and
    other columns are not read.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _library_encoder(tokenizer_json)
            for rows in byte_slices(batch["text"]):
                ids = encode(batch["text"][rows])
                ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
                packed = pack(
                    RaggedArray(ids_with_eos, lengths_to_offsets(ids.lengths + 1))
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "token_ids": packed}
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(tokenize_partition, "doc_id long, token_ids binary")


def _iter_id_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    for batch in batches:
        for rows in byte_slices(batch["token_ids"]):
            yield batch["doc_id"][rows], unpack(batch["token_ids"][rows], TOKEN_ID)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for _, ids in _iter_id_slices(batches):
        previous_counts = counts
        counts = np.bincount(ids.values, minlength=len(counts))
        counts[: len(previous_counts)] += previous_counts
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _rank_ids_by_frequency(tokens: DataFrame) -> pa.Table:
    """Rank observed ids by descending count, then id. The vocabulary size bounds the row count."""
    partial_counts = tokens.mapInArrow(_count_ids, "token_id long, count long")
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = totals.sort_by([("count", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _encode_tokens(tokens: DataFrame, rank_to_id: np.ndarray) -> DataFrame:
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, TOKEN_ID)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in _iter_id_slices(batches):
            control, data = varint.encode(
                RaggedArray(id_to_rank.take(ids.values), ids.offsets)
            )
            columns = [doc_ids, pa.array(ids.lengths), pack(control), pack(data)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "control", "data"])

    schema = "doc_id long, n_tokens long, control binary, data binary"
    return tokens.mapInArrow(encode_partition, schema)


def _serialize_block(docs: pa.RecordBatch) -> bytes:
    control = unpack(docs["control"]).values
    data = unpack(docs["data"]).values
    index = [
        docs["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        docs["doc_id"].is_valid().to_numpy(zero_copy_only=False),
        docs["n_tokens"].to_numpy().astype("<i8"),
    ]
    body = b"".join(part.tobytes() for part in [*index, control, data])
    return (
        struct.pack(
            _HEADER, _MAGIC, len(docs), len(control), len(data), zlib.crc32(body)
        )
        + body
    )


def _write_shard(
    shards_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one partition to a uniquely named file and yield its manifest entry."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = first_batch["shard"][0].as_py()
    filename = f"{shard:07d}-{uuid.uuid4().hex}.tok"
    fs, path = FileSystem.from_uri(shards_uri)
    fs.create_dir(path)
    n_documents = n_tokens = 0
    with fs.open_output_stream(f"{path}/{filename}") as file:
        for batch in chain([first_batch], batches):
            for rows in byte_slices(batch["data"]):
                file.write(_serialize_block(batch[rows]))
            n_documents += len(batch)
            n_tokens += int(batch["n_tokens"].to_numpy().sum())
    entry = {
        "shard": shard,
        "file": filename,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def write_token_files(tokens: DataFrame, path: str, shard_tokens: int = 2**26) -> None:
    """Write ``doc_id`` and packed ``token_ids`` to a new directory, sorted by ascending ``doc_id``.

    ``tokens`` is read more than once, so stage it first. Documents are shuffled once, after
    encoding. Null ids sort first, duplicate ids are all kept and ordered by their encoded content,
    and null ``token_ids`` are treated as empty. Empty input produces a dataset with no shards.

    Args:
        path: the output directory, accessible to both Spark and PyArrow from every executor.
        shard_tokens: the upper bound on the average number of tokens per shard.
    """
    spark = tokens.sparkSession
    tokens = tokens.select(col("doc_id").cast("long"), "token_ids")
    ranking = _rank_ids_by_frequency(tokens)
    spark.createDataFrame(ranking).coalesce(1).write.parquet(f"{path}/ranking")

    n_tokens = ranking["count"].to_numpy().sum()
    n_shards = max(get_shuffle_partitions(tokens), math.ceil(n_tokens / shard_tokens))
    shards_uri = SharedPath(spark, f"{path}/shards").uri()
    (
        _encode_tokens(tokens, ranking["token_id"].to_numpy())
        .withColumn("shard", id_range_bucket(tokens, n_shards))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("doc_id", "n_tokens", "control", "data")
        .mapInArrow(
            lambda batches: _write_shard(shards_uri, batches),
            "shard long, file string, n_documents long, n_tokens long",
        )
        .write.parquet(f"{path}/manifest")
    )


def read_shard(
    uri: str, rank_to_id: np.ndarray
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield the document ids and token ids of each block. Raise ``ValueError`` if one is corrupt.

    ``rank_to_id`` is the ``token_id`` column of the ranking. No Spark session is required.
    """
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path) as file:
        while header := file.read(_HEADER_BYTES):
            if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
                raise ValueError(f"{uri} has a damaged block header")
            _, n_documents, n_control, n_data, checksum = struct.unpack(_HEADER, header)
            ends = np.cumsum(
                [8 * n_documents, n_documents, 8 * n_documents, n_control, n_data]
            )
            body = np.frombuffer(file.read(ends[-1]), np.uint8)
            if zlib.crc32(body) != checksum:
                raise ValueError(f"{uri} has a damaged block")
            doc_ids, has_id, lengths, control, data = np.split(body, ends[:-1])
            ranks = varint.decode(control, data, lengths.view("<i8"))
            ids = RaggedArray(
                rank_to_id.astype(TOKEN_ID).take(ranks.values), ranks.offsets
            )
            yield pa.array(doc_ids.view("<i8"), mask=has_id == 0), ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens`` and packed ``token_ids`` for every stored document.

    ``start`` is the total token count of all preceding documents. Each shard is read by one task.
    """
    ranking = spark.read.parquet(f"{path}/ranking").toArrow().sort_by("rank")
    rank_to_id = ranking["token_id"].to_numpy()
    shards_uri = SharedPath(spark, f"{path}/shards").uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["start"]
            for doc_ids, ids in read_shard(f"{shards_uri}/{shard['file']}", rank_to_id):
                columns = [doc_ids, start + ids.offsets[:-1], ids.lengths, pack(ids)]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )
                start += len(ids.values)
            if start != shard["start"] + shard["n_tokens"]:
                raise ValueError(f"{shard['file']} is shorter than the manifest says")

    manifest = spark.read.parquet(f"{path}/manifest")
    # The manifest has only one row per write task, so an unpartitioned window is safe.
    window = Window.orderBy("shard")
    with_offsets = manifest.withColumns(
        {"start": sum_before("n_tokens", window), "task": row_number().over(window) - 1}
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    repartitioned = with_offsets.repartitionById(max(manifest.count(), 1), "task")
    return repartitioned.mapInArrow(read_partition, schema)
