"""Binary parser for ledger block files, run inside Spark tasks.

Integers are little-endian::

    block  = magic, size u32, header, n_tx varint, tx*
    header = version i32, prev_hash 32B, merkle_root 32B, time u32, bits u32, nonce u32
    tx     = version i32, n_in varint, input*, n_out varint, output*, lock_time u32
    input  = prev_tx 32B, index u32, script_len varint, script, sequence u32
    output = satoshi u64, script_len varint, script
"""

import struct
import sys
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The format's magic number, sizes and field layouts, and the largest amount that fits in a bigint.
MAGIC = bytes.fromhex("f9beb4d9")
FRAME_BYTES = 8
HEADER_BYTES = 80
HEADER_FORMAT = "<4x32s32xI4xI"
INPUT_FORMAT = "<32sI"
VARINT_FORMATS = {0xFD: "<H", 0xFE: "<I", 0xFF: "<Q"}
MAX_SATOSHI = 2**63 - 1

# Flush an output batch once its combined block and transaction count reaches this threshold.
BATCH_ENTRIES = 100_000

# Decodes a transaction from the block body, its byte range, input offsets and output amounts.
TransactionDecoder = Callable[[bytes, slice, list[int], list[int]], tuple]


def _read_varint(body: bytes, offset: int) -> tuple[int, int]:
    """Read the varint at ``offset`` and return its value and the next offset."""
    prefix = body[offset]
    if prefix < 0xFD:
        return prefix, offset + 1
    fmt = VARINT_FORMATS[prefix]
    return struct.unpack_from(fmt, body, offset + 1)[0], offset + 1 + struct.calcsize(
        fmt
    )


def _double_sha256_hex(data: bytes) -> str:
    return sha256(sha256(data).digest()).digest()[::-1].hex()


def transaction_summary(
    body: bytes, span: slice, inputs: list[int], amounts: list[int]
) -> tuple:
    """Return the input count, output count and total output amount."""
    return len(inputs), len(amounts), sum(amounts)


def transaction_details(
    body: bytes, span: slice, inputs: list[int], amounts: list[int]
) -> tuple:
    """Return the transaction id, the outpoints it spends and its output amounts."""
    outpoints = (struct.unpack_from(INPUT_FORMAT, body, offset) for offset in inputs)
    return (
        _double_sha256_hex(body[span]),
        [(tx[::-1].hex(), index) for tx, index in outpoints],
        amounts,
    )


def _parse_transactions(
    body: bytes, describe: TransactionDecoder
) -> list[tuple] | None:
    """Decode the transactions, or return None if they are invalid or don't fill the block exactly.

    Scripts are skipped. Every iteration reads from the block, so a corrupt count fails at the end
    of the buffer instead of causing a runaway loop.
    """
    transactions = []
    try:
        n_transactions, offset = _read_varint(body, HEADER_BYTES)
        for _ in range(n_transactions):
            start, inputs, amounts = offset, [], []
            n_inputs, offset = _read_varint(body, offset + 4)
            for _ in range(n_inputs):
                inputs.append(offset)
                script_bytes, offset = _read_varint(body, offset + 36)
                offset += script_bytes + 4
            n_outputs, offset = _read_varint(body, offset)
            for _ in range(n_outputs):
                script_bytes, script_offset = _read_varint(body, offset + 8)
                amounts += struct.unpack_from("<Q", body, offset)
                offset = script_offset + script_bytes
            if sum(amounts) > MAX_SATOSHI:
                return None
            offset += 4
            transactions.append(describe(body, slice(start, offset), inputs, amounts))
    except (IndexError, struct.error):
        return None
    return transactions if offset == len(body) else None


def _block_end(data: bytes, offset: int) -> int:
    return (
        offset
        + FRAME_BYTES
        + int.from_bytes(data[offset + len(MAGIC) : offset + FRAME_BYTES], "little")
    )


def _stop_reason(data: bytes, offset: int) -> str:
    """Return the status explaining why parsing stopped at ``offset``."""
    if offset == len(data):
        return "complete" if data else "empty"
    if not data.startswith(MAGIC, offset):
        return "padding" if data.count(0, offset) == len(data) - offset else "bad_magic"
    return "truncated" if _block_end(data, offset) > len(data) else "corrupt"


def parse_block_file(
    data: bytes, describe: TransactionDecoder = transaction_summary
) -> Iterator[dict]:
    """Yield a record for each block before the first invalid one, then a file status record."""
    offset = block_no = 0
    while data.startswith(MAGIC, offset) and (end := _block_end(data, offset)) <= len(
        data
    ):
        body = data[offset + FRAME_BYTES : end]
        transactions = _parse_transactions(body, describe)
        if transactions is None:
            break
        prev_hash, timestamp, nonce = struct.unpack_from(HEADER_FORMAT, body)
        yield {
            "block_no": block_no,
            "block_hash": _double_sha256_hex(body[:HEADER_BYTES]),
            "prev_block_hash": prev_hash[::-1].hex(),
            "block_timestamp": timestamp,
            "nonce": nonce,
            "transactions": transactions,
        }
        offset, block_no = end, block_no + 1
    yield {
        "status": _stop_reason(data, offset),
        "n_bytes": len(data),
        "good_bytes": offset,
    }


def record_batches(
    files: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    describe: TransactionDecoder = transaction_summary,
) -> Iterator[pa.RecordBatch]:
    """Decode Arrow batches of ``file_name, file_bytes`` into record batches of bounded size."""
    buffer, n_entries = [], 0
    for batch in files:
        for name, content in zip(
            batch["file_name"].to_pylist(), batch["file_bytes"], strict=True
        ):
            for record in parse_block_file(content.as_py() or b"", describe):
                buffer.append({"file_name": name, **record})
                n_entries += 1 + len(record.get("transactions", ()))
                if n_entries >= BATCH_ENTRIES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_entries = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
