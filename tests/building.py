"""Test data builders for Parquet tables and binary block files."""

import json
import struct
from collections.abc import Sequence
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
MAGIC = bytes([0xF9, 0xBE, 0xB4, 0xD9])


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each list of rows as a Parquet table named after its keyword argument."""
    for name, rows in tables.items():
        fields = [field.split() for field in SCHEMAS[name].split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def from_epoch_seconds(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC)


def make_numbered_rows(lines: Sequence[str | None], *constants) -> list[tuple]:
    """Build ``(id, *constants, line)`` rows with ascending IDs."""
    return [(7 * index - 20, *constants, line) for index, line in enumerate(lines)]


def read_part_lines(path: Path, pattern: str = "part-*") -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    return [
        line
        for part in sorted(path.glob(pattern))
        for line in part.read_text().splitlines()
    ]


def read_run_report(output_dir: Path, name: str = "facts") -> dict:
    """Read a JSON file from the run report in a job's output directory."""
    return json.loads((output_dir / "_report" / f"{name}.json").read_text())


def encode_varint(value: int) -> bytes:
    """Encode an integer as a minimal-length CompactSize varint."""
    if value < 0xFD:
        return bytes([value])
    marker, width = next(
        (m, w) for m, w in [(0xFD, 2), (0xFE, 4), (0xFF, 8)] if value < 256**w
    )
    return bytes([marker]) + value.to_bytes(width, "little")


def encode_transaction(
    n_inputs: int, amounts: Sequence[int], script: bytes = b""
) -> bytes:
    """Serialize a transaction whose inputs and outputs all use the same script."""
    prefixed = encode_varint(len(script)) + script
    inputs = encode_varint(n_inputs) + (bytes(36) + prefixed + bytes(4)) * n_inputs
    outputs = encode_varint(len(amounts)) + b"".join(
        struct.pack("<Q", a) + prefixed for a in amounts
    )
    return bytes(4) + inputs + outputs + bytes(4)


def frame_block(body: bytes) -> bytes:
    """Prefix a block body with the magic number and its length."""
    return MAGIC + struct.pack("<I", len(body)) + body


def build_block(
    time: int, *transactions: bytes, parent: str = "00" * 32, nonce: int = 0
) -> bytes:
    """Build a well-formed serialized block."""
    header = struct.pack("<i32s32xIII", 2, bytes.fromhex(parent)[::-1], time, 0, nonce)
    return frame_block(
        header + encode_varint(len(transactions)) + b"".join(transactions)
    )


def block_hash(encoded_block: bytes) -> str:
    """Return a block's hash as a hex string."""
    return sha256(sha256(encoded_block[8:88]).digest()).digest()[::-1].hex()
