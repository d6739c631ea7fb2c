"""Round-trip tests that encode block files and verify the decoded output. All blocks are synthetic."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import substring_index

from tallyloom import Inputs
from tallyloom.plans import ledger
from tallyloom.sources import block_format, blocks
from tallyloom.streaming import backfill
from tallyloom.streaming.ledger import BlockIngest
from tests import brute_force
from tests.building import (
    MAGIC,
    from_epoch_seconds,
    build_block,
    frame_block,
    block_hash,
    read_run_report,
    encode_transaction,
    encode_varint,
)
from tests.comparing import assert_same_rows

PAYMENT = encode_transaction(1, [5_000_000_000, 25_000_000])
ROOT = build_block(600, PAYMENT, encode_transaction(300, [], MAGIC), nonce=2**32 - 1)
CHILD = build_block(540, parent=block_hash(ROOT))
FORK_BLOCK = build_block(
    2**32 - 1,
    *[encode_transaction(0, [2**63 - 1], bytes(66_000))] * 2,
    parent=block_hash(ROOT),
)
GRANDCHILD = build_block(
    900, encode_transaction(2, [1], bytes(253)), parent=block_hash(CHILD)
)
ORPHAN = build_block(0, parent="ab" * 32)

# (file content, number of leading valid blocks, expected parse status)
FILES = [
    (ROOT + CHILD + GRANDCHILD, 3, "complete"),
    (b"", 0, "empty"),
    (FORK_BLOCK + bytes(9), 1, "padding"),
    (ORPHAN + b"\0junk" + ROOT, 1, "bad_magic"),
    (MAGIC[:3], 0, "bad_magic"),
    (CHILD + ROOT[:-1], 1, "truncated"),
    (MAGIC + b"\0\0", 0, "truncated"),
    (frame_block(b""), 0, "corrupt"),
    (frame_block(ROOT[8:] + b"\0") + ROOT, 0, "corrupt"),
    (frame_block(ROOT[8:-1]), 0, "corrupt"),
    (frame_block(ROOT[8:88] + encode_varint(2**64 - 1) + PAYMENT), 0, "corrupt"),
    (build_block(1, encode_transaction(1, [2**62, 2**62])), 0, "corrupt"),
]

# One row per decodable transaction:
# (file name, block index, transaction index, timestamp, input count, output count, amount)
TRANSACTIONS = [
    ("blk00.dat", 0, 0, 600, 1, 2, 5_025_000_000),
    ("blk00.dat", 0, 1, 600, 300, 0, 0),
    ("blk00.dat", 2, 0, 900, 2, 1, 1),
    ("blk02.dat", 0, 0, 2**32 - 1, 0, 1, 2**63 - 1),
    ("blk02.dat", 0, 1, 2**32 - 1, 0, 1, 2**63 - 1),
]
STREAMED = [(*row[:3], row[3] * 10**6, *row[4:]) for row in TRANSACTIONS]


@pytest.fixture
def archive(tables):
    rows = [
        (f"blk{n:02}.dat", from_epoch_seconds(100 - n), content)
        for n, (content, _, _) in enumerate(FILES)
    ]
    return tables(block_files=rows)


@pytest.fixture
def raw_folder(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for file_index, (content, _, _) in enumerate(FILES):
        (raw_dir / f"blk{file_index:02}.dat").write_bytes(content)
    (raw_dir / "rev00.dat").write_bytes(ROOT)
    return str(raw_dir)


def strip_directories(df):
    return df.withColumn("file_name", substring_index("file_name", "/", -1))


def test_audit_reports_parse_status_per_file(spark, archive):
    rows = ledger.block_file_audit(spark, archive).orderBy("file_name").collect()
    assert [(r.n_bytes, r.n_blocks, r.status) for r in rows] == [
        (len(c), *r) for c, *r in FILES
    ]
    good_bytes = [len(FILES[0][0]), 0, len(FORK_BLOCK), len(ORPHAN), 0, len(CHILD)]
    assert [row.good_bytes for row in rows] == good_bytes + [0] * 6
    assert [row.n_transactions for row in rows] == [3, 0, 2] + [0] * 9


def test_directory_audit_matches_table_audit(spark, archive, raw_folder):
    directory_audit_df = ledger.block_file_audit(spark, Inputs(blocks=raw_folder))
    assert_same_rows(
        strip_directories(directory_audit_df), ledger.block_file_audit(spark, archive)
    )


def test_decode_blocks_preserves_transaction_order(spark, archive, monkeypatch):
    monkeypatch.setattr(block_format, "BATCH_ENTRIES", 2)
    root_transactions = [(600, 1, 2, 5_025_000_000, 50.25), (600, 300, 0, 0, 0.0)]
    assert_same_rows(
        ledger.decode_blocks(spark, archive)
        .filter("file_name = 'blk00.dat'")
        .drop("file_name"),
        [
            (0, "0" * 64, 600, 2**32 - 1, 2, root_transactions),
            (1, block_hash(ROOT), 540, 0, 0, []),
            (2, block_hash(CHILD), 900, 0, 1, [(900, 2, 1, 1, 1e-8)]),
        ],
    )


def test_etl_extracts_transactions_from_directory(spark, raw_folder, tmp_path):
    expected = [(*row[3:], row[-1] / 1e8, row[3] * 10**6) for row in TRANSACTIONS]
    stored_df = ledger.ledger_etl(
        spark, Inputs(blocks=raw_folder), output=f"{tmp_path}/out"
    )
    assert_same_rows(stored_df, expected)
    assert read_run_report(tmp_path / "out") == {"block_files": 12}


def test_deduplicates_transactions_across_duplicate_and_forked_blocks(spark, tables):
    outpoint = bytes(range(32)) + b"\xff" * 4
    payment_tx = encode_transaction(1, [5, 0]).replace(
        bytes([1]) + bytes(36), bytes([1]) + outpoint
    )
    empty_tx = encode_transaction(0, [])
    files = [
        build_block(9, payment_tx, payment_tx),
        build_block(9, payment_tx, payment_tx) + build_block(7, payment_tx, empty_tx),
        b"junk",
    ]
    input_dir = tables(
        block_files=[
            (str(n), from_epoch_seconds(n), content) for n, content in enumerate(files)
        ]
    )
    payment_txid, empty_txid = (
        sha256(sha256(tx).digest()).digest()[::-1].hex()
        for tx in (payment_tx, empty_tx)
    )
    expected = [
        (payment_txid, [(outpoint[31::-1].hex(), 2**32 - 1)], [5, 0], 5, 2, 7),
        (empty_txid, [], [], 1, 1, 7),
    ]
    assert_same_rows(ledger.ledger_transaction_details(spark, input_dir), expected)


def test_streaming_ingest_yields_expected_transactions(
    spark, archive, raw_folder, tmp_path
):
    assert_same_rows(backfill.stream_block_ingest(spark, archive), STREAMED)
    job = BlockIngest(spark, str(tmp_path / "job"))
    job.start(blocks.stream_block_files(spark, raw_folder)).awaitTermination()
    assert_same_rows(strip_directories(job.result()), STREAMED)


def test_merge_keeps_earliest_copy_of_each_block(spark, archive):
    assert_same_rows(
        ledger.ledger_block_merge(spark, archive),
        [
            (block_hash(ROOT), "blk00.dat", 600, 2, 50.25),
            (block_hash(CHILD), "blk05.dat", 540, 0, 0.0),
            (block_hash(GRANDCHILD), "blk00.dat", 900, 1, 1e-8),
            (block_hash(FORK_BLOCK), "blk02.dat", 2**32 - 1, 2, 2**64 / 1e8),
            (block_hash(ORPHAN), "blk03.dat", 0, 0, 0.0),
        ],
    )


def test_chain_heights_identify_forks_and_orphans(spark, archive, as_if_large):
    root_hash = block_hash(ROOT)
    assert_same_rows(
        ledger.block_chain_heights(spark, archive),
        [
            (root_hash, root_hash, 0, 2, None),
            (block_hash(CHILD), root_hash, 1, 1, -60),
            (block_hash(FORK_BLOCK), root_hash, 1, 0, 2**32 - 601),
            (block_hash(GRANDCHILD), root_hash, 2, 0, 360),
            (block_hash(ORPHAN), block_hash(ORPHAN), 0, 0, None),
        ],
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(0, len(GRANDCHILD)), st.binary(max_size=12))
def test_decoder_tolerates_corruption_and_preserves_earlier_blocks(
    offset, random_bytes
):
    corrupted_block = (
        GRANDCHILD[:offset] + random_bytes + GRANDCHILD[offset + len(random_bytes) :]
    )
    first_block, *_, file_summary = block_format.parse_block_file(
        CHILD + corrupted_block
    )
    assert first_block["block_hash"] == block_hash(CHILD)
    assert len(CHILD) <= file_summary["good_bytes"] <= file_summary["n_bytes"]


def test_audit_counts_match_decoded_blocks_and_transactions(spark, medium):
    audit_df = ledger.block_file_audit(spark, medium)
    n_blocks, n_transactions = audit_df.selectExpr(
        "sum(n_blocks)", "sum(n_transactions)"
    ).first()
    assert ledger.decode_blocks(spark, medium).count() == n_blocks > 0
    assert ledger.ledger_etl(spark, medium).count() == n_transactions > 0


def test_approx_quantiles_are_input_amounts_within_rank_tolerance(
    spark, tables, medium
):
    large_amount_rows = [
        (0, 1, 1, 2**62 + n, 0.0, from_epoch_seconds(5), from_epoch_seconds(5))
        for n in range(200)
    ]
    sample_rows = [
        tuple(row.values())
        for row in brute_force.read_table_rows(medium, "chain_transactions")
    ]
    amounts_by_day = defaultdict(list)
    for *_, amount, _, timestamp, _ in sample_rows + large_amount_rows:
        if amount is not None and timestamp is not None:
            amounts_by_day[timestamp.date()].append(amount)
    input_dir = tables(chain_transactions=sample_rows + large_amount_rows)
    result = ledger.approx_amount_quantiles(spark, input_dir).collect()
    assert len(result) == len(amounts_by_day)
    for day, n, *quantiles, max_amount in result:
        amounts = sorted(amounts_by_day[day])
        assert (n, max_amount) == (len(amounts), amounts[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(abs(rank - probability * n) <= 0.002 * n + 1 for rank in ranks)
