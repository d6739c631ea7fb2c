"""Tests for table upserts under replayed, out-of-order and interrupted loads."""

import pytest
from pyspark.sql.functions import expr, lit

from tallyloom import Inputs
from tallyloom.operators import upserts
from tallyloom.plans import graph, graph_sql, ledger, market, market_sql, prices_sql
from tallyloom.sources import merge_table
from tallyloom.sources.arrivals import split_by_arrival
from tallyloom.sources.batch_table import KeyedTable
from tallyloom.sources.inputs import load
from tallyloom.sources.merge_table import MergeTable, read_stored
from tallyloom.sources.tables import SCHEMAS, from_rows
from tests import odd_tables
from tests.building import from_epoch_seconds, build_block, block_hash
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.conditions import stopped_before_commit


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id bigint", expr("id div 10"))
    table.merge(spark.range(15), lambda df: df)
    unaffected_files = table.read({0}).inputFiles()
    with stopped_before_commit(1):
        table.merge(spark.range(15, 18), lambda df: df, "second")
    assert table.read().count() == 15
    for _ in range(2):
        table.merge(spark.range(15, 18), lambda df: df, "second")
    assert_same_rows(table.read(), spark.range(18))
    assert table.read({0}).inputFiles() == unaffected_files


def test_older_bars_never_replace_newer_ones(spark, odd, tmp_path):
    table = upserts.CurrentBars(spark, str(tmp_path))
    early_df, late_df = split_by_arrival(load(spark, odd, "price_bars"), "bar_id", 2)
    for bars_df in (late_df, early_df, early_df):
        table.apply(bars_df)
    assert_matches_sql(table.read(), prices_sql.CURRENT_BARS_SQL, odd)


def test_crawl_merge_is_idempotent(spark, odd, tmp_path):
    graph.graph_merge_crawl(spark, odd, output=str(tmp_path))
    rerun_df = graph.graph_merge_crawl(spark, odd, output=str(tmp_path))
    assert_matches_sql(rerun_df, graph_sql.MERGED_LINKS_SQL, odd)


def test_late_transactions_are_counted_once_after_failure_between_commits(
    spark, odd, tmp_path
):
    with stopped_before_commit(4):
        market.features_late_refresh(spark, odd, output=str(tmp_path))
    for _ in range(2):
        refreshed_df = market.features_late_refresh(spark, odd, output=str(tmp_path))
        assert_matches_sql(refreshed_df, market_sql.REFRESHED_FEATURES_SQL, odd)


def test_ingested_block_file_is_not_decoded_again(spark, tmp_path):
    table = upserts.BlockTable(spark, str(tmp_path))
    table.apply(
        from_rows(
            spark,
            [("late", from_epoch_seconds(9), build_block(1))],
            SCHEMAS["block_files"],
        )
    )
    second_batch = [
        ("late", from_epoch_seconds(9), build_block(2)),
        ("early", from_epoch_seconds(1), build_block(1)),
    ]
    table.apply(from_rows(spark, second_batch, SCHEMAS["block_files"]))
    assert to_sorted_rows(table.read()) == [
        (block_hash(build_block(1)), "early", 1, 0, 0.0)
    ]


def test_live_index_inserts_updates_and_deletes_documents(spark, tmp_path):
    index = upserts.LiveIndex(spark, str(tmp_path))
    schema = "doc_id bigint, text string"
    index.apply(
        from_rows(spark, [(1, "sea sea"), (2, "old sea"), (10**9, "gone")], schema)
    )
    for _ in range(2):
        index.apply(
            from_rows(spark, [(2, "new"), (3, "new sea"), (10**9, None)], schema)
        )
        expected = [
            ("new", 2, 1, 2),
            ("new", 3, 1, 2),
            ("sea", 1, 2, 2),
            ("sea", 3, 1, 2),
        ]
        assert to_sorted_rows(index.read()) == expected


def test_read_skips_batches_before_latest_snapshot(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    for batch_id in (0, 1, 2, 2, 3):
        changes = [(batch_id, batch_id), (9, None if batch_id == 3 else batch_id)]
        table.write(from_rows(spark, changes, schema), batch_id)
    assert to_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (9, None)]
    assert to_sorted_rows(table.read(before=2)) == [(0, 0), (1, 1), (9, 1)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_batches_older_than_last_two_snapshots_expire(spark, tmp_path):
    schema = "key int, value bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], additive=True, snapshot_every=2
    )
    for batch_id in (0, 1, 2, 3, 4, 5, 5):
        table.write(from_rows(spark, [(0, 1)], schema), batch_id)
    assert to_sorted_rows(table.read()) == [(0, 6)]
    assert {path.name for path in tmp_path.glob("*/batch=*")} == {
        "batch=3",
        "batch=4",
        "batch=5",
    }


def test_link_upsert_writes_only_new_rows(spark, tmp_path):
    def build_links(n: int):
        return spark.range(n).selectExpr(
            "string(id) src", f"'{n}' dst", "timestamp(null) seen_at"
        )

    table = upserts.LinkTable(spark, str(tmp_path))
    table.apply_first(build_links(10_000))
    table.apply(build_links(40))
    assert (
        spark.read.parquet(f"{tmp_path}/data/*").count()
        == table.read().count()
        == 10_040
    )


def test_compaction_merges_small_deltas_and_skips_large_delta(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_DELTAS", 2)
    index = upserts.LiveIndex(spark, str(tmp_path))
    index.apply(spark.range(20_000).selectExpr("id as doc_id", "'old' as text"))
    (large_delta_dir,) = tmp_path.glob("data/*")
    for changes in ([(1, "one"), (2, None)], [(1, "two"), (3, "three")], [(3, None)]):
        index.apply(from_rows(spark, changes, "doc_id bigint, text string"))
    result_df = index.read().filter("doc_id < 4").select("doc_id", "term")
    assert to_sorted_rows(result_df) == [(0, "old"), (1, "two")]
    assert large_delta_dir.exists() and len(list(tmp_path.glob("data/*"))) == 2


def test_writer_deletes_only_its_own_data_directories(spark, tmp_path):
    old_writer, new_writer = (
        MergeTable(spark, str(tmp_path), "id bigint", lit(0)) for _ in range(2)
    )
    old_writer.replace({0}, spark.range(1))
    (old_writer_dir,) = tmp_path.glob("data/*/part=0")
    new_writer.replace({0}, spark.range(2))
    new_writer.replace({0}, spark.range(3))
    assert new_writer.expire() == [str(old_writer_dir)]
    assert (
        len(list(tmp_path.glob("data/*/part=0"))) == 2
        and new_writer.read().count() == 3
    )


def test_raw_block_files_are_identified_by_path_and_read_once(
    spark, configure, tmp_path
):
    for subdir, content in (
        ("a", build_block(1) + bytes(5_000)),
        ("b c", build_block(2)),
    ):
        (tmp_path / "raw" / subdir).mkdir(parents=True)
        (tmp_path / "raw" / subdir / "blk00000.dat").write_bytes(content)
    all_inputs = Inputs(blocks=f"{tmp_path}/raw")
    output = f"{tmp_path}/table"
    assert to_sorted_rows(
        ledger.block_file_audit(spark, all_inputs).select("n_blocks")
    ) == [(1,), (1,)]
    initial_df = ledger.ledger_block_merge(
        spark, Inputs(blocks=f"{tmp_path}/raw/a"), output=output
    )
    assert initial_df.count() == 1
    # Set maxLength below the first file's size so that re-reading its content fails.
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    assert ledger.ledger_block_merge(spark, all_inputs, output=output).count() == 2


def test_incremental_refresh_matches_full_rebuild(spark, odd, tables, tmp_path):
    table_names = ("price_bars", "chain_transactions")
    partial_input_dir = tables(
        **{name: odd_tables.TABLES[name][::2] for name in table_names}
    )
    market.features_late_refresh(spark, partial_input_dir, output=str(tmp_path))
    refreshed_df = market.features_late_refresh(spark, odd, output=str(tmp_path))
    assert_matches_sql(refreshed_df, market_sql.REFRESHED_FEATURES_SQL, odd)
    stored_df = read_stored(spark, str(tmp_path)).drop("late_tx_count")
    assert_matches_sql(stored_df, market_sql.FEATURES_SQL, odd)
    sliced_df = market.features_time_slice(spark, odd, features=str(tmp_path))
    assert_matches_sql(sliced_df, market_sql.FEATURE_SLICE_SQL, odd)
    with pytest.raises(ValueError, match="whole history"):
        market.features_late_refresh(spark, partial_input_dir, output=str(tmp_path))
